"""Logistic regression from a sighting's names to its category.

Rows that agree in names and category have the same loss, so the store is reduced in one pass to
weighted examples. All fitting and scoring then works on those, and costs the same for a thousand
sightings of a bird as for a billion.
"""

from __future__ import annotations

import logging
import math
import time
from collections import Counter
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import Any, NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.learning.features import (
    CATEGORIES,
    NAMES,
    filter_eligible,
    build_feature_stages,
    assign_splits,
)
from tallywing.parameters import ArgumentError
from tallywing.plans.concurrency import run_concurrently
from tallywing.plans.staging import stage
from tallywing.sources.folders import HadoopPath

log = logging.getLogger(__name__)

_EXAMPLES_PER_TASK = 200_000
_PREVIEW_ROWS = 5


class Hyperparameters(NamedTuple):
    """The L2 penalty and the iteration limit of a fit."""

    reg_param: float
    max_iter: int


PARAM_GRID = [Hyperparameters(*values) for values in product((0.01, 0.001), (10, 20))]
LEAST_REGULARIZED_PARAMS = Hyperparameters(reg_param=0.001, max_iter=20)


@dataclass(frozen=True)
class CategoryModel:
    """A trained classifier from the two names, which may be null, to ``predicted_category``.

    It consists of MLlib's own stages, so ``PipelineModel.load`` reads it in any application.
    """

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> CategoryModel:
        """Read a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Write the model in place of an earlier one, but not in place of anything else."""
        held = HadoopPath(SparkSession.active(), path).names()
        if not {"metadata", "stages"}.issuperset(held):
            raise ArgumentError(f"{path} holds something other than a model")
        self.pipeline.write().overwrite().save(path)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and its ``confidence`` to rows that have both names."""
        stages = (
            self.pipeline.stages[-2:]
            if "features" in rows.columns
            else self.pipeline.stages
        )
        scored = PipelineModel(stages).transform(rows)
        confidence = F.array_max(vector_to_array(F.col("probability"))).alias(
            "confidence"
        )
        return scored.select(*rows.columns, "predicted_category", confidence)

    def probability_of(self, category: Column) -> Column:
        """The probability of a category, in rows that the pipeline has transformed."""
        labels = F.lit(self.pipeline.stages[-1].getLabels())
        return F.map_from_arrays(labels, vector_to_array(F.col("probability")))[
            category
        ]


def preview_training_data(observations: DataFrame) -> list[dict[str, Any]]:
    """Log and return a few of the rows that the classifier learns from."""
    rows = filter_eligible(observations).select(*NAMES, "category").take(_PREVIEW_ROWS)
    log.info("training rows: %s", rows)
    return [row.asDict() for row in rows]


class ExampleSplits:
    """The distinct names and categories in each ``part`` of the eligible rows, with their rows."""

    def __init__(self, observations: DataFrame, part: Column):
        distinct = (
            filter_eligible(observations)
            .groupBy(*NAMES, "category", part.alias("part"))
            .agg(F.count("*").alias("row_count"))
        )
        self._feature_stages = build_feature_stages()
        featurized = PipelineModel(self._feature_stages).transform(distinct)
        staged = stage(featurized.select(*distinct.columns, "features"))
        self.frame = staged.frame.coalesce(
            max(1, math.ceil(staged.row_count / _EXAMPLES_PER_TASK))
        )
        sums = F.sum("row_count").alias("rows"), F.sum(F.pow("row_count", 2)).alias(
            "squares"
        )
        self._sizes = self.frame.groupBy("part", "category").agg(*sums).collect()

    def of(self, *parts: Any) -> DataFrame:
        """The examples of these parts."""
        return self.frame.where(F.col("part").isin(*parts))

    def row_count(self, *parts: Any) -> int:
        """The number of rows that these parts, by default all, stand for."""
        return sum(size.rows for size in self._sizes if not parts or size.part in parts)

    def fit(self, setting: Hyperparameters, *parts: Any) -> CategoryModel:
        """Train on these parts, minimising the same penalised loss as on their single rows."""
        sizes = [size for size in self._sizes if size.part in parts]
        if not sizes:
            raise ValueError("there are no rows to learn from")
        rows_of = Counter()
        for size in sizes:
            rows_of[size.category] += size.rows
        labels = sorted(CATEGORIES, key=lambda category: (-rows_of[category], category))
        # The penalty applies to standardised features, and MLlib's variance treats a weight as one
        # precise row rather than many rows. This factor undoes the difference.
        rows = rows_of.total()
        squares = sum(size.squares for size in sizes)
        correction = max(0.0, rows - squares / rows) / max(1, rows - 1)
        regression = LogisticRegression(
            family="multinomial",
            weightCol="row_count",
            regParam=setting.reg_param * correction,
            maxIter=setting.max_iter,
        )
        # All categories are declared even if some have no rows. A model of two classes would keep a
        # summary that holds the session, and could then not be sent to tasks.
        label = (F.array_position(F.lit(labels), F.col("category")) - 1.0).alias(
            "label", metadata={"ml_attr": {"type": "nominal", "vals": labels}}
        )
        fitted = regression.fit(self.of(*parts).select("features", "row_count", label))
        naming = IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=labels
        )
        return CategoryModel(PipelineModel([*self._feature_stages, fitted, naming]))


@dataclass(frozen=True)
class ConfusionMatrix:
    """Rows by true and predicted category, from which all quality figures follow."""

    counts: dict[tuple[str, str], int]

    @classmethod
    def of_each(cls, *scored: DataFrame) -> list[ConfusionMatrix]:
        """Add up several sets of scored examples, all in one job."""
        cell = ("category", "predicted_category")
        tagged = (rows.withColumn("n", F.lit(n)) for n, rows in enumerate(scored))
        sums = (
            reduce(DataFrame.union, tagged)
            .groupBy(*cell, "n")
            .sum("row_count")
            .collect()
        )
        return [
            cls({row[:2]: row[-1] for row in sums if row.n == n})
            for n in range(len(scored))
        ]

    def metrics(self) -> dict[str, float]:
        """Accuracy, and precision and recall averaged over the categories by their true rows."""
        true_rows, predicted_rows = Counter(), Counter()
        for (true, predicted), rows in self.counts.items():
            true_rows[true] += rows
            predicted_rows[predicted] += rows
        right = {
            true: rows
            for (true, predicted), rows in self.counts.items()
            if true == predicted
        }

        def weighted(divisors: Counter) -> float:
            terms = (
                true_rows[name] * rows / divisors[name] for name, rows in right.items()
            )
            return math.fsum(terms) / (true_rows.total() or 1)

        return {
            "accuracy": sum(right.values()) / (true_rows.total() or 1),
            "weighted_precision": weighted(predicted_rows),
            "weighted_recall": weighted(true_rows),
        }


@dataclass(frozen=True)
class ExperimentResult:
    """The tuned model, and how it did on the ``scored`` test examples."""

    setting: Hyperparameters
    model: CategoryModel
    training_seconds: float
    scored: DataFrame
    confusion: ConfusionMatrix

    def summary(self) -> dict[str, Any]:
        """The chosen setting, the training time and the quality figures."""
        timing = {"training_seconds": self.training_seconds}
        return self.setting._asdict() | timing | self.confusion.metrics()


class Experiment:
    """Model selection on the fit and validation ``rows`` of a store, scored on its test rows."""

    def __init__(self, observations: DataFrame):
        self.rows = assign_splits(observations)
        self.examples = ExampleSplits(self.rows, F.col("part"))

    def search(self) -> dict[Hyperparameters, float]:
        """The validation accuracy of every setting; all are 0 if there is nothing to fit on."""
        if not self.examples.row_count("fit"):
            return dict.fromkeys(PARAM_GRID, 0.0)

        def trial(setting: Hyperparameters) -> DataFrame:
            return self.examples.fit(setting, "fit").score(
                self.examples.of("validation")
            )

        trials = (partial(trial, setting) for setting in PARAM_GRID)
        confusions = ConfusionMatrix.of_each(
            *run_concurrently(self.rows.sparkSession, *trials)
        )
        return {
            setting: own.metrics()["accuracy"]
            for setting, own in zip(PARAM_GRID, confusions)
        }

    def run(self) -> ExperimentResult:
        """Refit the best setting on the fit and validation rows together, and test it."""
        started = time.perf_counter()
        setting = select_best_params(self.search())
        model = self.examples.fit(setting, "fit", "validation")
        seconds = time.perf_counter() - started
        scored = model.score(self.examples.of("test"))
        return ExperimentResult(
            setting, model, seconds, scored, *ConfusionMatrix.of_each(scored)
        )


def select_best_params(accuracies: dict[Hyperparameters, float]) -> Hyperparameters:
    """The first of the settings with the highest accuracy."""
    return max(accuracies, key=accuracies.get)
