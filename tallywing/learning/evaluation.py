"""Evaluate the category classifier by hyperparameters, by category and on unseen names."""

import logging
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.counts import sum_where
from tallywing.functions.text import strip
from tallywing.learning.classifier import (
    ExampleSplits,
    Experiment,
    Hyperparameters,
    select_best_params,
)
from tallywing.learning.features import CATEGORIES, NAMES
from tallywing.plans.concurrency import run_concurrently
from tallywing.plans.staging import stage
from tallywing.sources.tables import read_observations, create_small_df

log = logging.getLogger(__name__)

FOLDS = range(1, 6)
# Further iterations change fewer than 1% of predictions.
_FOLD_SETTING = Hyperparameters(reg_param=0.01, max_iter=40)


def compare_hyperparameters(observations: DataFrame) -> DataFrame:
    """Return the validation accuracy of each hyperparameter combination, flagging the best."""
    experiment = Experiment(observations)
    accuracies = experiment.search()
    row_counts = {
        "eligible_rows": experiment.examples.row_count(),
        "fit_rows": experiment.examples.row_count("fit"),
        "validation_rows": experiment.examples.row_count("validation"),
    }
    best_params = select_best_params(accuracies)
    rows = [
        params._asdict()
        | row_counts
        | {"accuracy": accuracy, "is_best": params == best_params}
        for params, accuracy in accuracies.items()
    ]
    schema = (
        "reg_param double, max_iter int, eligible_rows bigint, fit_rows bigint, "
        "validation_rows bigint, accuracy double, is_best boolean"
    )
    return create_small_df(observations.sparkSession, rows, schema)


def compute_confusion_matrix(observations: DataFrame) -> DataFrame:
    """Return all 16 cells of the tuned model's confusion matrix, each with the overall metrics."""
    confusion = Experiment(observations).run().confusion
    rows = [
        {"category": actual, "predicted_category": predicted}
        | {"row_count": confusion.counts.get((actual, predicted), 0)}
        | confusion.metrics()
        for actual, predicted in product(CATEGORIES, repeat=2)
    ]
    schema = (
        "category string, predicted_category string, row_count bigint, accuracy double, "
        "weighted_precision double, weighted_recall double"
    )
    return create_small_df(observations.sparkSession, rows, schema)


def cross_validate_by_name(observations: DataFrame) -> DataFrame:
    """Return out-of-fold predictions from cross-validation grouped by normalized common name.

    A row-level split leaks nearly every name into both training and test data, so it only measures
    memorization. Here all rows for a name are held out together. If all names fall into one fold,
    there is no training data and predictions are null.
    """
    normalized_name = F.lower(strip(F.coalesce("common_name", F.lit(""))))
    examples = ExampleSplits(
        observations, (F.pmod(F.xxhash64(normalized_name), len(FOLDS)) + 1).cast("int")
    )

    def predict_fold(fold: int) -> DataFrame:
        train_folds = [other for other in FOLDS if other != fold]
        if examples.row_count(*train_folds):
            scored_df = examples.fit(_FOLD_SETTING, *train_folds).score(
                examples.of(fold)
            )
        else:
            scored_df = examples.of(fold).withColumn(
                "predicted_category", F.lit(None).cast("string")
            )
        return scored_df.select(
            *NAMES,
            "category",
            "row_count",
            F.col("part").alias("fold"),
            "predicted_category"
        )

    fold_dfs = run_concurrently(
        observations.sparkSession, *(partial(predict_fold, fold) for fold in FOLDS)
    )
    return reduce(DataFrame.union, fold_dfs)


def compute_accuracy_by_fold(predictions_df: DataFrame) -> DataFrame:
    """Return the accuracy per fold, plus the overall accuracy in a rollup row with a null fold."""
    correct_count = sum_where(
        F.col("category") == F.col("predicted_category"), F.col("row_count")
    )
    return predictions_df.rollup("fold").agg(
        F.try_divide(correct_count, F.sum("row_count")).alias("accuracy")
    )


def category_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier's four hyperparameter combinations on the validation split."""
    return compare_hyperparameters(read_observations(spark, data_dir))


def category_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tuned classifier's confusion matrix and metrics on the test split."""
    return compute_confusion_matrix(read_observations(spark, data_dir))


def category_unseen_name_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the classifier on names not seen during training."""
    predictions_df = stage(
        cross_validate_by_name(read_observations(spark, data_dir))
    ).frame
    for fold, accuracy in compute_accuracy_by_fold(predictions_df).collect():
        log.info("accuracy on unseen names, fold %s: %s", fold or "overall", accuracy)
    return predictions_df
