"""Toxicity classifier using gradient-boosted trees on dense features with isotonic calibration."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.llm.corpus import (
    ColumnBatch,
    to_list_array,
    join_lookup,
    is_broadcastable,
    join_skewed,
    keeps_other_columns,
    map_batches,
    deduplicate_by_id,
    working_steps,
)
from tallywing.llm.sparse_join import bloom_join
from tallywing.llm.toxicity_features import (
    LIFT_LEVELS,
    TermBatch,
    extract_dense_features,
    lift,
)
from tallywing.plans.staging import StagedTable, stage
from tallywing.sources.tables import create_small_df

_CALIBRATION_INTERVAL = 5
_FIT_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters and training data limits.

    The lexicon is built from all labelled documents. The trees and the calibration are fitted on at
    most ``max_fit_rows`` of them, sampled by text hash. If the lexicon is too large to broadcast in
    full, ``max_lexicon_terms`` terms are broadcast and the rest are joined to the texts, which
    gives the same scores.
    """

    max_fit_rows: int = 100_000
    max_lexicon_terms: int = 50_000
    tree_count: int = 20
    tree_depth: int = 4
    step_size: float = 0.25


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate toxicity, with their ``toxic`` and ``clean`` document frequencies.

    If the lexicon is too large to broadcast, ``terms`` holds the most frequent terms and
    ``overflow`` holds the rest.
    """

    terms: pa.Table
    toxic_share: float
    overflow: StagedTable | None = None

    def add_features(self, docs: DataFrame, label_col: str | None = None) -> DataFrame:
        """Add a ``features`` column. Pass ``label_col`` for documents used to build the lexicon."""
        broadcast_terms = docs.sparkSession.sparkContext.broadcast(self.terms)
        toxic_share = self.toxic_share

        def featurize(batch: pa.RecordBatch) -> ColumnBatch:
            labels = label_col and batch[label_col].to_numpy(zero_copy_only=False)
            terms = broadcast_terms.value
            if "entries" in batch.column_names:
                overflow_terms = pa.Table.from_struct_array(batch["entries"].flatten())
                terms = pa.concat_tables(
                    [terms, overflow_terms.cast(terms.schema)]
                ).combine_chunks()
            features = extract_dense_features(batch["text"], terms, toxic_share, labels)
            return {
                "features": to_list_array(
                    features.ravel(), np.full(len(features), features.shape[1])
                )
            }

        texts = (
            docs
            if self.overflow is None
            else _with_lexicon_entries(docs, self.overflow)
        )
        featurized = map_batches(
            texts, featurize, "features array<double>", docs.columns
        )
        return featurized.withColumn("features", array_to_vector("features"))


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted lexicon, classifier and calibration needed to score a text."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel | None:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Identical texts are deduplicated and labelled by majority vote, with ties counted as toxic.
    Other label values and labels with no matching document are ignored. Returns None unless both
    classes are present.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    with working_steps(docs.sparkSession) as stage_output:
        examples = _deduplicate_examples(texts, labels)
        toxic_share = examples.figures["toxic_share"]
        if toxic_share in (None, 0, 1):
            return None
        labelled = bloom_join(texts, examples)
        lexicon = _build_lexicon(
            labelled, toxic_share, settings.max_lexicon_terms, stage_output
        )
        sample = stage(examples.frame.orderBy("draw").limit(settings.max_fit_rows))
        training_data = stage(
            lexicon.add_features(bloom_join(texts, sample), "is_toxic").drop("text")
        )
        return ToxicityModel(lexicon, *_fit_calibrated_trees(training_data, settings))


@keeps_other_columns
def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score``, the estimated probability that the text as a whole is toxic.

    Rows are scored independently, so duplicates and null ids are preserved, and no shuffle is
    needed unless the lexicon has an overflow table. Null texts and texts without words score 0, as
    does every text if ``model`` is None. Other columns pass through and do not affect the score,
    except that an existing ``score`` column is replaced.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    scored = model.calibration.transform(
        _with_raw_score(model.trees, model.lexicon.add_features(docs))
    )
    has_words = F.element_at(vector_to_array("features"), -1) > 0
    score = F.when(has_words, F.col("score")).otherwise(0.0)
    return scored.select(*docs.columns, score.alias("score"))


def _deduplicate_examples(texts: DataFrame, labels: DataFrame) -> StagedTable:
    """Return ``draw`` (the text hash), ``doc_id`` and ``is_toxic`` per distinct labelled text."""
    valid_labels = labels.selectExpr("doc_id", "CAST(toxic AS int) AS toxic").where(
        "toxic IN (0, 1)"
    )
    hashed = texts.select("doc_id", F.xxhash64("text").alias("draw"))
    by_hash = hashed.join(valid_labels, "doc_id").groupBy("draw")
    examples = by_hash.agg(
        F.expr("min(doc_id) AS doc_id"), F.expr("avg(toxic) >= 0.5 AS is_toxic")
    )
    return stage(examples, toxic_share=F.avg(F.col("is_toxic").cast("int")))


def _build_lexicon(
    labelled: DataFrame,
    toxic_share: float,
    max_broadcast_terms: int,
    stage_output: Callable[..., StagedTable],
) -> Lexicon:
    def count_terms(batch: pa.RecordBatch) -> ColumnBatch:
        terms = TermBatch.of(batch["text"])
        toxic, clean = terms.document_counts(
            batch["is_toxic"].to_numpy(zero_copy_only=False)
        )
        return {"term": terms.terms, "toxic": toxic, "clean": clean}

    counts = map_batches(labelled, count_terms, "term string, toxic long, clean long")
    totals = counts.groupBy("term").agg(
        *(F.sum(label).alias(label) for label in ("toxic", "clean"))
    )
    # Keep a term if it reaches the lowest lift level with one clean document left out of its counts.
    term_lift = lift(
        F.col("toxic"), F.greatest(F.col("clean") - 1, F.lit(0)), toxic_share
    )
    toxic_terms = stage(totals.where(term_lift >= LIFT_LEVELS[0]))
    if toxic_terms.row_count <= max_broadcast_terms or is_broadcastable(toxic_terms):
        return Lexicon(toxic_terms.frame.toArrow().combine_chunks(), toxic_share)
    top_terms = stage(
        toxic_terms.frame.orderBy(F.expr("toxic + clean").desc(), "term").limit(
            max_broadcast_terms
        )
    )
    overflow = stage_output(
        join_lookup(toxic_terms.frame, top_terms.select("term"), "left_anti", "term")
    )
    return Lexicon(top_terms.frame.toArrow().combine_chunks(), toxic_share, overflow)


def _with_lexicon_entries(docs: DataFrame, lexicon: StagedTable) -> DataFrame:
    """Add ``entries``, the lexicon rows that match the terms in each text.

    Texts with colliding hashes share their entries, which is harmless because lookups are by term.
    """

    def explode_terms(batch: pa.RecordBatch) -> ColumnBatch:
        terms = TermBatch.of(batch["text"])
        text_idx, term_idx = terms.uses()
        return {
            "text_hash": batch["text_hash"].take(text_idx),
            "term": terms.terms.take(term_idx),
        }

    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    texts = hashed.select("text_hash", "text")
    text_terms = map_batches(texts, explode_terms, "text_hash long, term string")
    entries = F.collect_set(F.struct(*lexicon.frame.columns)).alias("entries")
    with working_steps(docs.sparkSession) as stage_output:
        entries_by_hash = stage_output(
            join_skewed(text_terms, lexicon, "term").groupBy("text_hash").agg(entries)
        )
    return join_skewed(hashed, entries_by_hash, "text_hash", "left").drop("text_hash")


def _fit_calibrated_trees(
    training_data: StagedTable, settings: ToxicitySettings
) -> tuple[GBTClassificationModel, IsotonicRegressionModel]:
    # Training runs one job per level of each tree, so it is fastest with few partitions.
    labelled = (
        training_data.frame.coalesce(1 + training_data.row_count // _FIT_ROWS_PER_TASK)
        .sortWithinPartitions("draw")
        .withColumn("label", F.col("is_toxic").cast("double"))
    )
    # Never hold out the first example of a class, so the trees always train on both classes.
    min_hashes = [
        text_hash
        for _, text_hash in training_data.frame.groupBy("is_toxic")
        .min("draw")
        .collect()
    ]
    is_holdout = (F.col("draw") % _CALIBRATION_INTERVAL == 0) & ~F.col("draw").isin(
        min_hashes
    )
    classifier = GBTClassifier(
        maxIter=settings.tree_count,
        maxDepth=settings.tree_depth,
        stepSize=settings.step_size,
        minInstancesPerNode=min(20, 1 + training_data.row_count // 100),
        maxBins=64,
        seed=1,
    )
    trees = classifier.fit(labelled.where(~is_holdout))
    # Anchor points at 0 and 1 keep the calibration defined however small the holdout set is.
    anchors = [{"vote": value, "label": value} for value in (0.0, 1.0)]
    points = _with_raw_score(trees, labelled.where(is_holdout)).select("vote", "label")
    points = points.union(
        create_small_df(points.sparkSession, anchors, "vote double, label double")
    )
    # Pre-aggregate to avoid skew: most documents share a raw score and would land in one task.
    weighted_points = points.groupBy("vote").agg(
        F.avg("label").alias("label"), F.count("*").alias("rows")
    )
    isotonic = IsotonicRegression(
        featuresCol="vote", weightCol="rows", predictionCol="score"
    )
    return trees, isotonic.fit(stage(weighted_points).frame)


def _with_raw_score(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``vote``, the uncalibrated probability predicted by the trees."""
    raw_score = vector_to_array("probability")[1]
    return trees.transform(df).select(*df.columns, raw_score.alias("vote"))
