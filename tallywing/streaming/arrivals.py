"""Streaming jobs that ingest sightings, score them with the classifier, or apply changes."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.counts import birds
from tallywing.functions.text import parse_iso_day
from tallywing.learning.classifier import (
    LEAST_REGULARIZED_PARAMS,
    CategoryModel,
    ExampleSplits,
)
from tallywing.learning.features import NAMES, join_on_names
from tallywing.operators.polygon_index import PolygonIndex
from tallywing.plans.staging import stage
from tallywing.sources.folders import (
    HadoopPath,
    claim_state_folder,
    resolve_output_folder,
)
from tallywing.sources.layers import read_current_layer
from tallywing.sources.stores import SIGHTINGS
from tallywing.sources.tables import (
    IDENTIFIER,
    SIGHTING_COLUMNS,
    STORE_SCHEMA,
    read_observations,
)
from tallywing.store.changes import IncrementalTotals
from tallywing.streaming.feed import Feed


def with_parsed_date(raw_df: DataFrame) -> DataFrame:
    """Parse ``observation_date`` as a date, yielding null unless it is a valid ISO date."""
    return raw_df.withColumn(
        "observation_date", parse_iso_day(F.col("observation_date"))
    )


def ingest_stream(feed: Feed, areas: DataFrame, folder: str) -> DataFrame:
    """Deduplicate incoming records and append one row per area that contains each record.

    Duplicates can arrive arbitrarily late, so the state must track every distinct record. It
    stores SHA-256 digests, which are much smaller than the records.
    """
    records = with_parsed_date(feed.rows()).select(*SIGHTING_COLUMNS)
    locally_deduplicated = records.mapInArrow(_deduplicate_batches, records.schema)
    # Adding zero normalizes -0.0 to 0.0 so that equal coordinates hash the same.
    content = F.struct(
        *(F.col(c) + 0.0 if c in ("x", "y") else c for c in SIGHTING_COLUMNS)
    )
    hashed = locally_deduplicated.withColumn(
        "digest", F.unhex(F.sha2(F.to_json(content), 256))
    )
    deduplicated = hashed.dropDuplicates(["digest"]).drop("digest")
    index = PolygonIndex.build(areas)

    def assign_zipcodes(batch: DataFrame) -> DataFrame:
        # Materialize the batch: the output of a stateful operator must be computed only once.
        return index.join(stage(batch).frame)

    return feed.append_batches(
        deduplicated, assign_zipcodes, STORE_SCHEMA, folder, SIGHTINGS
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, as streaming ``dropDuplicates`` does not."""
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def score_stream(feed: Feed, training_df: DataFrame, folder: str) -> DataFrame:
    """Append each incoming row with its predicted category.

    The model is trained and saved on the first run only, so restarts reuse the same model.
    Each distinct pair of names is scored once per micro-batch.
    """
    model_path = f"{folder}/model"
    success_marker = HadoopPath(feed.spark, f"{model_path}/_SUCCESS")
    if not success_marker.exists():
        ExampleSplits(training_df, F.lit("all")).fit(
            LEAST_REGULARIZED_PARAMS, "all"
        ).save(model_path)
        success_marker.write_text("")
    model = CategoryModel.load(model_path)

    def score_batch(batch: DataFrame) -> DataFrame:
        return join_on_names(batch, model.score(batch.select(*NAMES).distinct()))

    stream_df = feed.rows().select(IDENTIFIER, *NAMES, "category")
    schema = f"{stream_df.schema.toDDL()}, predicted_category string, confidence double"
    return feed.append_batches(stream_df, score_batch, schema, folder)


def apply_change_stream(
    feed: Feed, observations: DataFrame, folder: str
) -> IncrementalTotals:
    """Apply each micro-batch of changes to the sightings store and its species totals.

    Each upsert produces exactly one row, with a null ZIP code, regardless of its location.
    """

    def with_null_zipcode(upserts: DataFrame) -> DataFrame:
        return upserts.withColumn("zipcode", F.lit(None).cast("string"))

    claim_state_folder(feed.spark, folder, "a corrected store with species totals")
    store = IncrementalTotals(
        observations, folder, with_null_zipcode, "common_name", {"birds": birds()}
    )
    feed.for_each_batch(feed.rows(), lambda changes, _: store.apply(changes), folder)
    return store


def stream_prepare_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw sightings into a store, dropping duplicates and assigning ZIP codes."""
    feed = Feed.of_table(spark, data_dir, "raw_observations")
    folder = resolve_output_folder(spark, output, "streamed-store")
    return ingest_stream(feed, read_current_layer(spark, data_dir), folder)


def stream_category_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score a stream of raw sightings with a saved classifier trained on the store."""
    feed = Feed.of_table(spark, data_dir, "raw_observations")
    folder = resolve_output_folder(spark, output, "streamed-scores")
    return score_stream(feed, read_observations(spark, data_dir), folder)


def stream_apply_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream upserts and deletes into the store and return the updated per-species totals."""
    feed = Feed.of_table(spark, data_dir, "observation_changes")
    folder = resolve_output_folder(spark, output, "streamed-changes")
    return apply_change_stream(
        feed, read_observations(spark, data_dir), folder
    ).totals()
