"""Streaming jobs that maintain aggregate tables incrementally.

Each job maps input rows to partial aggregates and defines how to combine them. The persisted table
is the only state, and it grows with the number of keys rather than the number of sightings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.counts import birds, species_bird_count, share, sum_columns
from tallywing.operators.polygon_index import PolygonIndex
from tallywing.operators.range_index import RangeIndex
from tallywing.parameters import DEFAULT_SPECIES
from tallywing.reports.saved_requests import read_requests, get_valid_requests
from tallywing.sources.folders import claim_state_folder, resolve_output_folder
from tallywing.sources.layers import read_current_layer
from tallywing.sources.tables import IDENTIFIER
from tallywing.sources.versions import VersionedFolder
from tallywing.streaming.arrivals import with_parsed_date
from tallywing.streaming.feed import NOTICES, Feed

LATENESS_THRESHOLD_DAYS = 30

_DATE_COLUMN = "observation_date"
_NOTICE_SCHEMA = (
    "zipcode string, common_name string, first_date date, first_identifier string, "
    "notice string, batch_id bigint"
)


def track_shares(feed: Feed, areas: DataFrame, species: str, folder: str) -> DataFrame:
    """Maintain a table of the species' share of birds in each ZIP area with sightings."""

    def combine(partials: DataFrame) -> DataFrame:
        totals = partials.groupBy("zipcode").agg(
            *sum_columns("total_birds", "species_birds")
        )
        return totals.withColumn("ratio", share("species_birds", "total_birds"))

    def to_partials(batch: DataFrame) -> DataFrame:
        return index.join(batch).select(
            "zipcode",
            birds().alias("total_birds"),
            species_bird_count(species).alias("species_birds"),
        )

    claim_state_folder(feed.spark, folder, f"shares of {species}")
    index = PolygonIndex.build(areas)
    return feed.keep_current(to_partials, ["zipcode"], combine, folder)


def track_weekly_totals(feed: Feed, folder: str) -> DataFrame:
    """Maintain a table of row, bird and late-report counts per species and observation week."""

    def combine(partials: DataFrame) -> DataFrame:
        grouped = partials.groupBy("week_start", "common_name")
        totals = grouped.agg(*sum_columns("row_count", "birds", "late_rows"))
        return totals.where(F.col("week_start").isNotNull())

    def to_partials(batch: DataFrame) -> DataFrame:
        is_late = (
            F.datediff(F.to_date("last_edited_date"), _DATE_COLUMN)
            > LATENESS_THRESHOLD_DAYS
        )
        return with_parsed_date(batch).select(
            F.date_sub(_DATE_COLUMN, F.weekday(_DATE_COLUMN)).alias("week_start"),
            "common_name",
            F.lit(1).alias("row_count"),
            birds().alias("birds"),
            F.when(is_late, 1).otherwise(0).alias("late_rows"),
        )

    return feed.keep_current(
        to_partials, ["week_start", "common_name"], combine, folder
    )


def track_range_reports(feed: Feed, requests: DataFrame, folder: str) -> DataFrame:
    """Maintain a table of the count and date range of sightings matching each saved range report."""

    def combine(partials: DataFrame) -> DataFrame:
        return partials.groupBy("request_id").agg(
            *sum_columns("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )

    def to_partials(batch: DataFrame) -> DataFrame:
        return index.join(with_parsed_date(batch)).selectExpr(
            "request_id",
            "1 AS row_count",
            f"{_DATE_COLUMN} AS first_date",
            f"{_DATE_COLUMN} AS last_date",
        )

    index = RangeIndex.build(get_valid_requests(requests, "range-report"))
    return feed.keep_current(to_partials, ["request_id"], combine, folder)


def track_first_sightings(feed: Feed, folder: str) -> DataFrame:
    """Maintain the first and last sighting dates per species and ZIP code, and a log of notices."""
    key_columns = ["zipcode", "common_name"]
    first_sighting = F.struct("first_date", "first_identifier")

    def combine(partials: DataFrame) -> DataFrame:
        date_ranges = partials.groupBy(*key_columns).agg(
            F.min(first_sighting).alias("first"), F.max("last_date").alias("last_date")
        )
        return date_ranges.select(*key_columns, "first.*", "last_date")

    def build_notices(before: DataFrame, after: DataFrame) -> DataFrame:
        notice_type = F.when(F.col("former").isNull(), "new").otherwise("corrected")
        return (
            after.join(
                before.select(*key_columns, first_sighting.alias("former")),
                key_columns,
                "left",
            )
            .where(~first_sighting.eqNullSafe(F.col("former")))
            .select(
                *key_columns,
                "first_date",
                "first_identifier",
                notice_type.alias("notice"),
            )
        )

    def to_partials(batch: DataFrame) -> DataFrame:
        valid_df = batch.dropna(subset=[*key_columns, _DATE_COLUMN]).select(
            *key_columns, _DATE_COLUMN, IDENTIFIER, _DATE_COLUMN
        )
        return valid_df.toDF(
            *key_columns, "first_date", "first_identifier", "last_date"
        )

    return feed.keep_current(to_partials, key_columns, combine, folder, build_notices)


def read_first_sighting_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``new`` and ``corrected`` first-sighting notices with their batch IDs."""
    return VersionedFolder(spark, folder).read(NOTICES, _NOTICE_SCHEMA)


def stream_zip_species_ratio(
    spark: SparkSession,
    data_dir: str,
    species: str = DEFAULT_SPECIES,
    output: str | None = None,
) -> DataFrame:
    """Maintain one species' share per ZIP area from a stream of raw sightings."""
    feed = Feed.of_table(spark, data_dir, "raw_observations")
    folder = resolve_output_folder(spark, output, "streamed-shares")
    return track_shares(feed, read_current_layer(spark, data_dir), species, folder)


def stream_species_weekly_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain weekly totals per species, including a count of rows reported over 30 days late."""
    feed = Feed.of_table(spark, data_dir, "raw_observations")
    return track_weekly_totals(
        feed, resolve_output_folder(spark, output, "streamed-weeks")
    )


def stream_range_watch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running count for each saved range report that incoming sightings match."""
    feed = Feed.of_table(spark, data_dir, "raw_observations")
    folder = resolve_output_folder(spark, output, "streamed-range-tallies")
    return track_range_reports(feed, read_requests(spark, data_dir), folder)


def stream_first_sightings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each species' first sighting per ZIP code, and a correction if an earlier one arrives."""
    feed = Feed.of_table(spark, data_dir, "observations")
    return track_first_sightings(
        feed, resolve_output_folder(spark, output, "streamed-first-sightings")
    )
