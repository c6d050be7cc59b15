"""Data quality checks and deduplication for raw sightings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.counts import bird_count
from tallywing.functions.geometry import is_valid_point
from tallywing.functions.text import is_blank, parse_iso_day
from tallywing.results import JobResult, timed
from tallywing.sources.folders import resolve_output_folder
from tallywing.sources.tables import (
    IDENTIFIER,
    SIGHTING_COLUMNS,
    read_observations,
    read_table,
    write_table,
)

# Sort columns for selecting the latest version of a sighting, in order of precedence.
_VERSION_ORDER = (
    "last_edited_date",
    "observation_count",
    "observation_date",
    "common_name",
    "scientific_name",
    "category",
    "x",
    "y",
)


def build_violation_flags() -> dict[str, Column]:
    """Build a non-null boolean column per validation rule, true when a row violates the rule."""
    return {
        "bad_point": ~F.coalesce(is_valid_point(), F.lit(False)),
        "bad_date": parse_iso_day(F.col("observation_date")).isNull(),
        "bad_count": F.coalesce(bird_count(), F.lit(-1)) < 0,
        "bad_name": is_blank(F.col("common_name")) | is_blank(F.col("scientific_name")),
    }


@timed
def quarantine(delivered: DataFrame, folder: str) -> JobResult:
    """Write valid rows to ``accepted`` and invalid rows, with their flags, to ``quarantined``."""
    flags = build_violation_flags()
    flagged_df = delivered.withColumns(flags)
    is_invalid = F.expr(" OR ".join(flags))
    accepted = write_table(
        flagged_df.where(~is_invalid).drop(*flags), f"{folder}/accepted"
    )
    violation_counts = {flag: F.count_if(flag) for flag in flags}
    quarantined = write_table(
        flagged_df.where(is_invalid), f"{folder}/quarantined", **violation_counts
    )
    details = {"accepted": accepted.row_count} | quarantined.figures
    return JobResult(
        quarantined.frame,
        accepted.row_count + quarantined.row_count,
        quarantined.row_count,
        details,
    )


def get_latest_versions(delivered: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest version of each sighting and its number of input rows.

    Uses a max aggregate rather than a window, so partial aggregation reduces a frequently edited
    sighting to one row per task before the shuffle. ``extra_cols`` are included in the output and
    act as final tie-breakers.
    """
    latest_version = F.max(F.struct(*_VERSION_ORDER, *extra_cols)).alias("winner")
    latest_df = delivered.groupBy(IDENTIFIER).agg(
        latest_version, F.count("*").alias("delivered_rows")
    )
    value_cols = (
        f"winner.{name}"
        for name in (*SIGHTING_COLUMNS, *extra_cols)
        if name != IDENTIFIER
    )
    return latest_df.select(IDENTIFIER, *value_cols, "delivered_rows")


def normalize_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sighting's free-text count alongside the parsed value used in aggregations."""
    parsed_count = bird_count().alias("bird_count")
    return read_observations(spark, data_dir).select(
        IDENTIFIER, "observation_count", parsed_count
    )


def validate_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine raw sightings with an invalid point, date, count or name."""
    raw_df = read_table(spark, data_dir, "raw_observations")
    quarantined_df = quarantine(
        raw_df, resolve_output_folder(spark, output, "validation")
    ).rows
    return quarantined_df.select(IDENTIFIER, *build_violation_flags())


def latest_observation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate edited and redelivered sightings, keeping the latest version of each."""
    return get_latest_versions(read_table(spark, data_dir, "raw_observations"))
