"""Batch processing of saved job requests, with one shared scan instead of one per request."""

import logging
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywing.functions.counts import bird_count, share
from tallywing.functions.text import parse_us_date
from tallywing.operators.range_index import BOX_AXES, DATE_AXES, Axis, RangeIndex
from tallywing.plans.concurrency import run_concurrently
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage
from tallywing.reports.shares import sum_birds_by_zip_and_name
from tallywing.sources.csv_reports import write_csv
from tallywing.sources.folders import resolve_output_folder
from tallywing.sources.tables import IDENTIFIER, read_observations, read_table

log = logging.getLogger(__name__)

_DATE_ARGUMENTS = ("start_date", "end_date")
_BOX_ARGUMENTS = ("x_min", "y_min", "x_max", "y_max")
# Required arguments for each job type. Any other arguments on a request are ignored.
_ARGUMENTS_BY_JOB = {
    "range-report": _DATE_ARGUMENTS + _BOX_ARGUMENTS,
    "time-analysis": _DATE_ARGUMENTS,
    "zipcode-ratio": ("species_name",),
}
_REQUESTS_PER_BUNDLE = 256


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unvalidated saved requests."""
    return read_table(spark, data_dir, "report_requests")


def _parse_argument(argument: str) -> Column:
    """Parse an argument column, returning null for missing or malformed values."""
    value = F.col(argument)
    if argument in _DATE_ARGUMENTS:
        return parse_us_date(value)
    return (
        F.when(F.abs(value) < math.inf, value) if argument in _BOX_ARGUMENTS else value
    )


def get_valid_requests(requests: DataFrame, job: str) -> DataFrame:
    """Return the ``request_id`` and parsed arguments of each valid request for ``job``."""
    parsed_cols = [
        _parse_argument(argument).alias(argument) for argument in _ARGUMENTS_BY_JOB[job]
    ]
    return (
        requests.where(F.col("job_name") == job)
        .select("request_id", *parsed_cols)
        .dropna()
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return invalid requests with the ``reason`` and ``argument`` of their first failed check."""

    def build_error(reason: str, argument: str) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"), F.lit(argument).alias("argument")
        )

    def validate_argument(argument: str) -> Column:
        missing = F.when(
            F.col(argument).isNull(), build_error("missing argument", argument)
        )
        return missing.when(
            _parse_argument(argument).isNull(),
            build_error("malformed argument", argument),
        )

    first_error = build_error("unknown job", "job_name")
    for job, arguments in _ARGUMENTS_BY_JOB.items():
        argument_error = F.coalesce(*map(validate_argument, arguments))
        first_error = F.when(F.col("job_name") == job, argument_error).otherwise(
            first_error
        )
    validated_df = requests.select(
        "request_id", "job_name", F.inline(F.array(first_error))
    )
    return validated_df.where(F.col("reason").isNotNull())


def answer_range_reports(observations: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the observations within each range report's date range and bounding box."""
    matches_df = RangeIndex.build(get_valid_requests(requests, "range-report")).join(
        observations
    )
    return matches_df.select("request_id", "x", "y", IDENTIFIER, "observation_date")


def answer_time_analyses(observations: DataFrame, requests: DataFrame) -> DataFrame:
    """Rank species by total count in each requested date range, using pre-aggregated daily totals."""
    daily_df = observations.groupBy("observation_date", "common_name").agg(
        F.sum(bird_count()).alias("readable")
    )
    rank_window = Window.partitionBy("request_id").orderBy(
        F.desc_nulls_last("num_observations")
    )
    return (
        RangeIndex.build(get_valid_requests(requests, "time-analysis"), DATE_AXES)
        .join(daily_df)
        .groupBy("request_id", "common_name")
        .agg(F.sum("readable").alias("num_observations"))
        .withColumn("species_rank", F.rank().over(rank_window))
    )


def answer_share_requests(observations: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each requested species' share in every ZIP code, including zero shares.

    The result is inherently a cross product of requests and ZIP codes. Each ZIP code is aggregated
    to one row with a map of counts for the requested species, and that row is replicated to each
    small hash bucket of requests. The work is therefore proportional to the output size and can be
    spread over as many tasks as there are buckets.
    """
    valid_requests = stage(get_valid_requests(requests, "zipcode-ratio"))
    num_buckets = max(1, math.ceil(valid_requests.row_count / _REQUESTS_PER_BUNDLE))
    bucketed_requests = valid_requests.with_numbers(
        {"bundle": F.pmod(F.hash("request_id"), num_buckets)}
    )
    species_df = valid_requests.frame.selectExpr(
        "species_name", "true AS requested"
    ).distinct()
    totals_df = sum_birds_by_zip_and_name(observations).withColumnRenamed(
        "common_name", "species_name"
    )
    map_entry = F.when(F.col("requested"), F.struct("species_name", "birds"))
    zip_totals_df = (
        lookup_join(
            totals_df,
            valid_requests.repeated(species_df, valid_requests.row_count),
            ["species_name"],
            "left",
        )
        .groupBy("zipcode")
        .agg(
            F.sum("birds").alias("total"),
            F.map_from_entries(F.collect_list(map_entry)).alias("of"),
        )
        .withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))))
    )
    species_birds = F.coalesce(F.try_element_at("of", "species_name"), F.lit(0))
    joined_df = lookup_join(zip_totals_df, bucketed_requests, ["bundle"])
    return joined_df.select(
        "request_id", "zipcode", share(species_birds, "total").alias("ratio")
    )


def diagnose_empty_reports(observations: DataFrame, requests: DataFrame) -> DataFrame:
    """Return empty range reports with a cause and the row counts for the dates or box alone."""
    visits_df = stage(observations.groupBy("x", "y", "observation_date").count()).frame
    valid_df = get_valid_requests(requests, "range-report")
    matched_df = (
        RangeIndex.build(valid_df).join(visits_df).select("request_id").distinct()
    )
    unmatched_df = stage(valid_df.join(matched_df, "request_id", "left_anti")).frame

    def count_rows_within(axes: tuple[Axis, ...], output_col: str) -> DataFrame:
        points_df = visits_df.groupBy(*(axis.value for axis in axes)).agg(
            F.sum("count").alias("count")
        )
        joined_df = RangeIndex.build(unmatched_df, axes).join(points_df)
        return joined_df.groupBy("request_id").agg(F.sum("count").alias(output_col))

    is_reversed = F.greatest(
        *(F.col(axis.low) > F.col(axis.high) for axis in DATE_AXES + BOX_AXES)
    )
    no_date_matches = F.col("rows_in_dates") == 0
    no_box_matches = F.col("rows_in_box") == 0
    cause = (
        F.when(is_reversed, "reversed")
        .when(no_date_matches & no_box_matches, "both")
        .when(no_date_matches, "dates")
        .when(no_box_matches, "box")
        .otherwise("combination")
    )
    return (
        unmatched_df.join(
            count_rows_within(DATE_AXES, "rows_in_dates"), "request_id", "left"
        )
        .join(count_rows_within(BOX_AXES, "rows_in_box"), "request_id", "left")
        .fillna(0, ["rows_in_dates", "rows_in_box"])
        .select("request_id", "rows_in_dates", "rows_in_box", cause.alias("cause"))
    )


def _process_requests(
    handler: Callable[[DataFrame, DataFrame], DataFrame],
    spark: SparkSession,
    data_dir: str,
    job: str,
    folder: str,
) -> DataFrame:
    """Process one job's requests and write rejected ones as CSV, except those of other known jobs."""
    observations = read_observations(spark, data_dir)
    requests = read_requests(spark, data_dir)

    def write_rejected() -> None:
        is_other_job = F.col("job_name").isin(
            *(name for name in _ARGUMENTS_BY_JOB if name != job)
        )
        rejected_df = get_rejected_requests(
            requests.where(F.col("job_name").isNull() | ~is_other_job)
        )
        log.info(
            "%s: refused %d requests", job, write_csv(rejected_df, f"{folder}/refused")
        )

    return run_concurrently(
        spark, lambda: handler(observations, requests), write_rejected
    )[0]


def refused_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved requests that fail validation, with the reason for each."""
    return get_rejected_requests(read_requests(spark, data_dir))


def batch_range_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all saved range reports, writing the results and rejected requests as CSV."""
    folder = resolve_output_folder(spark, output, "batch-range-reports")
    matches_df = _process_requests(
        answer_range_reports, spark, data_dir, "range-report", folder
    )
    result_df = stage(matches_df).frame
    log.info("range-report: wrote %d rows", write_csv(result_df, f"{folder}/rows"))
    return result_df


def batch_species_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all saved date-range analyses, writing rejected requests as CSV."""
    folder = resolve_output_folder(spark, output, "batch-species-counts")
    return _process_requests(
        answer_time_analyses, spark, data_dir, "time-analysis", folder
    )


def batch_zip_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved species share requests for every ZIP code."""
    return answer_share_requests(
        read_observations(spark, data_dir), read_requests(spark, data_dir)
    )


def empty_report_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why saved range reports return no rows: the date range, bounding box or both."""
    observations = read_observations(spark, data_dir)
    return diagnose_empty_reports(observations, read_requests(spark, data_dir))
