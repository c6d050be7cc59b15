"""``time-analysis``: the species seen within a date range, ranked by their birds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.counts import bird_count
from tallywing.parameters import DEFAULT_DATES, DateRange
from tallywing.plans.concurrency import run_concurrently
from tallywing.plans.staging import stage
from tallywing.results import JobResult, timed
from tallywing.sources.csv_reports import write_csv_report
from tallywing.sources.folders import resolve_output_folder
from tallywing.sources.stores import read_store, filter_by_date_range
from tallywing.sources.tables import table_path


def sum_counts_by_name(observations: DataFrame, dates: DateRange) -> DataFrame:
    """Sum bird counts per common name within the date range; null if no count is parseable."""
    total = F.sum(bird_count()).alias("num_observations")
    return filter_by_date_range(observations, dates).groupBy("common_name").agg(total)


@timed
def time_analysis(
    spark: SparkSession, store: str, dates: DateRange, output: str, parts: int = 1
) -> JobResult:
    """Write species totals for the date range as CSV, sorted by count descending, then by name."""
    observations = read_store(spark, store)
    totals, input_count = run_concurrently(
        spark,
        lambda: stage(sum_counts_by_name(observations, dates)),
        observations.count,
    )
    sort_order = (F.desc_nulls_last("num_observations"), F.asc("common_name"))
    write_csv_report(totals.frame, output, sort_order, parts)
    return JobResult(totals.frame, input_count, totals.row_count)


def species_counts_in_range(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = DEFAULT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Sum bird counts per species within a date range and write the ranking as CSV."""
    output_dir = resolve_output_folder(spark, output, "species-counts")
    return time_analysis(
        spark, table_path(data_dir, "observations"), dates, output_dir
    ).rows
