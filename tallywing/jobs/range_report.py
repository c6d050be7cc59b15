"""``range-report``: where and when birds were seen within a date range and a box."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.parameters import DEFAULT_BOX, DEFAULT_DATES, BoundingBox, DateRange
from tallywing.reports.summaries import extent_aggregates
from tallywing.results import JobResult, timed
from tallywing.sources.csv_reports import write_csv_report
from tallywing.sources.folders import resolve_output_folder
from tallywing.sources.stores import read_store, filter_by_date_range
from tallywing.sources.tables import IDENTIFIER, table_path


def filter_sightings(
    observations: DataFrame, dates: DateRange, box: BoundingBox
) -> DataFrame:
    """Return the coordinates, ID and date of matching rows. All six bounds are pushed down."""
    filtered_df = filter_by_date_range(observations, dates).where(box.contains())
    return filtered_df.select("x", "y", IDENTIFIER, "observation_date")


@timed
def report_range(
    spark: SparkSession,
    store: str,
    dates: DateRange,
    box: BoundingBox,
    output: str,
    parts: int = 1,
) -> JobResult:
    """Write observations within the date range and bounding box as CSV, and summarize the store.

    The report is written even when empty, so that stale output is never mistaken for the current
    result. In that case the result details explain why nothing matched.
    """
    observations = read_store(spark, store)
    stats = observations.agg(
        *extent_aggregates(),
        F.count_if(dates.contains()).alias("rows_in_dates"),
        F.count_if(box.contains()).alias("rows_in_box"),
        F.count_if(dates.contains() & box.contains()).alias("matches"),
    ).first()
    details = {"schema": observations.schema.simpleString()} | stats.asDict()
    row_count = details.pop("row_count")
    match_count = details.pop("matches")
    if not match_count:
        details["nothing_matched"] = _explain_empty_result(
            dates, box, stats.rows_in_dates, stats.rows_in_box
        )
    report_df = filter_sightings(observations, dates, box)
    write_csv_report(report_df, output, parts=parts)
    return JobResult(report_df, row_count, match_count, details)


def _explain_empty_result(
    dates: DateRange, box: BoundingBox, rows_in_dates: int, rows_in_box: int
) -> list[str]:
    reasons = []
    if dates.start > dates.end:
        reasons.append("the start date is after the end date")
    elif not rows_in_dates:
        reasons.append("no sighting has a readable date within the range")
    if box.x_min > box.x_max or box.y_min > box.y_max:
        reasons.append("a minimum of the box is above its maximum")
    elif not rows_in_box:
        reasons.append(
            "no sighting lies within the box; x is longitude and y is latitude"
        )
    return reasons or [
        "there are sightings within the dates and within the box, but none in both"
    ]


def range_report(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = DEFAULT_DATES,
    box: BoundingBox = DEFAULT_BOX,
    output: str | None = None,
) -> DataFrame:
    """Return the observations within a date range and a bounding box, and write them as CSV."""
    output_dir = resolve_output_folder(spark, output, "range-report")
    return report_range(
        spark, table_path(data_dir, "observations"), dates, box, output_dir
    ).rows
