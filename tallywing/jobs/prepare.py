"""``prepare-data``: from CSV exports to the Parquet store of sightings with ZIP codes."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallywing.ingest.boundaries import open_index
from tallywing.operators.polygon_index import PolygonIndex
from tallywing.plans.concurrency import run_concurrently
from tallywing.plans.staging import stage, staging_scope
from tallywing.results import JobResult, timed
from tallywing.sources.exports import read_exports
from tallywing.sources.layers import CODE_ATTRIBUTE
from tallywing.sources.tables import SIGHTING_COLUMNS, WriteResult, write_table


@timed
def prepare_data(
    spark: SparkSession,
    exports: str,
    layer: str,
    output: str,
    code_attribute: str = CODE_ATTRIBUTE,
) -> JobResult:
    """Write each record once per ZIP area that contains it; count and drop unmatched records.

    ``exports`` points to CSV files. ``layer`` points to shapefiles, their decoded records or a
    prepared layer; a layer without ``code_attribute`` is rejected before the output is modified.
    Records are read, spatially joined, counted and written in a single pass. A layer too large to
    broadcast requires multiple passes over the points, so in that case the records are staged first
    to avoid parsing the CSV more than once.
    """
    with staging_scope():
        records, index = run_concurrently(
            spark,
            lambda: read_exports(spark, exports).select(*SIGHTING_COLUMNS),
            lambda: open_index(spark, layer, code_attribute),
        )
        if index.is_broadcast:
            input_metrics = Observation()
            observed_df = records.observe(input_metrics, F.count("*").alias("rows"))
            write_result, unmatched_count = _write_located_records(
                observed_df, index, output
            )
            record_count = input_metrics.get["rows"]
        else:
            staged_records = stage(records)
            write_result, unmatched_count = _write_located_records(
                staged_records.frame, index, output
            )
            record_count = staged_records.row_count
    return JobResult(
        write_result.frame,
        record_count,
        write_result.row_count,
        {"records_in_no_area": unmatched_count},
    )


def _write_located_records(
    records: DataFrame, index: PolygonIndex, output: str
) -> tuple[WriteResult, int]:
    """Write the records that match a ZIP area; return the write result and the unmatched count."""
    metrics = Observation()
    is_unmatched = F.col("zipcode").isNull()
    joined_df = index.join(records, "left").observe(
        metrics, F.count_if(is_unmatched).alias("rows")
    )
    return (
        write_table(joined_df.where(~is_unmatched), output, "zstd"),
        metrics.get["rows"],
    )
