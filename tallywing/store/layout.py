"""Partition and Z-order the store so that date and bounding-box queries can skip most data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.geometry import is_valid_point
from tallywing.operators.ordering import with_z_order
from tallywing.plans.staging import stage
from tallywing.sources.folders import resolve_output_folder
from tallywing.sources.stores import YEAR_PARTITION_COLUMN
from tallywing.sources.tables import read_observations

_ROWS_PER_FILE = 20_000_000


def write_by_year(observations: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with the observations partitioned by year, and return the written store.

    Date filters benefit from partition pruning. Rows are Z-ordered within each year, which keeps
    per-file coordinate statistics tight enough for a bounding-box filter to skip most files.
    """
    with_year = observations.withColumn(
        YEAR_PARTITION_COLUMN, F.year("observation_date")
    )
    sort_columns = [YEAR_PARTITION_COLUMN, "z_order"]
    # Use the input partition ID as the last range key so that rows at one point can be split too.
    keyed = with_z_order(with_year).withColumn("origin", F.spark_partition_id())
    sorted_df = keyed.repartitionByRange(*sort_columns, "origin").sortWithinPartitions(
        *sort_columns
    )
    options = {"maxRecordsPerFile": _ROWS_PER_FILE, "partitionOverwriteMode": "static"}
    writer = sorted_df.select(*with_year.columns).write.options(**options)
    writer.parquet(folder, mode="overwrite", partitionBy=YEAR_PARTITION_COLUMN)
    return observations.sparkSession.read.schema(with_year.schema).parquet(folder)


def describe_years(store: DataFrame) -> DataFrame:
    """Return the row count, date range, bounding box, file count and size of each year partition."""
    range_columns = {"date": F.col("observation_date")} | {
        axis: F.when(is_valid_point(), F.col(axis)) for axis in "xy"
    }
    min_max_aggs = {
        f"{prefix}_{name}": (agg_fn, column)
        for name, column in range_columns.items()
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    }
    file_stats = store.groupBy(
        YEAR_PARTITION_COLUMN, "_metadata.file_path", "_metadata.file_size"
    ).agg(
        F.count("*").alias("row_count"),
        *(
            agg_fn(column).alias(name)
            for name, (agg_fn, column) in min_max_aggs.items()
        ),
    )
    return file_stats.groupBy(YEAR_PARTITION_COLUMN).agg(
        F.sum("row_count").alias("row_count"),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in min_max_aggs.items()),
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("byte_count"),
    )


def rewrite_store_by_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the store by year and Z-order, validate the row count, and return per-year stats."""
    observations = read_observations(spark, data_dir)
    store = write_by_year(
        observations, resolve_output_folder(spark, output, "store-by-year")
    )
    year_stats = stage(describe_years(store), rows=F.sum("row_count"))
    written = year_stats.figures["rows"] or 0
    expected = observations.count()
    if written != expected:
        raise RuntimeError(
            f"the rewritten store has {written} rows instead of {expected}"
        )
    return year_stats.frame
