"""Schemas and readers for a data folder's Parquet tables, and a writer that collects metrics."""

from __future__ import annotations

from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywing.functions.geometry import RINGS_TYPE

IDENTIFIER = "global_unique_identifier"
SIGHTING_COLUMNS = (
    "x",
    "y",
    IDENTIFIER,
    "category",
    "common_name",
    "scientific_name",
    "observation_count",
    "observation_date",
)
STORE_COLUMNS = (*SIGHTING_COLUMNS, "zipcode")

_UNDATED_SIGHTING_SCHEMA = (
    "x double, y double, global_unique_identifier string, category string, common_name string, "
    "scientific_name string, observation_count string"
)
STORE_SCHEMA = f"{_UNDATED_SIGHTING_SCHEMA}, observation_date date, zipcode string"
SCHEMAS = {
    "observations": STORE_SCHEMA,
    "raw_observations": (
        f"{_UNDATED_SIGHTING_SCHEMA}, observation_date string, last_edited_date timestamp_ntz, "
        "locality string, observer_id bigint, checklist_id bigint, species_comments string"
    ),
    "observation_changes": (
        "change_id bigint, change_kind string, last_edited_date timestamp_ntz, "
        f"{_UNDATED_SIGHTING_SCHEMA}, observation_date date"
    ),
    "export_lines": "file_name string, line_no bigint, line_text string",
    "zip_areas": f"zcta5ce10 string, aland10 bigint, awater10 bigint, rings {RINGS_TYPE}",
    "zip_archives": "archive_name string, archive_bytes binary",
    "report_requests": (
        "request_id bigint, job_name string, species_name string, start_date string, "
        "end_date string, x_min double, y_min double, x_max double, y_max double"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data folder using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``observations`` table from the data folder."""
    return read_table(spark, data_dir, "observations")


def create_small_df(
    spark: SparkSession, rows: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from dicts, ignoring keys that are not in the schema."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


class WriteResult(NamedTuple):
    """A DataFrame over the written files, with the row count and metrics from the write."""

    frame: DataFrame
    row_count: int
    figures: dict[str, Any]


def write_table(
    frame: DataFrame, path: str, compression: str | None = None, /, **metrics: Column
) -> WriteResult:
    """Write Parquet in overwrite mode, computing the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = frame.observe(
        observation, F.count("*").alias("_rows"), *metric_columns
    )
    observed_df.write.parquet(path, "overwrite", compression=compression)
    metric_values = dict(observation.get)
    written_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return WriteResult(written_df, metric_values.pop("_rows"), metric_values)
