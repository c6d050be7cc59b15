"""Reader for sightings stores in the layouts written by this project's jobs or external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.text import parse_iso_day
from tallywing.parameters import ArgumentError, DateRange
from tallywing.sources.tables import STORE_COLUMNS, STORE_SCHEMA
from tallywing.sources.versions import VersionedFolder

# Name of the sightings table in a versioned store.
SIGHTINGS = "sightings"
YEAR_PARTITION_COLUMN = "observation_year"


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or year-partitioned Parquet, or the latest version of a loaded or merged store.

    Column names are case-insensitive, counts may be numeric, and dates may be strings or
    timestamps. Columns that already have the expected type are read as is, which preserves
    predicate pushdown.
    """
    versions = VersionedFolder(spark, path)
    if (latest_version := versions.latest()) >= 0:
        if SIGHTINGS not in versions.contents(latest_version):
            raise ArgumentError(
                f"{path} is no store of sightings; it holds other tables"
            )
        return versions.read(SIGHTINGS, STORE_SCHEMA, latest_version)

    df = spark.read.parquet(path)
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    if missing := [name for name in STORE_COLUMNS if name not in dtypes]:
        raise ArgumentError(
            f"{path} is no store of sightings; it lacks {', '.join(missing)}"
        )
    df = df.toDF(*dtypes)
    if dtypes["observation_date"] == "string":
        df = df.withColumn("observation_date", parse_iso_day(F.col("observation_date")))
    schema_fields = (column.split() for column in STORE_SCHEMA.split(", "))
    cast_exprs = (
        f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in schema_fields
    )
    return df.selectExpr(*cast_exprs, *{YEAR_PARTITION_COLUMN}.intersection(dtypes))


def filter_by_date_range(store_df: DataFrame, date_range: DateRange) -> DataFrame:
    """Filter to the date range, pruning partitions if the store is partitioned by year."""
    if YEAR_PARTITION_COLUMN in store_df.columns:
        store_df = store_df.where(
            F.col(YEAR_PARTITION_COLUMN).between(
                date_range.start.year, date_range.end.year
            )
        )
    return store_df.where(date_range.contains())
