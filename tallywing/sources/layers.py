"""Readers that normalize ZIP area layers to the operators' schema: ``area_id, zipcode, rings``.

``area_id`` distinguishes records that share a ZIP code.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.parameters import ArgumentError
from tallywing.sources.folders import HadoopPath
from tallywing.sources.shapefile import read_shapefiles, scan_archives
from tallywing.sources.tables import read_table
from tallywing.sources.versions import VersionedFolder

# Attributes of a published ZIP layer: the ZIP code, and land and water area in square metres.
CODE_ATTRIBUTE = "zcta5ce10"
ZIP_ATTRIBUTES = {CODE_ATTRIBUTE: "string", "aland10": "bigint", "awater10": "bigint"}
# Name of the table that stores a prepared layer's records.
SAVED_AREAS = "areas"


def read_current_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded ZIP layer from a data folder, including land area as ``aland10``."""
    zipcode = F.col("zcta5ce10")
    return read_table(spark, data_dir, "zip_areas").select(
        zipcode.alias("area_id"), zipcode.alias("zipcode"), "rings", "aland10"
    )


def read_published_layer(
    spark: SparkSession, path: str, code_attribute: str = CODE_ATTRIBUTE
) -> DataFrame:
    """Read a layer in any format supported by ``read_layer_records``."""
    area_id = F.concat_ws("#", "archive_name", "record_no").alias("area_id")
    return read_layer_records(spark, path, code_attribute).select(
        area_id, "zipcode", "rings"
    )


def read_layer_records(
    spark: SparkSession, path: str, code_attribute: str
) -> DataFrame:
    """Read ``archive_name, record_no, zipcode, rings``, raising if ``code_attribute`` is missing.

    The path may contain shapefiles (zipped, extracted, or as a Parquet table of zip files), their
    decoded records as Parquet, or a prepared layer.
    """
    versions = VersionedFolder(spark, path)
    if SAVED_AREAS in versions.contents():
        return versions.read(SAVED_AREAS)
    code_column = code_attribute.lower()
    records_df = _records(spark, path, {code_column: "string"})
    if missing := {"archive_name", "record_no", code_column, "rings"} - set(
        records_df.columns
    ):
        raise ArgumentError(
            f"{path} lacks the attribute {', '.join(sorted(missing)).upper()}"
        )
    return records_df.select(
        "archive_name", "record_no", F.col(code_column).alias("zipcode"), "rings"
    )


def _records(spark: SparkSession, path: str, attributes: dict[str, str]) -> DataFrame:
    extensions = {
        name.rpartition(".")[2] for name in [path, *HadoopPath(spark, path).names()]
    }
    if "shp" in extensions:
        return read_shapefiles(spark, path, attributes)
    if "parquet" in extensions:
        df = spark.read.parquet(path)
        return scan_archives(df, attributes) if "archive_bytes" in df.columns else df
    files_df = spark.read.load(path, "binaryFile", pathGlobFilter="*.{zip,ZIP}")
    if not files_df.inputFiles():
        raise ArgumentError(f"there is no shapefile in {path}")
    archives_df = files_df.selectExpr(
        "path AS archive_name", "content AS archive_bytes"
    )
    return scan_archives(archives_df, attributes)
