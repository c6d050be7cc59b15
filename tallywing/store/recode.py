"""Reassign ZIP codes across the store using a new version of the boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.operators.polygon_index import PolygonIndex
from tallywing.sources.folders import resolve_output_folder
from tallywing.sources.layers import read_published_layer
from tallywing.sources.tables import read_observations, table_path, write_table


def reassign_zipcodes(observations: DataFrame, areas: DataFrame) -> DataFrame:
    """Assign each row one ZIP code from the new layer, keeping the previous one as ``old_zipcode``.

    A row on a boundary keeps its code if it still matches; otherwise it gets the lowest match.
    """
    points = observations.withColumnRenamed("zipcode", "old_zipcode")
    with_zipcodes = PolygonIndex.build(areas).with_codes(points)
    new_zipcode = F.expr(
        "if(array_contains(zipcodes, old_zipcode), old_zipcode, array_min(zipcodes))"
    )
    return with_zipcodes.withColumn("zipcode", new_zipcode).select(
        *observations.columns, "old_zipcode"
    )


def reassign_zip_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the store using the revised boundaries and count rows per (old, new) ZIP code pair."""
    areas = read_published_layer(spark, table_path(data_dir, "zip_archives"))
    recoded = reassign_zipcodes(read_observations(spark, data_dir), areas)
    written = write_table(
        recoded, resolve_output_folder(spark, output, "recoded-store")
    ).frame
    by_zipcode_pair = written.groupBy(
        "old_zipcode", F.col("zipcode").alias("new_zipcode")
    )
    return by_zipcode_pair.agg(F.count("*").alias("row_count"))
