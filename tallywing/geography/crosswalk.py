"""Crosswalk weights for mapping per-ZIP metrics from one boundary edition to another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.operators.overlay import compute_overlap_areas
from tallywing.sources.layers import read_current_layer, read_published_layer
from tallywing.sources.tables import table_path


def build_crosswalk(
    old_areas: DataFrame, new_areas: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Compute the overlap of each old/new ZIP pair as a share of both areas, excluding slivers.

    A ZIP code may have duplicate or overlapping records; the area they cover is counted once.
    """
    shares = compute_overlap_areas(old_areas, new_areas, "zipcode").selectExpr(
        "first_id AS old_zipcode",
        "second_id AS new_zipcode",
        "try_divide(overlap, first_size) AS old_share",
        "try_divide(overlap, second_size) AS new_share",
    )
    return shares.where(F.col("old_share") >= min_share)


def zip_edition_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay the current and revised boundaries and return the area shares of each overlap."""
    revised_areas = read_published_layer(spark, table_path(data_dir, "zip_archives"))
    return build_crosswalk(read_current_layer(spark, data_dir), revised_areas)
