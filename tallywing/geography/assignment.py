"""Assign ZIP codes to raw sightings by point-in-polygon join or nearest-area search."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywing.functions.geometry import is_valid_point
from tallywing.operators.nearest import find_nearest_candidates
from tallywing.operators.polygon_index import PolygonIndex
from tallywing.operators.topology import explode_edges
from tallywing.plans.concurrency import run_concurrently
from tallywing.plans.staging import StagedTable, stage
from tallywing.sources.layers import read_current_layer
from tallywing.sources.tables import IDENTIFIER, read_table

_TIE_TOLERANCE_DEGREES = 1e-9


def find_nearest_areas(sightings: DataFrame, areas: DataFrame) -> DataFrame:
    """Find the nearest area for each valid point that lies outside all areas.

    Ties within the distance tolerance resolve to the lowest ZIP code.
    """

    def stage_unmatched_points() -> StagedTable:
        unmatched_df = PolygonIndex.build(areas).join(
            sightings.where(is_valid_point()), "left_anti"
        )
        return stage(
            unmatched_df.groupBy("x", "y").agg(F.count("*").alias("row_count"))
        )

    points, edges = run_concurrently(
        areas.sparkSession,
        stage_unmatched_points,
        lambda: stage(explode_edges(areas, "zipcode")),
    )
    endpoint_cols = [["x1", "y1"], ["x2", "y2"]]
    is_tied = F.col("distance") <= F.col("distance_degrees") + _TIE_TOLERANCE_DEGREES
    return (
        find_nearest_candidates(
            points, ["x", "y"], edges, endpoint_cols, slack=2 * _TIE_TOLERANCE_DEGREES
        )
        .withColumn(
            "distance_degrees", F.min("distance").over(Window.partitionBy("x", "y"))
        )
        .groupBy(*points.frame.columns)
        .agg(
            F.min(F.when(is_tied, F.col("item.zipcode"))).alias("zipcode"),
            F.min("distance").alias("distance_degrees"),
        )
    )


def spatial_join_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw sighting to every ZIP area that contains it."""
    points = read_table(spark, data_dir, "raw_observations").select(
        IDENTIFIER, "x", "y"
    )
    return PolygonIndex.build(read_current_layer(spark, data_dir)).join(points)


def nearest_zip_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest ZIP code and its distance for each raw point outside all areas."""
    raw_df = read_table(spark, data_dir, "raw_observations")
    return find_nearest_areas(raw_df, read_current_layer(spark, data_dir))
