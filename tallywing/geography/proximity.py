"""Exact nearest-neighbour queries on the sphere, with no distance limit."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.ecology.visits import VISIT_KEY, filter_visit_observations
from tallywing.functions.geometry import (
    EARTH_RADIUS_KM,
    chord_to_km,
    great_circle_km,
    is_valid_point,
    unit_vector,
)
from tallywing.operators.nearest import find_nearest_candidates
from tallywing.operators.ordering import top_k_per_group
from tallywing.operators.range_index import RangeIndex
from tallywing.plans.concurrency import run_concurrently
from tallywing.plans.staging import StagedTable, stage
from tallywing.reports.saved_requests import read_requests, get_valid_requests
from tallywing.sources.tables import read_observations, read_table

_MAX_SEARCH_RADIUS_KM = math.pi * EARTH_RADIUS_KM + 1
_DOWNSAMPLE_FACTOR = 64
_MIN_SAMPLE_SIZE = 2000


def compute_nearest_known_distances(
    raw_df: DataFrame, known_df: DataFrame, limit_km: float = 50.0
) -> DataFrame:
    """Compute the distance from each raw (species, point) to that species' nearest known point."""
    key_cols = ["common_name", "x", "y"]
    axes = ["u", "v", "w"]

    def stage_locations(sightings: DataFrame) -> StagedTable:
        valid_df = sightings.where(is_valid_point() & F.col("common_name").isNotNull())
        return stage(valid_df.groupBy(*key_cols).agg(F.count("*").alias("row_count")))

    new, known = run_concurrently(
        known_df.sparkSession,
        lambda: stage_locations(raw_df),
        lambda: stage_locations(known_df),
    )
    vector_cols = dict(zip(axes, unit_vector()))
    new = new.with_numbers(vector_cols)
    known = known.with_numbers(vector_cols)
    distance = F.col("distance_km")
    return (
        find_nearest_candidates(
            new, axes, known.select("common_name", *axes), [axes], "common_name"
        )
        .groupBy(*key_cols, "row_count")
        .agg(chord_to_km(F.min("distance")).alias("distance_km"))
        .withColumn("out_of_range", distance.isNull() | (distance > limit_km))
    )


def find_nearest_locations(
    observations: DataFrame, requests: DataFrame, k: int = 10
) -> DataFrame:
    """Find the ``k`` locations nearest each range report's box centre, within its date range.

    The k-th nearest distance in any sample is an upper bound on the true search radius. The search
    therefore runs over progressively larger samples of visits, each tightening the radii for the
    next, and finally over all visits. Each step can expect a few hundred candidate locations per
    centre, wherever the centre lies.
    """
    visits = stage(filter_visit_observations(observations).groupBy(*VISIT_KEY).count())
    centre_cols = {
        f"centre_{axis}": (F.col(f"{axis}_min") + F.col(f"{axis}_max")) / 2
        for axis in "xy"
    }
    bbox_cols = _build_search_bounds()
    searches = (
        get_valid_requests(requests, "range-report")
        .withColumns(centre_cols | {"radius_km": F.lit(_MAX_SEARCH_RADIUS_KM)})
        .where(is_valid_point(*centre_cols))
        .withColumns(bbox_cols)
    )

    def find_top_k(visits_df: DataFrame, searches_df: DataFrame) -> DataFrame:
        candidates = RangeIndex.build(searches_df).join(visits_df)
        with_distance = candidates.withColumn(
            "exact_km", great_circle_km("centre_x", "centre_y", "x", "y")
        )
        within_radius = with_distance.where("exact_km <= radius_km")
        rounded = within_radius.withColumn(
            "distance_km", F.expr("floor(exact_km * 1e6 + 0.5) / 1e6")
        )
        return top_k_per_group(
            rounded, ["request_id"], ["distance_km", "x", "y"], k, "place_rank"
        )

    num_steps = math.ceil(
        math.log(max(1.0, visits.row_count / _MIN_SAMPLE_SIZE), _DOWNSAMPLE_FACTOR)
    )
    for step in range(num_steps, 0, -1):
        sample = visits.frame.sample(float(_DOWNSAMPLE_FACTOR) ** -step, seed=step)
        kth_nearest = find_top_k(sample, searches).where(F.col("place_rank") == k)
        bounds = kth_nearest.select(
            "request_id", (F.col("distance_km") + 1e-5).alias("bound")
        ).distinct()
        with_bounds = searches.join(bounds, "request_id", "left")
        tightened = with_bounds.withColumn("radius_km", F.least("radius_km", "bound"))
        searches = stage(tightened.drop("bound").withColumns(bbox_cols)).frame
    by_location = find_top_k(visits.frame, searches).groupBy(
        "request_id", "place_rank", "x", "y"
    )
    return by_location.agg(
        F.min("distance_km").alias("distance_km"), F.sum("count").alias("row_count")
    )


def _build_search_bounds() -> dict[str, Column]:
    """Build the search circle's bounding box, spanning all longitudes at a pole or antimeridian."""
    x, y = F.col("centre_x"), F.col("centre_y")
    angular_radius = F.col("radius_km") / EARTH_RADIUS_KM
    half_height = F.degrees(angular_radius)
    half_width = F.degrees(
        F.asin(F.try_divide(F.sin(angular_radius), F.cos(F.radians(y))))
    )
    is_within_bounds = (F.abs(y) + half_height < 89) & (F.abs(x) + half_width < 180)
    return {
        "x_min": F.when(is_within_bounds, x - half_width).otherwise(-180.0),
        "x_max": F.when(is_within_bounds, x + half_width).otherwise(180.0),
        "y_min": y - half_height,
        "y_max": y + half_height,
    }


def nearest_known_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw sightings more than 50 km from any stored sighting of the same species."""
    raw_df = read_table(spark, data_dir, "raw_observations")
    return compute_nearest_known_distances(raw_df, read_observations(spark, data_dir))


def nearest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten locations nearest each saved range report's box centre, within its dates."""
    return find_nearest_locations(
        read_observations(spark, data_dir), read_requests(spark, data_dir)
    )
