"""Boundary-free maps: tile counts, density surfaces, adaptive grids and point samples."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.counts import birds, is_species, sum_columns
from tallywing.functions.geometry import (
    is_valid_point,
    mercator_x,
    mercator_y,
    squared_norm,
)
from tallywing.operators.ordering import top_k_per_group
from tallywing.parameters import DEFAULT_SPECIES
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage
from tallywing.sources.tables import IDENTIFIER, read_observations

_ROOT_CELL_DEGREES = 256


def build_tile_pyramid(observations: DataFrame, max_zoom: int = 14) -> DataFrame:
    """Count rows, birds and distinct names per Web Mercator tile, from zoom 0 to ``max_zoom``.

    Observations are pre-aggregated by name and tile at ``max_zoom``, then rolled up to lower zooms.
    """
    in_bounds = (F.col("x") >= -180) & (F.col("x") < 180) & F.col("y").between(-85, 85)
    positions = {"tile_x": mercator_x(F.col("x")), "tile_y": mercator_y(F.col("y"))}
    tile_cols = (
        F.floor(pos * 2**max_zoom).cast("int").alias(name)
        for name, pos in positions.items()
    )
    return (
        observations.where(in_bounds)
        .groupBy(*tile_cols, "common_name")
        .agg(F.count("*").alias("row_count"), F.sum(birds()).alias("birds"))
        .transform(_with_ancestors, "zoom", max_zoom, list(positions))
        .groupBy("zoom", *positions, "common_name")
        .agg(*sum_columns("row_count", "birds"))
        .groupBy("zoom", *positions)
        .agg(
            *sum_columns("row_count", "birds"),
            F.count("common_name").alias("name_count"),
        )
    )


def _with_ancestors(
    cells: DataFrame, level: str, deepest: int, axes: list[str]
) -> DataFrame:
    """Explode each quadtree cell at level ``deepest`` into itself and all of its ancestors."""
    levels_up = deepest - F.col(level)
    exploded = cells.withColumn(level, F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    return exploded.withColumns(
        {axis: F.call_function("shiftright", F.col(axis), levels_up) for axis in axes}
    )


def compute_density_surface(
    observations: DataFrame,
    species: str,
    nodes_per_degree: int = 32,
    bandwidth: float = 0.1,
) -> DataFrame:
    """Compute the quartic kernel density of all observations and of one species at grid nodes.

    Each distinct point is exploded to the few nodes within the bandwidth, which avoids a join.
    """
    points = (
        observations.where(is_valid_point())
        .groupBy("x", "y")
        .agg(
            F.count("*").alias("all"), F.count_if(is_species(species)).alias("species")
        )
    )
    for axis in "xy":
        first_node = F.ceil((F.col(axis) - bandwidth) * nodes_per_degree).cast("int")
        last_node = F.floor((F.col(axis) + bandwidth) * nodes_per_degree).cast("int")
        points = points.withColumn(
            f"node_{axis}", F.explode(F.sequence(first_node, last_node))
        )
    offsets = (
        (F.col(f"node_{n}") / nodes_per_degree - F.col(n)) / bandwidth for n in "xy"
    )
    weights = (
        F.sum(F.col(count_col) * F.pow("closeness", 2)).alias(f"{count_col}_weight")
        for count_col in ("all", "species")
    )
    return (
        points.withColumn("closeness", 1 - squared_norm(offsets))
        .where(F.col("closeness") > 0)
        .groupBy("node_x", "node_y")
        .agg(*weights)
        .where(F.col("all_weight") >= 0.001)
    )


def build_adaptive_grid(
    observations: DataFrame,
    species: str,
    max_depth: int = 20,
    min_rows: int = 50,
    max_splits: int = 2000,
) -> DataFrame:
    """Return the leaf cells of an adaptive quadtree over the observations.

    A cell is split if it has more than ``min_rows`` rows and more than ``1 / max_splits`` of all
    rows, so at most ``max_splits`` cells are split per depth. A cell never has more rows than its
    parent, so the leaves are the unsplit cells with a split parent and no level-by-level traversal
    is needed.
    """
    axes = ["cell_x", "cell_y"]
    cell_key = ["cell_depth", "cell_x", "cell_y"]
    cell_size = _ROOT_CELL_DEGREES / 2**max_depth
    depth = F.col("cell_depth")
    cells = stage(
        observations.where(is_valid_point())
        .groupBy(
            *(
                F.floor(F.col(axis) / cell_size).cast("int").alias(f"cell_{axis}")
                for axis in "xy"
            )
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_species(species)).alias("species_rows"),
        )
        .transform(_with_ancestors, "cell_depth", max_depth, axes)
        .groupBy(*cell_key)
        .agg(*sum_columns("row_count", "species_rows")),
        total=F.sum(F.when(depth == 0, F.col("row_count"))),
    )
    split_threshold = max(
        min_rows, math.floor((cells.figures["total"] or 0) / max_splits)
    )
    is_split = (F.col("row_count") > split_threshold) & (depth < max_depth)
    split = stage(
        cells.frame.where(is_split).select(F.array(*cell_key).alias("parent"))
    )
    parent = F.array(depth - 1, *(F.shiftright(axis, 1) for axis in axes))
    unsplit = cells.frame.where(~is_split)
    child_leaves = lookup_join(
        unsplit.withColumn("parent", parent), split, ["parent"], "left_semi"
    )
    return unsplit.where(depth == 0).unionByName(child_leaves.drop("parent"))


def sample_points_per_cell(
    observations: DataFrame, cells_per_degree: int = 8, per_cell: int = 20
) -> DataFrame:
    """Uniformly sample the distinct observations in each cell by keeping the smallest hashes.

    The source is scanned once. Each task keeps only its local top k per cell before the shuffle.
    """
    point_cols = [IDENTIFIER, "x", "y"]
    cell_cols = {
        f"cell_{axis}": F.floor(F.col(axis) * cells_per_degree).cast("int")
        for axis in "xy"
    }
    deduplicated = observations.where(is_valid_point()).select(*point_cols).distinct()
    points = stage(deduplicated).frame.withColumns(cell_cols)
    cell_counts = points.groupBy(*cell_cols).agg(F.count("*").alias("cell_sightings"))
    sampled = top_k_per_group(
        points,
        list(cell_cols),
        [F.xxhash64(*point_cols), *point_cols],
        per_cell,
        "draw",
    )
    return sampled.join(cell_counts, list(cell_cols)).select(
        *point_cols, *cell_cols, "cell_sightings"
    )


def observation_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations, birds and species in every web map tile from zoom 0 to 14."""
    return build_tile_pyramid(read_observations(spark, data_dir))


def species_density_surface(
    spark: SparkSession, data_dir: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Compute heat maps for one species and for all observations, a measure of survey effort."""
    return compute_density_surface(read_observations(spark, data_dir), species)


def adaptive_density_grid(
    spark: SparkSession, data_dir: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Count one species and all observations on a grid with smaller cells in dense regions."""
    return build_adaptive_grid(read_observations(spark, data_dir), species)


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 observations per cell for a lightweight map that preserves sparse regions."""
    return sample_points_per_cell(read_observations(spark, data_dir))
