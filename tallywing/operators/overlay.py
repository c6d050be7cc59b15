"""Intersection areas between two polygon layers, without building the intersection geometries.

Both layers are decomposed into trapezoids and equi-joined on a grid scaled to their mean size.
At any y, the overlap of two intervals is half the difference between the summed distances of their
opposite endpoints and of their matching endpoints. Endpoints are linear in y, so the overlap of two
trapezoids has a closed form that needs no special cases for shared borders or touching corners.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.operators.trapezoids import TRAPEZOID_COLUMNS, side_at, trapezoid_reach
from tallywing.operators.unions import union_trapezoids_by_key
from tallywing.plans.concurrency import run_concurrently
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import StagedTable, stage

_BOUNDS = {"x": ("min_x", "max_x"), "y": ("south", "north")}
_TRAPEZOIDS_PER_CELL_SIDE = 3


def compute_overlap_areas(
    first: DataFrame, second: DataFrame, key: str = "area_id"
) -> DataFrame:
    """Return the ``overlap`` area for each pair of layer keys, ``first_id`` and ``second_id``.

    A key's geometry is the union of its rows, and its area is returned as ``first_size`` or
    ``second_size``. Disjoint pairs are omitted, though nearby ones may appear with an overlap near 0.
    """
    a, b = run_concurrently(
        first.sparkSession, lambda: _cut(first, key), lambda: _cut(second, key)
    )
    count = max(1, a.row_count + b.row_count)
    total_extent = {
        axis: (a.figures[axis] or 0) + (b.figures[axis] or 0) for axis in _BOUNDS
    }
    cell_size = {
        axis: _TRAPEZOIDS_PER_CELL_SIDE * total_extent[axis] / count or 1.0
        for axis in _BOUNDS
    }

    def explode_cells(df: DataFrame) -> DataFrame:
        for axis, bounds in _BOUNDS.items():
            cells = F.sequence(
                *(F.floor(F.col(bound) / cell_size[axis]) for bound in bounds)
            )
            df = df.withColumn(f"cell_{axis}", F.explode(cells))
        return df

    def nest_as(df: DataFrame, name: str) -> DataFrame:
        trapezoid = F.struct(*TRAPEZOID_COLUMNS, *_BOUNDS["x"]).alias(name)
        return df.select("cell_x", "cell_y", F.col(key).alias(f"{name}_id"), trapezoid)

    second_cells = stage(nest_as(explode_cells(b.frame), "second"))
    pairs = lookup_join(
        nest_as(explode_cells(a.frame), "first"), second_cells, ["cell_x", "cell_y"]
    )
    for axis, (low, high) in _BOUNDS.items():
        start = F.greatest(f"first.{low}", f"second.{low}")
        end = F.least(f"first.{high}", f"second.{high}")
        # Deduplicate: keep a pair only in the cell where its bounding-box intersection starts.
        pairs = pairs.where(
            (start < end) & (F.floor(start / cell_size[axis]) == F.col(f"cell_{axis}"))
        )
        pairs = pairs.withColumns({low: start, high: end})

    opposite_distance = _mean_distance("east", "west") + _mean_distance("west", "east")
    width = (
        opposite_distance
        - _mean_distance("east", "east")
        - _mean_distance("west", "west")
    ) / 2
    overlap = F.sum(width * (F.col("north") - F.col("south"))).alias("overlap")
    overlaps = pairs.groupBy("first_id", "second_id").agg(overlap)
    base_sum = sum(
        side_at("east", y_col) - side_at("west", y_col) for y_col in _BOUNDS["y"]
    )
    for name, layer in (("first", a), ("second", b)):
        key_areas = layer.frame.groupBy(key).agg(
            F.sum(base_sum / 2 * F.expr("north - south"))
        )
        overlaps = overlaps.join(
            key_areas.toDF(f"{name}_id", f"{name}_size"), f"{name}_id"
        )
    return overlaps.select(
        "first_id", "second_id", "overlap", "first_size", "second_size"
    )


def _cut(layer: DataFrame, key: str) -> StagedTable:
    """Stage the layer's trapezoids of non-zero height, recording their total extent per axis."""
    with_bounds = union_trapezoids_by_key(layer, key).withColumns(
        dict(zip(_BOUNDS["x"], trapezoid_reach()))
    )
    return stage(
        with_bounds,
        **{axis: F.expr(f"sum({hi} - {lo})") for axis, (lo, hi) in _BOUNDS.items()},
    )


def _mean_distance(first_side: str, second_side: str) -> Column:
    """Return the mean horizontal distance between two trapezoid sides over their shared y range."""
    south_dx, north_dx = (
        side_at(f"first.{first_side}", y_col) - side_at(f"second.{second_side}", y_col)
        for y_col in _BOUNDS["y"]
    )
    total = F.abs(south_dx) + F.abs(north_dx)
    return (
        F.when(
            south_dx * north_dx < 0, (south_dx * south_dx + north_dx * north_dx) / total
        ).otherwise(total)
        / 2
    )
