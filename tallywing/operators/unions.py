"""Geometric union of possibly overlapping shapes by key, as non-overlapping trapezoids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywing.functions.arrow import expand_ranges
from tallywing.operators.trapezoids import TRAPEZOID_COLUMNS, trapezoids
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage

# Sides closer than this, in x units, are treated as touching rather than crossing.
_TOUCH_TOLERANCE = 1e-13


def union_trapezoids_by_key(areas: DataFrame, key: str) -> DataFrame:
    """Decompose the union of each key's shapes into non-overlapping trapezoids of non-zero height.

    Only keys with multiple rows need merging, and each such key is merged in a single task.
    """
    shapes = areas.select(key, "rings")
    duplicate_keys = stage(shapes.groupBy(key).count().where("count > 1").select(key))
    if not duplicate_keys.row_count:
        return trapezoids(shapes, key).where("south < north")
    single_shape_df = trapezoids(
        lookup_join(shapes, duplicate_keys, [key], "left_anti"), key
    )
    multi_shape_df = trapezoids(
        lookup_join(shapes, duplicate_keys, [key], "left_semi").distinct(), key
    )
    merged_df = multi_shape_df.groupBy(key).applyInArrow(
        _merge_trapezoids, multi_shape_df.schema
    )
    return single_shape_df.union(merged_df).where("south < north")


def _merge_trapezoids(pieces: pa.Table) -> pa.Table:
    """Split into slabs at every y where a side ends or two cross, then merge overlaps per slab."""
    south, north, *side_params = (pieces[name].to_numpy() for name in TRAPEZOID_COLUMNS)
    lines = np.hstack([side_params[:4], side_params[4:]])
    levels, prev_level_count = np.union1d(south, north), 0
    while len(levels) > prev_level_count:
        prev_level_count = len(levels)
        slab_ranges = (
            np.searchsorted(levels, np.tile(bound, 2)) for bound in (south, north)
        )
        side_idx, slab_idx = expand_ranges(*slab_ranges)
        x, y, run, rise = lines[:, side_idx]
        bottom, top = levels[slab_idx], levels[slab_idx + 1]
        x_bottom, x_top = (x + run * (height - y) / rise for height in (bottom, top))
        order = np.lexsort((side_idx, x_bottom + x_top, slab_idx))
        side_idx, bottom, top = side_idx[order], bottom[order], top[order]
        levels = np.union1d(
            levels, _find_crossing_heights(bottom, top, x_bottom[order], x_top[order])
        )

    is_west = side_idx < len(south)
    depth = np.cumsum(np.where(is_west, 1, -1))
    is_start = is_west & (depth == 1)
    is_end = ~is_west & (depth == 0)
    columns = [
        bottom[is_start],
        top[is_start],
        *lines[:, side_idx[is_start]],
        *lines[:, side_idx[is_end]],
    ]
    return pa.table(
        [pa.repeat(pieces[0][0], is_start.sum()), *columns], pieces.column_names
    )


def _find_crossing_heights(
    bottom: np.ndarray, top: np.ndarray, x_bottom: np.ndarray, x_top: np.ndarray
):
    """Return the y values at which sides that are adjacent at a slab's midline intersect."""
    bottom_gap = np.diff(x_bottom)
    top_gap = np.diff(x_top)
    crosses = (np.diff(bottom) == 0) & (
        np.minimum(bottom_gap, top_gap) < -_TOUCH_TOLERANCE
    )
    idx = np.flatnonzero(crosses & (np.maximum(bottom_gap, top_gap) > 0))
    return (
        bottom[idx]
        + (top - bottom)[idx] * bottom_gap[idx] / (bottom_gap - top_gap)[idx]
    )
