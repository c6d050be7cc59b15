"""Douglas-Peucker simplification of a polygon layer that keeps shared borders identical.

The *anchors*, vertices that every ring must keep, are computed globally first. Each arc between two
anchors is then simplified in a canonical direction determined only by its coordinates, so adjacent
areas keep the same vertices even when they are processed by different tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.arrow import (
    arrow_to_path,
    expand_ranges,
    paths_to_arrow,
    find_run_starts,
)
from tallywing.operators.topology import explode_edges
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import StagedTable, stage

_RING_KEY = ["area_id", "ring_no"]
_MIN_RING_VERTICES = 3


def simplify_layer(areas: DataFrame, tolerance: float) -> DataFrame:
    """Return each ``area_id`` with its ``rings`` simplified to within ``tolerance``."""

    def pad_anchor_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = np.concatenate(
                [_pad_anchors(*ring) for ring in _unpack_rings(batch)]
            ).T
            yield pa.record_batch({"x": x, "y": y})

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            simplified = _simplify_rings(list(_unpack_rings(batch)), tolerance)
            yield batch.select(_RING_KEY).append_column(
                "ring", paths_to_arrow(simplified)
            )

    rings = areas.select("area_id", F.posexplode("rings").alias("ring_no", "ring"))
    junctions = stage(_find_junctions(areas))
    under_anchored = _with_anchors(rings, junctions).where(
        F.col("anchor_count") < _MIN_RING_VERTICES
    )
    anchors = stage(
        junctions.frame.union(
            under_anchored.mapInArrow(pad_anchor_batches, "x double, y double")
        )
    )
    simplified = _with_anchors(rings, anchors).mapInArrow(
        simplify_batches, rings.schema
    )
    sorted_rings = F.sort_array(F.collect_list(F.struct("ring_no", "ring")))
    return simplified.groupBy("area_id").agg(sorted_rings["ring"].alias("rings"))


def _find_junctions(areas: DataFrame) -> DataFrame:
    """Return the vertices with more than two distinct edges, which is where shared borders end."""
    bidirectional_sql = "stack(2, x1, y1, x2, y2, x2, y2, x1, y1) AS (x, y, to_x, to_y)"
    edges = (
        explode_edges(areas)
        .where("x1 != x2 OR y1 != y2")
        .selectExpr(bidirectional_sql)
        .distinct()
    )
    return edges.groupBy("x", "y").count().where("count > 2").drop("count")


def _with_anchors(rings: DataFrame, anchors: StagedTable) -> DataFrame:
    """Add each ring's ``anchors`` as vertex indices, and their distinct ``anchor_count``."""
    vertices = rings.select(*_RING_KEY, F.posexplode("ring")).select(
        *_RING_KEY, "pos", "col.*"
    )
    ring_anchors = (
        lookup_join(vertices, anchors, ["x", "y"], "left_semi")
        .groupBy(*_RING_KEY)
        .agg(
            F.sort_array(F.collect_list("pos")).alias("anchors"),
            F.size(F.collect_set(F.struct("x", "y"))).alias("anchor_count"),
        )
    )
    return rings.join(ring_anchors, _RING_KEY, "left").fillna({"anchor_count": 0})


def _unpack_rings(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each ring's vertices and anchor indices, both excluding the closing vertex."""
    for ring, anchors in zip(batch["ring"], batch["anchors"].to_pylist()):
        points = arrow_to_path(ring.values)[:-1]
        anchor_idx = np.array(anchors or [], int)
        yield points, anchor_idx[anchor_idx < len(points)]


def _pad_anchors(points: np.ndarray, anchor_idx: np.ndarray) -> np.ndarray:
    """Return a ring's anchors, padded with its farthest vertices so that it cannot collapse."""
    anchors = list(np.unique(points[anchor_idx], axis=0))
    candidates = np.unique(np.delete(points, anchor_idx, axis=0), axis=0)
    while len(anchors) < _MIN_RING_VERTICES and len(candidates):
        best_idx = (
            _point_segment_distances(candidates, anchors[0], anchors[-1]).argmax()
            if anchors
            else 0
        )
        anchors.append(candidates[best_idx])
        candidates = np.delete(candidates, best_idx, axis=0)
    return np.array(anchors)


def _simplify_rings(
    rings: list[tuple[np.ndarray, np.ndarray]], tolerance: float
) -> list[np.ndarray]:
    """Rotate each ring to start and end at an anchor, then run Douglas-Peucker on all arcs at once."""
    vertex_orders = [
        (anchors[0] + np.arange(len(ring) + 1)) % len(ring) for ring, anchors in rings
    ]
    points = np.concatenate(
        [ring[order] for (ring, _), order in zip(rings, vertex_orders)]
    )
    keep_mask = np.concatenate(
        [np.isin(order, anchors) for (_, anchors), order in zip(rings, vertex_orders)]
    )

    first = np.flatnonzero(keep_mask)[:-1]
    last = np.flatnonzero(keep_mask)[1:]
    while len(first):
        arc_idx, vertex_idx = expand_ranges(first + 1, last)
        (x1, y1), (x2, y2) = points[first].T, points[last].T
        is_forward = (x1 < x2) | ((x1 == x2) & (y1 < y2))
        start, end = np.where(is_forward, [first, last], [last, first])[:, arc_idx]
        distance = _point_segment_distances(
            points[vertex_idx], points[start], points[end]
        )
        farthest = np.lexsort((abs(vertex_idx - start), -distance, arc_idx))[
            find_run_starts(arc_idx)
        ]
        farthest = farthest[distance[farthest] > tolerance]
        split_arcs = arc_idx[farthest]
        pivots = vertex_idx[farthest]
        keep_mask[pivots] = True
        first = np.concatenate([first[split_arcs], pivots])
        last = np.concatenate([pivots, last[split_arcs]])

    masks = np.split(keep_mask, np.cumsum([len(order) for order in vertex_orders]))
    retained_idx = (np.unique(order[mask]) for order, mask in zip(vertex_orders, masks))
    return [ring[np.append(idx, idx[0])] for (ring, _), idx in zip(rings, retained_idx)]


def _point_segment_distances(
    points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return each point's distance to a single segment, or element-wise to an array of segments."""
    direction, offsets = end - start, points - start
    projection = (offsets * direction).sum(axis=-1) / np.maximum(
        (direction**2).sum(axis=-1), 1e-200
    )
    return np.hypot(*(offsets - projection.clip(0, 1)[:, None] * direction).T)
