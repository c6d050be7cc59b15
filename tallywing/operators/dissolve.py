"""Dissolve adjacent areas by removing shared edges and assembling the rest into rings."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.arrow import rings_to_arrow
from tallywing.functions.geometry import RINGS_TYPE
from tallywing.operators.topology import explode_edges

Point = tuple[float, float]


def dissolve(areas: DataFrame, key: str) -> DataFrame:
    """Return the ``rings`` of the union of the areas for each string key. Areas must not overlap.

    A shared edge occurs once in each direction, so it cancels out when edges are aggregated.
    Only the boundary edges that form the result are sent to the task that assembles the rings.
    """
    start = F.array("x1", "y1")
    end = F.array("x2", "y2")
    boundary_edges = (
        explode_edges(areas, key)
        .where(start != end)
        .groupBy(
            key, F.least(start, end).alias("low"), F.greatest(start, end).alias("high")
        )
        .agg(F.sum(F.when(start < end, 1).otherwise(-1)).alias("upward"))
        .where(F.col("upward") != 0)
    )
    endpoints = F.when(F.col("upward") > 0, F.concat("low", "high")).otherwise(
        F.concat("high", "low")
    )

    def assemble_rings(outline: pa.Table) -> pa.Table:
        rings = [np.array(ring) for ring in _trace_rings(outline["ends"].to_pylist())]
        return pa.table({key: outline[key][:1], "rings": rings_to_arrow([rings])})

    outlines = boundary_edges.select(key, endpoints.alias("ends")).groupBy(key)
    return outlines.applyInArrow(assemble_rings, f"{key} string, rings {RINGS_TYPE}")


def _trace_rings(edges: list[list[float]]) -> Iterator[list[Point]]:
    """Traverse directed edges, yielding a closed ring whenever the path revisits a vertex."""
    adjacency = defaultdict(list)
    for x1, y1, x2, y2 in sorted(edges):
        adjacency[x1, y1].append((x2, y2))
    for origin in list(adjacency):
        path, path_index, previous = [origin], {origin: 0}, origin
        while candidates := adjacency[path[-1]]:
            current = path[-1]
            # The interior is on the right, so the sharpest right turn stays on the same polygon.
            next_point = min(
                candidates, key=lambda target: _turn_angle(previous, current, target)
            )
            candidates.remove(next_point)
            previous = current
            if next_point in path_index:
                ring = path[path_index[next_point] :]
                del path[path_index[next_point] :]
                for point in ring:
                    del path_index[point]
                yield [*ring, next_point]
            path_index[next_point] = len(path)
            path.append(next_point)


def _turn_angle(start: Point, vertex: Point, end: Point) -> float:
    """Return the signed turn angle at ``vertex`` in radians, negative for a right turn."""
    ux = vertex[0] - start[0]
    uy = vertex[1] - start[1]
    vx = end[0] - vertex[0]
    vy = end[1] - vertex[1]
    return math.atan2(ux * vy - uy * vx, ux * vx + uy * vy)
