"""Convex hulls per key, using two-phase aggregation: partial hulls per partition, then a merge."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.arrow import (
    arrow_to_path,
    chunk_batches,
    paths_to_arrow,
    find_run_starts,
)


def compute_convex_hulls(points: DataFrame, key: str) -> DataFrame:
    """Return the convex hull of points ``x, y`` per non-null key as a closed, clockwise ``ring``.

    Each task reduces its points to one partial hull per key, so only hull vertices are shuffled.
    The ring has two distinct vertices for collinear points and one for a single point.
    """

    def compute_partial_hulls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vertices = []
        for chunk in chunk_batches(batches):
            combined = pa.concat_batches([*vertices, *chunk])
            group_ids = combined[key].dictionary_encode().indices.to_numpy()
            upper, lower = _compute_monotone_chains(
                group_ids, combined["x"].to_numpy(), combined["y"].to_numpy()
            )
            vertices = [combined.take(np.union1d(upper, lower))]
        yield from vertices

    def merge_hulls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = batch["corners"].value_parent_indices().to_numpy()
            vertices = arrow_to_path(batch["corners"].flatten())
            chains = _compute_monotone_chains(group_ids, *vertices.T)
            chain_pairs = zip(
                *(
                    np.split(chain, find_run_starts(group_ids[chain])[1:])
                    for chain in chains
                )
            )
            ring_indices = (
                np.concatenate([upper, lower[-2:0:-1], upper[:1]])
                for upper, lower in chain_pairs
            )
            rings = paths_to_arrow([vertices[indices] for indices in ring_indices])
            yield batch.select([key]).append_column("ring", rings)

    keyed_points = points.select(key, "x", "y")
    by_key = keyed_points.mapInArrow(
        compute_partial_hulls, keyed_points.schema
    ).groupBy(key)
    schema = (
        f"{key} {dict(keyed_points.dtypes)[key]}, ring array<struct<x:double,y:double>>"
    )
    return by_key.agg(F.expr("collect_list(struct(x, y)) AS corners")).mapInArrow(
        merge_hulls, schema
    )


def _compute_monotone_chains(
    group_ids: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the upper and lower hulls of all groups, ordered west to east."""
    order = np.lexsort((y, x, group_ids))
    distinct = order[find_run_starts(group_ids[order], x[order], y[order])]

    def build_chain(orientation: int) -> np.ndarray:
        # Concave and collinear points are not hull vertices; remove them until none remain.
        candidates = distinct
        while True:
            a = candidates[:-2]
            b = candidates[1:-1]
            c = candidates[2:]
            cross_product = (x[b] - x[a]) * (y[c] - y[a]) - (y[b] - y[a]) * (
                x[c] - x[a]
            )
            non_convex = (group_ids[a] == group_ids[c]) & (
                orientation * cross_product <= 0
            )
            if not non_convex.any():
                return candidates
            candidates = np.delete(candidates, np.flatnonzero(non_convex) + 1)

    return build_chain(-1), build_chain(1)
