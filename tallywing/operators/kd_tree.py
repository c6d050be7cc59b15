"""An array-backed k-d tree for vectorized nearest-neighbour search within a single task.

Coordinate arrays have shape (axes, rows). The first axis encodes the group, keeping groups apart.
"""

import math

import numpy as np

_LEAF_SIZE = 16
_POINT_BATCH_SIZE = 8192


def box_distances(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return the element-wise distances between two arrays of boxes, 0 where they intersect."""
    return _lengths(np.maximum(low - other_high, other_low - high).clip(0))


class KdTree:
    """A k-d tree over one or more items: points at ``start``, or segments if ``end`` is given."""

    def __init__(self, start: np.ndarray, end: np.ndarray | None = None):
        self._start = start
        self._course = None if end is None else end - start
        count = start.shape[1]
        depth = max(0, math.ceil(math.log2(count / _LEAF_SIZE)))
        # Pad with duplicate items so that every node splits evenly.
        node_items = np.resize(
            np.arange(count), (1, math.ceil(count / 2**depth) << depth)
        )
        self._cuts, keys = [], _compute_sort_keys(start)
        for _ in range(depth):
            nodes = np.arange(len(node_items))
            half = node_items.shape[1] // 2
            axis = np.ptp(start.take(node_items, axis=1), axis=2).argmax(axis=0)
            order = np.argpartition(keys[axis[:, None], node_items], half)
            node_items = np.take_along_axis(node_items, order, axis=1)
            self._cuts.append((axis, keys[axis, node_items[nodes, half]]))
            node_items = node_items.reshape(-1, half)
        self._leaves = node_items

        endpoints = [start] if end is None else [start, end]
        leaf_coords = np.stack(
            [endpoint.take(node_items.T, axis=1) for endpoint in endpoints]
        )
        low = leaf_coords.min(axis=(0, 2))
        high = leaf_coords.max(axis=(0, 2))
        self._levels = []
        for height in range(depth):
            self._levels.insert(
                0, (low, high, start.take(node_items[:: 2**height, 0], axis=1))
            )
            low = np.minimum(low[:, ::2], low[:, 1::2])
            high = np.maximum(high[:, ::2], high[:, 1::2])

    def nearest(
        self, points: np.ndarray, radius: float, slack: float
    ) -> tuple[np.ndarray, ...]:
        """Return point indices, item indices and distances for each point's nearest items.

        Includes all items within ``slack`` of the point's minimum distance. Points with no item
        within ``radius`` are omitted.
        """
        pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for offset in range(0, points.shape[1], _POINT_BATCH_SIZE):
            batch = points[:, offset : offset + _POINT_BATCH_SIZE].copy()
            point_idx, item_idx, distance = self._search(batch, radius, slack)
            pairs.append((point_idx + offset, item_idx, distance))
        return tuple(map(np.concatenate, zip(*pairs)))

    def _search(
        self, points: np.ndarray, radius: float, slack: float
    ) -> tuple[np.ndarray, ...]:
        """Get an initial distance bound from each point's leaf, then visit all nodes within it."""
        point_idx, keys = np.arange(points.shape[1]), _compute_sort_keys(points)
        node = leaf = np.zeros_like(point_idx)
        for axis, split_value in self._cuts:
            leaf = 2 * leaf + (keys[axis[leaf], point_idx] >= split_value[leaf])
        bound = self._to_leaves(points, leaf).min(axis=0).clip(max=radius)

        for low, high, representatives in self._levels:
            point_idx, node = point_idx.repeat(2), (2 * node[:, None] + [0, 1]).ravel()
            coords = points.take(point_idx, axis=1)
            box_dist = box_distances(
                coords, coords, low.take(node, axis=1), high.take(node, axis=1)
            )
            point_idx, node = (
                idx[box_dist <= bound[point_idx] + slack] for idx in (point_idx, node)
            )
            offsets = points.take(point_idx, axis=1) - representatives.take(
                node, axis=1
            )
            np.minimum.at(bound, point_idx, _lengths(offsets))

        distances = self._to_leaves(points.take(point_idx, axis=1), node)
        np.minimum.at(bound, point_idx, distances.min(axis=0))
        slot, pair_idx = np.nonzero(distances <= bound[point_idx] + slack)
        return (
            point_idx[pair_idx],
            self._leaves[node[pair_idx], slot],
            distances[slot, pair_idx],
        )

    def _to_leaves(self, points: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        """Return distances from each point to the items in its paired leaf, as (items, points)."""
        items = self._leaves[leaf].T
        offsets = points[:, None] - self._start.take(items, axis=1)
        if self._course is not None:
            direction = self._course.take(items, axis=1)
            projection = (offsets * direction).sum(axis=0) / (direction**2).sum(
                axis=0
            ).clip(1e-200)
            offsets -= projection.clip(0, 1) * direction
        return _lengths(offsets)


def _compute_sort_keys(coords: np.ndarray) -> np.ndarray:
    """Break group-axis ties with the last axis, so a split inside a group divides it spatially."""
    return np.vstack([coords[0] + coords[-1], coords[1:]])


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("a...,a...->...", vectors, vectors))
