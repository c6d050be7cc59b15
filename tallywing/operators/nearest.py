"""Exact nearest-neighbour join of two large tables, at any distance, in a single shuffle.

A bounded sample of the items partitions space into blocks with similar item counts, much like
Spark's range partitioning does on one axis. The distance to the nearest sampled item is also an
upper bound for each query. A query is routed to every block within that bound, usually just one,
and each task searches one block. Splitting by count keeps dense regions and large groups from
producing oversized blocks. Blocks that receive many queries are replicated, and their queries are
salted across the replicas.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywing.functions.arrow import expand_ranges
from tallywing.operators.kd_tree import KdTree, box_distances
from tallywing.plans.staging import StagedTable

_BLOCK_ROWS = 65_536
_SAMPLES_PER_BLOCK = 512
_MAX_SAMPLE_SIZE = 1_000_000
# The group is encoded as an extra axis, with groups spaced at twice this distance.
_UNREACHABLE_DISTANCE = 1e9


def find_nearest_candidates(
    queries: StagedTable,
    position_cols: Sequence[str],
    items: StagedTable,
    endpoint_cols: Sequence[Sequence[str]],
    group: str | None = None,
    slack: float = 1e-12,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Join each query to candidate items, including all within ``slack`` of its nearest distance.

    Both inputs must be deduplicated. ``position_cols`` names the query coordinates.
    ``endpoint_cols`` has one list of coordinate columns for point items, or two for segments. Rows
    only match if they are equal in the non-null ``group`` column. The result has the query columns,
    an ``item`` struct and its ``distance``; both are null if a block has no item in the query's group.
    """
    group_col = (F.col(group) if group else F.lit(0)).alias("_group")
    routing_cols = [group_col, F.hash(group_col).alias("_group_hash")]
    queries_df = queries.frame.select(
        "*", *routing_cols, F.hash(*position_cols).alias("_own_hash")
    )
    items_df = items.frame.select("*", *routing_cols)
    query_cols = queries.frame.columns
    item_cols = [name for name in items.frame.columns if name != group]

    def sample_coords(
        df: DataFrame, row_count: int, coord_cols: Sequence[str]
    ) -> tuple[pa.Table, float]:
        """Return sampled coordinates and the number of samples that represent a full block."""
        fraction = min(
            1.0, _SAMPLES_PER_BLOCK / block_rows, _MAX_SAMPLE_SIZE / max(1, row_count)
        )
        sampled_df = (
            df.sample(fraction, seed=1) if row_count > block_rows else df.limit(0)
        )
        coords_df = sampled_df.select(*coord_cols, "_group", "_group_hash")
        return coords_df.toArrow(), max(16.0, block_rows * fraction)

    partitioner = _SpatialPartitioner(
        *sample_coords(items_df, items.row_count, endpoint_cols[0]), endpoint_cols[0]
    )
    query_sample, samples_per_task = sample_coords(
        queries_df, queries.row_count, position_cols
    )
    load = np.bincount(
        partitioner.of_queries(query_sample, position_cols, slack)[1],
        minlength=partitioner.count,
    )
    replicas = np.ceil(load / samples_per_task).astype(int).clip(1)
    first_task = replicas.cumsum() - replicas
    # The partitioner holds at most about ``_MAX_SAMPLE_SIZE`` points; both sides share one broadcast.
    partitioner_bc = items.frame.sparkSession.sparkContext.broadcast(partitioner)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, block = partitioner_bc.value.of_queries(
                batch, position_cols, slack
            )
            task = (
                first_task[block]
                + batch["_own_hash"].to_numpy()[row_idx] % replicas[block]
            )
            yield batch.select(query_cols).take(row_idx).append_column("_task", task)

    def route_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, block = partitioner_bc.value.of_items(batch, endpoint_cols)
            pair_idx, task = expand_ranges(
                first_task[block], first_task[block] + replicas[block]
            )
            payload = batch.drop_columns(["_group", "_group_hash"])
            yield payload.take(row_idx[pair_idx]).append_column("_task", task)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        query_idx, item_idx, distance = _search_block(
            left, position_cols, right, endpoint_cols, group, slack
        )
        matched_items = right.select(item_cols).to_struct_array().take(item_idx)
        query_rows = left.select(query_cols).take(query_idx)
        return query_rows.append_column("item", matched_items).append_column(
            "distance", distance
        )

    queries_df = queries_df.mapInArrow(
        route_queries, f"{queries.frame.schema.toDDL()}, _task bigint"
    )
    items_df = items_df.mapInArrow(
        route_items, f"{items.frame.schema.toDDL()}, _task bigint"
    )
    schema = StructType(list(queries.frame.schema)).add(
        "item", items.frame.select(item_cols).schema
    )
    by_task = queries_df.groupBy("_task").cogroup(items_df.groupBy("_task"))
    return by_task.applyInArrow(search, schema.add("distance", "double"))


class _SpatialPartitioner:
    """Recursively bisects space until each block holds at most ``max_samples`` sampled items.

    Groups missing from the sample are small, so each is hashed whole to a fallback block.
    """

    def __init__(
        self, sample: pa.Table, max_samples: float, position_cols: Sequence[str]
    ):
        self._groups = pc.unique(sample["_group"])
        coords = self._known_rows(sample, position_cols)[1]
        nodes = [(coords, *np.full((len(coords), 2), [-np.inf, np.inf]).T)]
        splits = []
        self._has_several_blocks = np.zeros(len(self._groups), bool)
        # Splitting a node appends its children to the list being iterated. Leaves get child index 0.
        for node_coords, low, high in nodes:
            if (
                node_coords.shape[1] <= max_samples
                or not (extent := np.ptp(node_coords, axis=1)).any()
            ):
                splits.append((0, 0, 0.0))
                continue
            axis = extent.argmax()
            values = node_coords[axis]
            axis_mask = np.arange(len(extent)) == axis
            is_below = (values < np.median(values)) | (values == values.min())
            split_value = (values[is_below].max() + values[~is_below].min()) / 2
            splits.append((len(nodes), axis, split_value))
            nodes.append(
                (node_coords[:, is_below], low, np.where(axis_mask, split_value, high))
            )
            nodes.append(
                (node_coords[:, ~is_below], np.where(axis_mask, split_value, low), high)
            )
            self._has_several_blocks[_extract_group_numbers(node_coords)] |= axis > 0
        self._first_child, self._axis, self._cut = map(np.array, zip(*splits))
        multi_block_coords = coords[
            :, self._has_several_blocks[_extract_group_numbers(coords)]
        ]
        self._sampled = (
            KdTree(multi_block_coords.copy()) if multi_block_coords.size else None
        )
        self._boxes = np.stack([(low, high) for _, low, high in nodes], axis=2)
        self._spare_count = len(nodes) // 8 + 1
        self.count = len(nodes) + self._spare_count

    def of_items(
        self, batch: pa.RecordBatch, endpoint_cols: Sequence[Sequence[str]]
    ) -> np.ndarray:
        """Return (row, block) pairs for the blocks that each item's bounding box intersects."""
        (known_idx, start), (_, end) = (
            self._known_rows(batch, endpoint_cols[i]) for i in (0, -1)
        )
        bbox = np.minimum(start, end), np.maximum(start, end)
        return self._within(batch, known_idx, *bbox, np.zeros(len(known_idx)))

    def of_queries(
        self, batch: pa.RecordBatch, position_cols: Sequence[str], slack: float
    ) -> np.ndarray:
        """Return (row, block) pairs for the blocks that may contain each query's nearest item."""
        known_idx, coords = self._known_rows(batch, position_cols)
        radius = np.zeros(len(known_idx))
        if self._sampled:
            multi_block_idx = np.flatnonzero(
                self._has_several_blocks[_extract_group_numbers(coords)]
            )
            point_idx, _, distance = self._sampled.nearest(
                coords[:, multi_block_idx], _UNREACHABLE_DISTANCE, slack
            )
            radius[multi_block_idx[point_idx]] = distance + slack
        return self._within(batch, known_idx, coords, coords, radius)

    def _known_rows(
        self, batch: pa.RecordBatch, position_cols: Sequence[str]
    ) -> tuple[np.ndarray, ...]:
        coords = _to_coordinates(
            batch, position_cols, pc.index_in(batch["_group"], self._groups)
        )
        known_idx = np.flatnonzero(coords[0] >= 0)
        return known_idx, coords.take(known_idx, axis=1)

    def _within(
        self,
        batch: pa.RecordBatch,
        known_idx: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        radius: np.ndarray,
    ) -> np.ndarray:
        """Pair known rows with blocks within ``radius`` of their boxes, others with fallback blocks."""
        unknown_idx = np.delete(np.arange(batch.num_rows), known_idx)
        fallback_blocks = (
            self.count
            - 1
            - batch["_group_hash"].to_numpy()[unknown_idx] % self._spare_count
        )
        pairs = [(unknown_idx, fallback_blocks)]
        box_idx = np.arange(len(known_idx))
        node = np.zeros_like(known_idx)
        while len(box_idx):
            is_leaf = self._first_child[node] == 0
            pairs.append((known_idx[box_idx[is_leaf]], node[is_leaf]))
            box_idx, node = box_idx[~is_leaf], node[~is_leaf]
            axis = self._axis[node]
            split_value = self._cut[node]
            child = self._first_child[node]
            is_above = high[axis, box_idx] + radius[box_idx] >= split_value
            straddles = is_above & (low[axis, box_idx] - radius[box_idx] <= split_value)
            # Only search regions that straddle the split need exact distances to both children.
            repeated_idx = box_idx[straddles].repeat(2)
            children = (child[straddles, None] + [0, 1]).ravel()
            row_boxes = (low[:, repeated_idx], high[:, repeated_idx])
            child_boxes = self._boxes[:, :, children]
            in_range = box_distances(*row_boxes, *child_boxes) <= radius[repeated_idx]
            box_idx = np.concatenate([box_idx[~straddles], repeated_idx[in_range]])
            node = np.concatenate([(child + is_above)[~straddles], children[in_range]])
        return np.hstack(pairs)


def _to_coordinates(
    table: pa.Table, position_cols: Sequence[str], group_number: pa.Array
) -> np.ndarray:
    """Return coordinates as (axes, rows). Axis 0 encodes the group and is negative if unknown."""
    group_coords = group_number.fill_null(-1).to_numpy() * (2 * _UNREACHABLE_DISTANCE)
    return np.stack([group_coords, *(table[name].to_numpy() for name in position_cols)])


def _extract_group_numbers(coords: np.ndarray) -> np.ndarray:
    return (coords[0] / (2 * _UNREACHABLE_DISTANCE)).astype(int)


def _search_block(
    queries: pa.Table,
    position_cols: Sequence[str],
    items: pa.Table,
    endpoint_cols: Sequence[Sequence[str]],
    group: str | None,
    slack: float,
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return query indices, nearest item indices and distances, with nulls for unmatched queries."""

    def get_coords(table: pa.Table, coord_cols: Sequence[str]) -> np.ndarray:
        if group is None:
            return _to_coordinates(table, coord_cols, pa.repeat(0, table.num_rows))
        return _to_coordinates(
            table, coord_cols, pc.index_in(table[group], pc.unique(items[group]))
        )

    query_idx, *matches = np.empty(0, int), np.empty(0, int), np.empty(0)
    if queries.num_rows and items.num_rows:
        tree = KdTree(*(get_coords(items, cols) for cols in endpoint_cols))
        query_idx, *matches = tree.nearest(
            get_coords(queries, position_cols), _UNREACHABLE_DISTANCE, slack
        )
    unmatched_idx = np.delete(np.arange(queries.num_rows), query_idx)
    is_null = np.arange(len(query_idx) + len(unmatched_idx)) >= len(query_idx)
    item_idx, distance = (
        pa.array(np.pad(values, (0, len(unmatched_idx))), mask=is_null)
        for values in matches
    )
    return np.concatenate([query_idx, unmatched_idx]), item_idx, distance
