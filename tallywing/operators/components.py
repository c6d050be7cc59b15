"""Connected components, computed locally within tasks and merged with joins."""

from collections.abc import Callable, Iterator, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.functions.arrow import chunk_batches
from tallywing.plans.joins import NARROW_BROADCAST_BYTES, lookup_join
from tallywing.plans.staging import StagedTable, stage, staging_scope

_EDGES_PER_TASK = 2_000_000


def connected_components_by_block(edges: DataFrame, block_col: str) -> DataFrame:
    """Return the block, ``node`` and ``component`` for edges ``a, b`` that stay within a block.

    A component is labelled with its minimum node. Each block is processed by a single task, so the
    caller must ensure that block sizes are bounded. An isolated node needs a self-loop to appear.
    """

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Process all blocks in a batch as one graph, with a separate index per (block, node) pair.
        for batch in batches:
            endpoints = pa.concat_arrays(batch["edges"].flatten().flatten())
            node_ids = pc.unique(endpoints).sort()
            block_idx = np.tile(batch["edges"].value_parent_indices(), 2).astype(
                np.int64
            )
            endpoint_keys = (
                block_idx * len(node_ids) + pc.index_in(endpoints, node_ids).to_numpy()
            )
            nodes, endpoint_idx = np.unique(endpoint_keys, return_inverse=True)
            block_idx, node_idx = np.divmod(nodes, len(node_ids))
            root_idx = node_idx[
                compute_component_roots(*endpoint_idx.reshape(2, -1), len(nodes))
            ]
            columns = [
                batch[block_col].take(block_idx),
                node_ids.take(node_idx),
                node_ids.take(root_idx),
            ]
            yield pa.record_batch(columns, [block_col, "node", "component"])

    types = dict(edges.dtypes)
    schema = (
        f"{block_col} {types[block_col]}, node {types['a']}, component {types['a']}"
    )
    by_block = edges.groupBy(block_col).agg(
        F.expr("collect_list(struct(a, b)) AS edges")
    )
    return by_block.mapInArrow(label_components, schema)


def connected_components(
    edges: StagedTable,
    block_key_fns: Sequence[Callable[[Column], Column]],
    edges_per_task: int = _EDGES_PER_TASK,
) -> StagedTable:
    """Return ``node, component`` for the endpoints of edges ``a, b``, for any graph diameter.

    ``block_key_fns`` assign a node to nested blocks of increasing size. Each step contracts the
    components within every block to single nodes, so the next step sees only cross-block edges,
    until the graph is small enough for ``star_components`` to converge in a few iterations.
    """
    if edges.row_count <= edges_per_task or not block_key_fns:
        return star_components(edges.frame)
    block_key, *coarser_key_fns = block_key_fns
    same_block = block_key(F.col("a")) == block_key(F.col("b"))
    cross_edges = edges.frame.where(~same_block)
    boundary_nodes = cross_edges.select(
        F.explode(F.array("a", "b")).alias("a")
    ).distinct()
    local_edges = edges.frame.where(same_block).unionByName(
        boundary_nodes.withColumn("b", F.col("a"))
    )
    components = connected_components_by_block(
        local_edges.withColumn("block", block_key(F.col("a"))), "block"
    )
    labels = stage(components.drop("block"))
    contracted_edges = stage(
        relabel(relabel(cross_edges, "a", labels), "b", labels).distinct()
    )
    merged_labels = connected_components(
        contracted_edges, coarser_key_fns, edges_per_task
    )
    return stage(relabel(labels.frame, "component", merged_labels))


def star_components(edges: DataFrame) -> StagedTable:
    """Return ``node, component`` for the endpoints of edges ``a, b`` in an arbitrary graph.

    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond")
    alternate until each component is a star centred on its minimum node. Each step is one
    aggregation and one join, so a node's adjacency list is never collected.
    """
    with staging_scope() as retain:
        for step in cycle((_large_star, _small_star)):
            edges = stage(
                _contract_edges_locally(edges.select("a", "b").distinct())
            ).frame
            symmetric_edges = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
            neighbour_stats = symmetric_edges.groupBy(F.col("a").alias("node")).agg(
                F.expr("min(least(a, b)) AS component"),
                F.expr("max(b) FILTER (WHERE b != a) AS greatest"),
            )
            unconverged_count = F.expr(
                "count_if(component < node AND component < greatest)"
            )
            nodes = stage(neighbour_stats, unsettled=unconverged_count).select(
                "node", "component"
            )
            if not nodes.figures["unsettled"]:
                return retain(nodes.frame)
            edges = step(edges, nodes)


def _large_star(edges: DataFrame, nodes: StagedTable) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return relabel(edges, "b", nodes)


def _small_star(edges: DataFrame, nodes: StagedTable) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    labelled = relabel(edges.withColumn("least", F.col("a")), "least", nodes)
    return labelled.selectExpr("if(b = least, a, b) AS a", "least AS b")


def _contract_edges_locally(edges: DataFrame) -> DataFrame:
    """Replace each bounded chunk of edges with stars of the same connectivity, with ``a >= b``."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            endpoints = pa.concat_arrays(
                [batch[column] for column in "ab" for batch in chunk]
            )
            node_ids = pc.unique(endpoints).sort()
            roots = compute_component_roots(
                *pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1),
                len(node_ids),
            )
            # Keep a root's self-loop only if the root is an isolated node.
            keep_mask = np.bincount(roots, minlength=len(node_ids)) < 2
            yield pa.record_batch([node_ids, node_ids.take(roots)], ["a", "b"]).filter(
                keep_mask
            )

    node_type = dict(edges.dtypes)["a"]
    return edges.mapInArrow(contract, f"a {node_type}, b {node_type}")


def relabel(df: DataFrame, column: str, labels: StagedTable) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    other_cols = [name for name in df.columns if name != column]
    keyed = df.select(
        F.struct(*other_cols).alias("others"), F.col(column).alias("node")
    )
    labelled = lookup_join(
        keyed, labels, ["node"], "left", default_limit=NARROW_BROADCAST_BYTES
    )
    return labelled.select("others.*", F.coalesce("component", "node").alias(column))


def compute_component_roots(
    a: np.ndarray, b: np.ndarray, node_count: int
) -> np.ndarray:
    """Return each node's minimum connected node, using union-find with path compression."""
    root = np.arange(node_count)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root
