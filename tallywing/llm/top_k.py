"""Exact top-k maximum inner product search, using branch and bound over columnar vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallywing.functions.arrow import expand_ranges
from tallywing.llm.corpus import list_lengths, deduplicate_by_id
from tallywing.operators.ordering import top_k_per_group

VALUES_PER_BLOCK = 2**22
_DIMENSION_BLOCKS = 8
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 4096
# Below this fraction of unpruned pairs, a sparse pair list is cheaper than a matrix product.
_SPARSE_FRACTION = 1 / 32
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null, infinite or NaN."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` candidates per query as rows of ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``vector``, an array of integers. Each is hash-partitioned into
    blocks of about ``values_per_block`` components, and each pair of query and candidate blocks is
    searched by one task. A search emits at most ``k`` rows per query, regardless of ties.

    Ties are broken by the smaller ``vec_id``, self-matches are excluded, and a query gets fewer
    than ``k`` rows if there are too few candidates. Shorter vectors are zero-padded and scores are
    clamped to the int64 range. Rows with a null id, vector or component are dropped, and duplicate
    ids are resolved by keeping the greatest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sides = _get_valid_vectors(queries), _get_valid_vectors(candidates)
    shapes = [
        side.selectExpr("count(*)", "max(size(vector))").first() for side in sides
    ]
    num_dims = max(max_length or 1 for _, max_length in shapes)
    block_counts = [
        1 + row_count * num_dims // values_per_block for row_count, _ in shapes
    ]
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    block_counts[1] = max(block_counts[1], math.ceil(parallelism / block_counts[0]))

    def group_by_block_pair(this_side: int, other_side: int) -> GroupedData:
        block_columns = {
            f"block_{this_side}": F.pmod(
                F.hash("vec_id"), F.lit(block_counts[this_side])
            ),
            f"block_{other_side}": F.explode(
                F.sequence(F.lit(0), F.lit(block_counts[other_side] - 1))
            ),
        }
        return sides[this_side].withColumns(block_columns).groupBy("block_0", "block_1")

    block_pairs = group_by_block_pair(0, 1).cogroup(group_by_block_pair(1, 0))
    local_top_k = block_pairs.applyInArrow(
        lambda query_block, candidate_block: _search_block(
            query_block, candidate_block, k
        ),
        "query_id long, vec_id long, score long",
    )
    ranked = top_k_per_group(
        local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class ColumnarVectors:
    """Vectors in columnar layout: one row per dimension, split into blocks of dimensions."""

    def __init__(self, components: np.ndarray):
        self.blocks = np.array_split(
            np.ascontiguousarray(components), _DIMENSION_BLOCKS
        )
        squared_norms = np.array(
            [np.square(block.astype(float)).sum(axis=0) for block in self.blocks]
        )
        suffix_sums = np.cumsum(
            np.vstack([np.zeros_like(squared_norms[0]), squared_norms[:0:-1]]), axis=0
        )[::-1]
        # Norm of the dimensions after each block, inflated to cover floating-point rounding error.
        self.remaining = np.sqrt(suffix_sums) * (1 + 1e-9)


def find_pairs_reaching_threshold(
    queries: ColumnarVectors, candidates: ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of pairs that meet the query's threshold.

    Scores are accumulated one block of dimensions at a time. The product of the remaining norms
    bounds what later blocks can add (Cauchy-Schwarz), so pairs that cannot reach the threshold are
    pruned. The dense phase drops candidates that are pruned for every query; once few pairs remain,
    the search switches to a sparse list of pairs.
    """
    active = np.arange(candidates.remaining.shape[1])
    partial_scores = np.zeros((len(thresholds), len(active)), thresholds.dtype)
    block_iter = zip(
        queries.blocks, queries.remaining, candidates.blocks, candidates.remaining
    )
    for query_block, query_norms, candidate_block, candidate_norms in block_iter:
        partial_scores += query_block.T @ candidate_block[:, active]
        is_viable = thresholds[:, None] - partial_scores <= np.outer(
            query_norms, candidate_norms[active]
        )
        if np.count_nonzero(is_viable) <= _SPARSE_FRACTION * is_viable.size:
            break
        if not (is_active := is_viable.any(axis=0)).all():
            active = active[is_active]
            partial_scores = partial_scores[:, is_active]
            is_viable = is_viable[:, is_active]

    query_idx, active_idx = np.nonzero(is_viable)
    candidate_idx = active[active_idx]
    scores = partial_scores[query_idx, active_idx]
    for query_block, query_norms, candidate_block, candidate_norms in block_iter:
        scores += (query_block[:, query_idx] * candidate_block[:, candidate_idx]).sum(
            axis=0
        )
        is_viable = (
            thresholds[query_idx] - scores
            <= query_norms[query_idx] * candidate_norms[candidate_idx]
        )
        query_idx = query_idx[is_viable]
        candidate_idx = candidate_idx[is_viable]
        scores = scores[is_viable]
    return query_idx, candidate_idx, scores


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    valid_vectors = vectors.where(F.forall("vector", lambda x: x.isNotNull()))
    return deduplicate_by_id(valid_vectors, "vec_id", "vector")


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    query_matrix, candidate_matrix = _sort_dimensions_by_weight(
        queries["vector"], candidates["vector"]
    )
    # Start with small batches so the pruning threshold is already high for the large ones.
    offsets = [0]
    while offsets[-1] < len(vec_ids):
        offsets.append(
            offsets[-1] + min(max(offsets[-1], 4 * k), _CANDIDATE_BATCH_SIZE)
        )
    batches = [
        (vec_ids[a:b], ColumnarVectors(candidate_matrix[:, a:b]))
        for a, b in zip(offsets, offsets[1:])
    ]

    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        query_slice = slice(start, start + _QUERY_BATCH_SIZE)
        results.append(
            _select_top_k(
                query_ids[query_slice],
                ColumnarVectors(query_matrix[:, query_slice]),
                batches,
                k,
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _select_top_k(
    query_ids: np.ndarray,
    queries: ColumnarVectors,
    batches: list[tuple[np.ndarray, ColumnarVectors]],
    k: int,
) -> np.ndarray:
    """Return the top ``k`` matches per query as a (3, n) array of query id, candidate id and score.

    Candidate batches are in ascending id order, so a later candidate never wins a tie.
    """
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(query_ids), -np.inf).astype(queries.blocks[0].dtype)
    for vec_ids, candidates in batches:
        query_idx, candidate_idx, scores = find_pairs_reaching_threshold(
            queries, candidates, thresholds
        )
        matches = np.stack(
            [
                query_idx,
                vec_ids[candidate_idx],
                scores.clip(_LOWEST, _HIGHEST).astype(np.int64),
            ]
        )
        top_k = np.hstack(
            [top_k, matches[:, query_ids[query_idx] != vec_ids[candidate_idx]]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, rank == k - 1]] = (
            top_k[2, rank == k - 1].astype(thresholds.dtype) + 1
        )
        top_k = top_k[:, rank < k]
    return np.vstack([query_ids[top_k[0]], top_k[1:]])


def _sort_dimensions_by_weight(*sides: pa.ChunkedArray) -> list[np.ndarray]:
    """Return each side as a (dimensions, vectors) matrix, with the highest-weight dimensions first.

    The dtype is chosen so that all sums are exact.
    """
    sides = [side.combine_chunks() for side in sides]
    num_dims = max(int(list_lengths(side).max(initial=1)) for side in sides)
    matrices = [np.zeros((num_dims, len(side)), np.int64) for side in sides]
    weights, max_product = 1.0, 1.0
    for matrix, side in zip(matrices, sides):
        vector_idx, dim_idx = expand_ranges(
            np.zeros(len(side), int), list_lengths(side)
        )
        matrix[dim_idx, vector_idx] = side.flatten().to_numpy()
        squares = np.square(matrix, dtype=float)
        weights, max_product = weights * squares.sum(axis=1), max_product * math.sqrt(
            squares.max(initial=1)
        )
    exact_dtype = float if max_product * num_dims < 2**51 else object
    return [matrix[np.argsort(-weights)].astype(exact_dtype) for matrix in matrices]
