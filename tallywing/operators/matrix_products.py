"""Co-occurrence counts and cosine neighbours as matrix products computed inside tasks.

The usual self-join would shuffle one row for every pair within a group. Instead, each task
multiplies a block of the matrix and emits only partial sums or its top-k results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallywing.functions.arrow import expand_ranges, find_run_starts
from tallywing.operators.ordering import with_row_number, top_k_per_group
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage

_LEADING_ITEMS = 256
_BLOCK_ROWS = 512
_FEATURES_PER_STEP = 4096
_SIMILARITY_DECIMALS = 9
_MATCHES = "key string, other string, similarity double, rounded double"


def count_cooccurrences(
    itemsets: DataFrame, leading_items: int = _LEADING_ITEMS, longest: int | None = None
) -> DataFrame:
    """Sum the ``weight`` of the ``items`` sets containing each pair ``a <= b``, as ``together``.

    This is the upper triangle of the incidence matrix's Gram matrix; the diagonal holds each item's
    total weight. To limit skew, a large set is split into suffixes, each of which emits pairs for
    its first ``leading_items`` items only. Smaller sets are multiplied without being shuffled.
    Pass the maximum set size as ``longest``, if known, to skip the scan for large sets when there
    are none.
    """

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _sparse_product(
                batch["tail"], batch["weight"].to_numpy(), leading_items
            )

    size = F.size("items")
    sorted_items = F.sort_array("items")
    suffixes = itemsets.where(size.between(1, leading_items)).select(
        sorted_items.alias("tail"), "weight"
    )
    if longest is None or longest > leading_items:
        suffixes = suffixes.union(
            itemsets.where(size > leading_items)
            .withColumn("items", sorted_items)
            .withColumn(
                "start", F.explode(F.sequence(F.lit(1), size, F.lit(leading_items)))
            )
            .groupBy(F.slice("items", F.col("start"), size).alias("tail"))
            .agg(F.sum("weight").alias("weight"))
        )
    item_type = itemsets.schema["items"].dataType.elementType.simpleString()
    partial_sums = suffixes.mapInArrow(
        multiply_batches, f"a {item_type}, b {item_type}, together bigint"
    )
    return partial_sums.groupBy("a", "b").agg(F.sum("together").alias("together"))


def _sparse_product(
    suffixes: pa.ListArray, weights: np.ndarray, leading_items: int
) -> pa.RecordBatch:
    """Compute the product row by row (Gustavson, 1978), summing the suffixes starting at each item."""
    encoded = suffixes.flatten().dictionary_encode()
    item_ids = encoded.indices.to_numpy()
    parent_idx = suffixes.value_parent_indices().to_numpy()
    lengths = suffixes.value_lengths().to_numpy()
    remaining = np.cumsum(lengths)[parent_idx] - np.arange(len(item_ids))
    leading_idx = np.flatnonzero(lengths[parent_idx] - remaining < leading_items)
    leading_idx = leading_idx[np.argsort(item_ids[leading_idx])]

    rows = []
    for positions in np.split(leading_idx, find_run_starts(item_ids[leading_idx])[1:]):
        _, paired_idx = expand_ranges(positions, positions + remaining[positions])
        sums = np.bincount(item_ids[paired_idx], weights[parent_idx[paired_idx]])
        nonzero = np.flatnonzero(sums)
        rows.append(
            (
                np.full(len(nonzero), item_ids[positions[0]]),
                nonzero,
                sums[nonzero].astype(np.int64),
            )
        )
    a, b, counts = map(np.concatenate, zip(*rows))
    dictionary = encoded.dictionary
    return pa.record_batch(
        {"a": dictionary.take(a), "b": dictionary.take(b), "together": counts}
    )


def find_cosine_neighbours(
    entries: DataFrame, k: int, block_rows: int = _BLOCK_ROWS
) -> DataFrame:
    """Return each key's exact top ``k`` neighbours by cosine similarity.

    The input holds sparse positive vectors as ``key, feature, value``; the result has
    ``key, rank, other, similarity``. Vectors are partitioned into blocks by their largest feature
    and first compared within each block. Each pair of blocks is then multiplied once for both
    directions, unless an upper bound shows that it cannot improve either block's current matches.
    Ties at nine decimals are broken by key. Vectors with no features in common never match.
    """
    by_key = entries.groupBy("key").agg(
        F.collect_list(F.struct("feature", "value")).alias("entries"),
        F.max_by("feature", F.struct("value", "feature")).alias("leading"),
        F.sqrt(F.sum(F.pow("value", 2))).alias("norm"),
    )
    numbered = with_row_number(by_key, ["leading", "key"], "place")
    vectors = stage(
        numbered.withColumn("block", F.expr(f"place DIV {block_rows}"))
    ).frame

    def match_within_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("key")
        similarity = _compute_cosine_similarities(
            *[block["entries"].combine_chunks()] * 2
        )
        np.fill_diagonal(similarity, 0)
        return _select_top_matches(block["key"], block["key"], similarity, k)

    def match_across_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by("key")
        right = right.sort_by("key")
        similarity = _compute_cosine_similarities(
            left["entries"].combine_chunks(), right["entries"].combine_chunks()
        )
        directions = (left["key"], right["key"], similarity), (
            right["key"],
            left["key"],
            similarity.T,
        )
        return pa.concat_tables(
            _select_top_matches(*direction, k) for direction in directions
        )

    def group_by_tile(side: str) -> GroupedData:
        tile_vectors = lookup_join(
            vectors.withColumnRenamed("block", side), tiles, [side]
        )
        # Both cogroup sides share a lineage, so re-alias the columns to avoid ambiguous references.
        columns = (
            F.col(name).alias(name) for name in ("first", "second", "key", "entries")
        )
        return tile_vectors.select(*columns).groupBy("first", "second")

    local_matches = stage(
        vectors.groupBy("block").applyInArrow(match_within_block, _MATCHES)
    ).frame
    tiles = stage(promising_tiles(vectors, local_matches, k))
    candidates = local_matches.union(
        group_by_tile("first")
        .cogroup(group_by_tile("second"))
        .applyInArrow(match_across_blocks, _MATCHES)
    )
    ranked = top_k_per_group(
        candidates, ["key"], [F.desc("rounded"), "other"], k, "rank"
    )
    return ranked.select("key", "rank", "other", "similarity")


def promising_tiles(vectors: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """Return block pairs ``first < second`` that could tie or beat a key's ``k``-th best match.

    ``near`` holds the matches found so far. Cosine similarity between two blocks is bounded by the
    dot product of their per-feature maximum normalized values.
    """
    kth_best = near.groupBy("key").agg(
        F.when(F.count("*") >= k, F.min("rounded")).alias("bar")
    )
    by_block = vectors.join(kth_best, "key", "left").groupBy("block")
    thresholds = stage(by_block.agg(F.expr("min(coalesce(bar, 0)) AS bar")))
    entries = vectors.select("block", "norm", F.inline("entries"))
    max_values = entries.groupBy("block", "feature").agg(
        F.expr("max(value / norm) AS peak")
    )
    max_values = lookup_join(max_values, thresholds, ["block"])
    pairs = (
        max_values.alias("a")
        .join(max_values.alias("b"), "feature")
        .where("a.block < b.block")
    )
    bounds = pairs.groupBy(F.expr("a.block AS first"), F.expr("b.block AS second")).agg(
        F.expr("sum(a.peak * b.peak) - min(least(a.bar, b.bar)) AS margin")
    )
    return bounds.where(F.col("margin") >= -(10.0**-_SIMILARITY_DECIMALS)).drop(
        "margin"
    )


def _compute_cosine_similarities(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the cosine similarity matrix of two blocks, densifying the features in chunks."""
    features = pc.unique(left.flatten().field("feature"))

    def iter_dense_chunks(vectors: pa.ListArray) -> Iterator[np.ndarray]:
        row_idx = vectors.value_parent_indices().to_numpy()
        entries = vectors.flatten()
        col_idx = (
            pc.index_in(entries.field("feature"), features).fill_null(-1).to_numpy()
        )
        for offset in range(0, len(features), _FEATURES_PER_STEP):
            matrix = np.zeros(
                (len(vectors), min(_FEATURES_PER_STEP, len(features) - offset))
            )
            in_chunk = (col_idx >= offset) & (col_idx < offset + _FEATURES_PER_STEP)
            matrix[row_idx[in_chunk], col_idx[in_chunk] - offset] = entries.field(
                "value"
            ).filter(in_chunk)
            yield matrix

    def compute_norms(vectors: pa.ListArray) -> np.ndarray:
        squares = vectors.flatten().field("value").to_numpy() ** 2.0
        return np.sqrt(
            np.bincount(vectors.value_parent_indices(), squares, len(vectors))
        )

    products = (
        a @ b.T for a, b in zip(iter_dense_chunks(left), iter_dense_chunks(right))
    )
    return sum(products) / np.outer(compute_norms(left), compute_norms(right))


def _select_top_matches(
    keys: pa.ChunkedArray, other_keys: pa.ChunkedArray, similarity: np.ndarray, k: int
) -> pa.Table:
    is_match = similarity > 0
    rounded = np.where(is_match, similarity.round(_SIMILARITY_DECIMALS), -1.0)
    top_k_idx = np.argsort(-rounded, axis=1, kind="stable")[:, :k]
    row_idx, rank = np.nonzero(np.take_along_axis(is_match, top_k_idx, axis=1))
    col_idx = top_k_idx[row_idx, rank]
    return pa.table(
        {
            "key": keys.take(row_idx),
            "other": other_keys.take(col_idx),
            "similarity": similarity[row_idx, col_idx],
            "rounded": rounded[row_idx, col_idx],
        }
    )
