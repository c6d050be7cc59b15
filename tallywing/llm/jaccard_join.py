"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Signature tree bitmaps saturate beyond a few thousand unrelated sets, so Spark first partitions the
search into many small trees, without missing any similar pair:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Prefix and length filtering: similar sets must share several of their rarest shingles and be of
   similar size. Such candidates form a *group*, keyed by the minimum ``doc_id`` with that shingle.
3. Large groups are split into *tiles* of bounded size. A task builds the signature trees of one or
   two tiles and traverses them together.

Shingles are compared by their 54-bit hash and their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.functions.arrow import find_run_starts
from tallywing.llm.corpus import (
    ColumnBatch,
    to_list_array,
    join_skewed,
    join_salted,
    map_batches,
    map_groups,
    lengths_to_offsets,
    deduplicate_by_id,
    working_steps,
)
from tallywing.llm.shingles import (
    build_frequency_table,
    select_rarest_tokens,
    build_shingle_sets,
)
from tallywing.llm.signature_tree import find_similar_pairs
from tallywing.llm.sparse_join import bloom_join
from tallywing.operators.components import (
    compute_component_roots,
    relabel,
    star_components,
)
from tallywing.plans.staging import StagedTable, stage

SHINGLES_PER_TILE = 2**18
_SETS_PER_TILE = 1024


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shingles_per_tile: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, n_shingles, component_id, representative_id``.

    The result has one row per document. Two documents share an edge if their Jaccard similarity is
    at least ``threshold``. ``component_id`` is the minimum ``doc_id`` in the connected component,
    and ``representative_id`` is the minimum with an identical shingle set. Sets already known to be
    connected are not compared across tiles, so a huge cluster of near-duplicates costs about as
    much as the same number of other documents.

    ASCII letters are lowercased, and a text shorter than one shingle forms a single shingle. Null
    or blank texts have no shingles and no edges. Rows with a null ``doc_id`` are dropped; for
    duplicate ids, the row with the maximum text is kept. Other columns are ignored.
    """
    with working_steps(docs.sparkSession) as stage_result:
        join = _TiledJaccardJoin.of(docs, shingle_words, threshold, shingles_per_tile)
        sets_df = join.sets()
        members = join.group_members(sets_df)
        components = star_components(
            join.links(_assign_local_tiles(members.frame), spanning=True)
        )
        if members.figures["any_large"]:
            large_groups_df = members.frame.where("tiles > 1")
            assignments_df = _assign_cross_tiles(
                join.main_component_apart(large_groups_df, components)
            )
            known_edges_df = components.frame.toDF("a", "b")
            components = star_components(
                known_edges_df.union(join.links(assignments_df, spanning=True))
            )
        clusters_df = sets_df.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "representative_id AS component_id",
            "representative_id",
        )
        return stage_result(
            relabel(clusters_df, "component_id", components).select(
                *clusters_df.columns
            )
        ).frame


def find_jaccard_links(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shingles_per_tile: int = SHINGLES_PER_TILE,
) -> tuple[DataFrame, DataFrame]:
    """Return all edges ``a < b`` between representatives, and a ``doc_id, representative_id`` map.

    Shingling, edges and null or duplicate handling match ``near_duplicate_classes``. Prefer that
    function if clusters are enough, since the edge count is quadratic in the size of a cluster.
    """
    with working_steps(docs.sparkSession) as stage_result:
        join = _TiledJaccardJoin.of(docs, shingle_words, threshold, shingles_per_tile)
        sets_df = join.sets()
        tiled_df = join.group_members(sets_df).frame.withColumns(
            {"tile": _hash_to_tile(F.col("tiles")), "open_tiles": F.col("tiles")}
        )
        edges_df = join.links(_assign_cross_tiles(tiled_df), spanning=False)
        pairs = stage_result(
            edges_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        return (
            pairs.frame,
            stage_result(sets_df.select("doc_id", "representative_id")).frame,
        )


@dataclass(frozen=True)
class _TiledJaccardJoin:
    texts: DataFrame
    shingle_words: int
    threshold: Fraction
    shingles_per_tile: int

    @classmethod
    def of(
        cls, docs: DataFrame, shingle_words: int, threshold: float, tile_size: int
    ) -> _TiledJaccardJoin:
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        if shingle_words < 1 or not 0 < exact_threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )
        return cls(
            deduplicate_by_id(docs.select("doc_id", "text")),
            shingle_words,
            exact_threshold,
            tile_size,
        )

    def sets(self) -> DataFrame:
        """Compute each document's set ``size``, ``representative_id`` and ``rare`` shingle prefix.

        A matching set can lack at most ``size - overlap`` of the shingles, so a prefix one longer
        than that would suffice. The prefix is extended by about half. Matching sets then share more
        than ``spare`` prefix shingles, so each can skip that many with the highest exact counts.
        """
        shingle_words = self.shingle_words
        threshold = self.threshold
        frequency_table = build_frequency_table(self.texts, shingle_words)
        frequency_broadcast = self.texts.sparkSession.sparkContext.broadcast(
            frequency_table
        )

        def min_overlap(sizes: np.ndarray) -> np.ndarray:
            return -(-sizes * threshold.numerator // threshold.denominator)

        def prefix_extension(sizes: np.ndarray) -> np.ndarray:
            return (sizes - min_overlap(sizes)) // 2

        def summarize_sets(batch: pa.RecordBatch) -> ColumnBatch:
            tokens, sizes = build_shingle_sets(batch["text"], shingle_words)
            shingle_sets = np.split(tokens, lengths_to_offsets(sizes)[1:-1])
            prefix_lengths = np.minimum(
                sizes, sizes - min_overlap(sizes) + 1 + prefix_extension(sizes)
            )
            return {
                "size": sizes,
                "fingerprint": [
                    xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets
                ],
                "rare": to_list_array(
                    select_rarest_tokens(
                        tokens, sizes, prefix_lengths, frequency_broadcast.value
                    ),
                    prefix_lengths,
                ),
                "spare": prefix_extension(min_overlap(sizes)),
                # Sizes are banded by powers of four; two sets are matched in the smaller one's band.
                "lowest_band": np.frexp(min_overlap(sizes))[1] // 2,
                "own_band": np.frexp(sizes)[1] // 2,
            }

        schema = (
            "size long, fingerprint binary, rare array<long>, spare int, "
            "lowest_band int, own_band int"
        )
        sets_df = stage(
            map_batches(self.texts, summarize_sets, schema, ["doc_id"])
        ).frame
        duplicates = stage(_find_shared_keys(sets_df, "fingerprint").drop("n"))
        joined_df = join_skewed(sets_df, duplicates, "fingerprint", "left")
        return joined_df.withColumn("representative_id", F.coalesce("least", "doc_id"))

    def group_members(self, sets_df: DataFrame) -> StagedTable:
        """Return ``group, doc_id, weight, tiles`` rows in which any similar pair shares a group."""
        weight = F.greatest("size", F.lit(self.shingles_per_tile // _SETS_PER_TILE))
        postings_df = (
            sets_df.where("doc_id = representative_id")
            .withColumn("weight", F.least(weight, F.lit(self.shingles_per_tile)))
            .withColumn("band", F.explode(F.sequence("lowest_band", "own_band")))
            .withColumn("token", F.explode("rare"))
            .select(
                "doc_id",
                "weight",
                "spare",
                "band",
                F.xxhash64("band", "token").alias("key"),
            )
        )
        shared_keys_df = (
            join_salted(
                postings_df, stage(_find_shared_keys(postings_df, "key")), "key"
            )
            .groupBy("doc_id", "band", "weight", "spare")
            .agg(F.sort_array(F.collect_list(F.struct("n", "least"))).alias("keys"))
        )
        group_ids = F.expr(
            "array_distinct(slice(keys.least, 1, greatest(size(keys) - spare, 0)))"
        )
        exploded_df = shared_keys_df.select(
            "doc_id", "weight", F.explode(group_ids).alias("group")
        )
        members_df = stage(exploded_df.distinct()).frame
        groups_df = members_df.groupBy("group").agg(
            self._tiles_for(F.sum("weight")).alias("tiles"), F.count("*").alias("n")
        )
        tiled_df = join_skewed(
            members_df, stage(groups_df.where("n > 1").drop("n")), "group"
        )
        return stage(tiled_df, any_large=F.max("tiles") > 1)

    def main_component_apart(
        self, members_df: DataFrame, components: StagedTable
    ) -> DataFrame:
        """Re-tile each group, putting its heaviest component in tiles after the ``open_tiles``."""
        unlabelled_df = members_df.select(
            "group", "doc_id", "weight", F.col("doc_id").alias("component")
        )
        labelled_df = stage(relabel(unlabelled_df, "component", components)).frame
        weights_df = labelled_df.groupBy("group", "component").agg(
            F.sum("weight").alias("weight")
        )
        layouts_df = weights_df.groupBy("group").agg(
            F.max_by("component", F.struct("weight", "component")).alias("main"),
            self._tiles_for(F.max("weight")).alias("main_tiles"),
            self._tiles_for(F.sum("weight") - F.max("weight")).alias("open_tiles"),
        )
        open_tiles = F.col("open_tiles")
        main_tiles = F.col("main_tiles")
        tile_if_main = F.when(
            F.col("component") == F.col("main"), open_tiles + _hash_to_tile(main_tiles)
        )
        return join_skewed(
            labelled_df, stage(layouts_df.where(open_tiles > 0)), "group"
        ).withColumns(
            {
                "tile": tile_if_main.otherwise(_hash_to_tile(open_tiles)),
                "tiles": open_tiles + main_tiles,
            }
        )

    def links(self, assignments_df: DataFrame, spanning: bool) -> DataFrame:
        """Return left-to-right edges ``a, b`` per tile pair (``meeting``), or a spanning forest."""
        shingle_words = self.shingle_words
        threshold = self.threshold

        def find_edges(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            tokens, sizes = build_shingle_sets(batch["text"], shingle_words)
            offsets = lengths_to_offsets(sizes)
            doc_ids = batch["doc_id"].to_numpy()
            side_masks = [
                batch[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
            ]
            bounds = np.append(
                find_run_starts(batch["meeting"].to_numpy()), batch.num_rows
            )
            edges = []
            for start, stop in zip(bounds, bounds[1:]):
                slices = [column[start:stop] for column in (sizes, *side_masks)]
                pairs = find_similar_pairs(
                    tokens[offsets[start] : offsets[stop]], *slices, threshold
                )
                edges.append(
                    start
                    + (_build_star_edges(pairs, stop - start) if spanning else pairs)
                )
            yield dict(zip("ab", doc_ids[np.concatenate(edges, axis=1)]))

        assignment = F.struct("meeting", "left", "right")
        assignments_by_doc = stage(
            assignments_df.groupBy("doc_id").agg(
                F.collect_list(assignment).alias("seats")
            )
        )
        assigned_docs_df = bloom_join(self.texts, assignments_by_doc).select(
            "doc_id", "text", F.inline("seats")
        )
        return map_groups(assigned_docs_df, "meeting", find_edges, "a long, b long")

    def _tiles_for(self, weight: Column) -> Column:
        return F.ceil(weight / self.shingles_per_tile)


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return keys shared by multiple documents, with the minimum id ``least`` and count ``n``."""
    key_stats_df = df.groupBy(key).agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n")
    )
    return key_stats_df.where("n > 1")


def _hash_to_tile(tile_count: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("group", "doc_id", F.lit(seed)), tile_count)


def _assign_local_tiles(members_df: DataFrame) -> DataFrame:
    """Assign each set to up to two tiles of its group, so near-duplicates connect across tiles."""
    tiles = F.array_distinct(
        F.array(*(_hash_to_tile(F.col("tiles"), seed) for seed in (1, 2)))
    )
    assignments_df = members_df.withColumn("tile", F.explode(tiles))
    return assignments_df.selectExpr(
        "doc_id", "xxhash64(group, tile) AS meeting", "true AS left", "true AS right"
    )


def _assign_cross_tiles(members_df: DataFrame) -> DataFrame:
    """Assign sets to tile pairs, pairing each of the ``open_tiles`` with itself and all others."""
    partner_tiles = F.expr("sequence(0, if(tile < open_tiles, tiles, open_tiles) - 1)")
    return members_df.withColumn("partner", F.explode(partner_tiles)).selectExpr(
        "doc_id",
        "xxhash64(group, least(tile, partner), greatest(tile, partner)) AS meeting",
        "tile <= partner AS left",
        "tile >= partner AS right",
    )


def _build_star_edges(pairs: np.ndarray, node_count: int) -> np.ndarray:
    """Return an edge from each non-root node to the minimum node of its connected component."""
    roots = compute_component_roots(*pairs, node_count)
    non_roots = np.flatnonzero(roots != np.arange(node_count))
    return np.stack([non_roots, roots[non_roots]])
