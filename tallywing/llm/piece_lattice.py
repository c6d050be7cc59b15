"""Segmentation of words into SentencePiece ids using a join and a Viterbi fold in Spark SQL.

A word's *lattice* has one edge for each substring that is a vocabulary piece. The fold visits edges
in order of end position and stores a backpointer for each prefix: the last edge of its best path.

For a unigram model, the best path maximizes the sum of scores. A BPE model's scores only rank its
merges, so summing them would select different pieces than BPE does. The BPE segmentation is the
unique path on which no two adjacent pieces would have been merged across their boundary, so for BPE
the fold accepts or rejects transitions instead of adding scores.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.llm.expressions import let
from tallywing.llm.piece_model import SINGLE_CHAR_LIFETIME, RANK_BITS, PieceModel

_UNKNOWN_PENALTY = 10.0
_POSITION_BITS = 15


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column to rows that are unique by ``word``; the caller must limit word length.

    Input that is already partitioned by ``word`` is not shuffled again.
    """
    piece_table = model.piece_table()
    max_piece_length = pc.max(pc.utf8_length(piece_table["piece"])).as_py()
    # Edges are generated in fold order, so they rarely need sorting.
    substrings = (
        words.withColumn("end", F.explode(F.expr("sequence(1, length(word))")))
        .withColumn(
            "start",
            F.explode(
                F.expr(f"sequence(greatest(end - {max_piece_length}, 0), end - 1)")
            ),
        )
        .withColumn("piece", F.expr("substring(word, start + 1, end - start)"))
    )
    # Safe to broadcast: the table's size depends on the vocabulary, not the corpus.
    pieces = F.broadcast(words.sparkSession.createDataFrame(piece_table))
    # An out-of-vocabulary character keeps its edge, with a null id. BPE falls back to a single
    # character wherever no longer edge is accepted, so it only needs such an edge to end the word.
    is_single_char = F.col("end") - F.col("start") == 1
    if model.is_bpe:
        substrings = substrings.where(
            ~is_single_char | (F.col("end") == F.length("word"))
        )
        forward_pass = _bpe_backpointers
    else:
        forward_pass = partial(
            _unigram_backpointers,
            pc.min(piece_table["score"]).as_py() - _UNKNOWN_PENALTY,
        )
    edges = substrings.join(pieces, "piece", "left").where(
        F.col("id").isNotNull() | is_single_char
    )
    span = _encode_span(F.col("start"), F.col("end").cast("long")).alias("span")
    edge = F.struct(span, "end", "start", *pieces.drop("piece").columns)
    lattices = edges.groupBy(*words.columns).agg(F.collect_list(edge).alias("edges"))

    is_sorted = let(F.col("edges.span"), lambda spans: spans == F.sort_array(spans))
    sorted_edges = F.when(is_sorted, F.col("edges")).otherwise(F.sort_array("edges"))
    path = let(let(sorted_edges, forward_pass), _backtrack)
    encode_edge = _make_edge_encoder(F.col("word"), model)
    return lattices.select(
        *words.columns, F.flatten(F.transform(path, encode_edge)).alias("ids")
    )


def _encode_span(start: Column, end: Column) -> Column:
    return F.shiftleft(end, _POSITION_BITS).bitwiseOR(start)


def _unigram_backpointers(unknown_score: float, edges: Column) -> Column:
    """Run the unigram Viterbi forward pass.

    Each backpointer carries the cumulative score of its path. Ties go to the longer piece.
    """

    def step(best: Column, edge: Column) -> Column:
        prefix_score = F.coalesce(F.get(best, edge["start"] - 1)["score"], F.lit(0.0))
        path_score = prefix_score + F.coalesce(edge["score"], F.lit(unknown_score))
        updated = F.array_append(
            F.slice(best, 1, edge["end"] - 1), edge.withField("score", path_score)
        )
        return F.when(
            F.get(best, edge["end"] - 1)["score"] >= path_score, best
        ).otherwise(updated)

    return F.aggregate(edges, _empty_array_like(edges), step)


def _bpe_backpointers(edges: Column) -> Column:
    """Run the BPE Viterbi forward pass.

    Exactly one edge into each position is accepted, so the last candidate needs no check.
    """

    def step(rank_by_span: Column, backpointers: Column, edge: Column) -> Column:
        boundary = edge["start"]

        def would_merge(left: _Life, right: _Life) -> Column:
            rank = rank_by_span[
                _encode_span(boundary - left.length, boundary + right.length)
            ]
            # Among merges of equal rank, the leftmost is applied first.
            has_priority = rank < F.least(left.worst_rank, right.worst_rank + 1)
            lifetimes_overlap = (left.born <= right.dies) & (right.born < left.dies)
            return F.when(has_priority, lifetimes_overlap).otherwise(False)

        def merges_across_boundary(left: Column) -> Column:
            return F.exists(
                edge["left"], lambda right: would_merge(_Life.of(left), _Life.of(right))
            )

        prev_lifetimes = F.coalesce(
            F.get(backpointers, boundary - 1)["right"], F.lit([SINGLE_CHAR_LIFETIME])
        )
        needs_check = (boundary > 0) & (edge["end"] - boundary > 1)
        is_rejected = (F.size(backpointers) == edge["end"]) | (
            needs_check & F.exists(prev_lifetimes, merges_across_boundary)
        )
        return F.when(is_rejected, backpointers).otherwise(
            F.array_insert(backpointers, edge["end"], edge)
        )

    def fold_edges(ranks: Column) -> Column:
        return F.aggregate(
            edges, _empty_array_like(edges), lambda acc, edge: step(ranks, acc, edge)
        )

    def default_to_single_char(edge: Column, pos: Column) -> Column:
        start = F.coalesce(edge["start"], pos)
        return F.struct(
            (pos + 1).alias("end"), start.alias("start"), edge["id"].alias("id")
        )

    return F.transform(
        let(F.map_from_arrays(edges["span"], edges["rank"]), fold_edges),
        default_to_single_char,
    )


class _Life(NamedTuple):
    """The lifetime of a symbol at a piece's boundary while BPE builds that piece."""

    worst_rank: Column
    dies: Column
    born: Column
    length: Column

    @classmethod
    def of(cls, packed: Column) -> "_Life":
        fields = [packed, *(F.shiftright(packed, RANK_BITS * n) for n in (1, 2, 3))]
        return cls(
            *(field.bitwiseAND(2**RANK_BITS - 1) for field in fields[:3]), fields[3]
        )


def _backtrack(last_edges: Column) -> Column:
    """Reconstruct the path to the end of the word from the last edge of each prefix."""

    def step(path: Column, edge: Column) -> Column:
        is_skipped = F.try_element_at(path, F.lit(-1))["start"] != edge["end"]
        return F.when(is_skipped, path).otherwise(F.concat(path, F.array(edge)))

    return F.reverse(
        F.aggregate(F.reverse(last_edges), _empty_array_like(last_edges), step)
    )


def _make_edge_encoder(word: Column, model: PieceModel) -> Callable[[Column], Column]:
    """Return a function that maps an edge to token ids.

    It tries the edge's own id, its character's id, the byte fallback ids, then the unknown id.
    """
    char_ids = {
        piece: piece_id
        for piece, (piece_id, _) in model.pieces().items()
        if len(piece) == 1
    }
    byte_ids = model.byte_ids()

    def encode_unknown(character: Column) -> Column:
        if byte_ids is None:
            return F.array(F.lit(model.processor().unk_id()))
        hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
        return F.transform(
            hex_bytes,
            lambda hex_byte: _array_literal(byte_ids)[
                F.conv(hex_byte, 16, 10).cast("int")
            ],
        )

    def encode_edge(edge: Column) -> Column:
        character = F.substring(word, edge["end"], 1)
        char_index = F.position(character, F.lit("".join(char_ids)))
        resolved_id = F.coalesce(
            edge["id"], _array_literal([-1, *char_ids.values()])[char_index]
        )
        return let(
            resolved_id,
            lambda piece_id: F.when(piece_id < 0, encode_unknown(character)).otherwise(
                F.array(piece_id)
            ),
        )

    return encode_edge


def _array_literal(ids: list[int]) -> Column:
    """Build a large array from a single literal, which the optimizer constant-folds once."""
    return F.split(F.lit(" ".join(map(str, ids))), " ").cast("array<int>")


def _empty_array_like(items: Column) -> Column:
    """Return an empty array of the same type as ``items``."""
    return F.array_repeat(F.get(items, 0), 0)
