"""Packing of tokenized documents into training sequences with little padding and few splits."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.arrow import expand_ranges
from tallywing.llm.corpus import (
    ColumnBatch,
    to_list_array,
    join_lookup,
    list_lengths,
    map_batches,
    deduplicate_by_id,
    working_steps,
)
from tallywing.llm.cutting_stock import Pattern, plan_patterns
from tallywing.llm.tokenizing import (
    ID_TYPE,
    unpack_token_ids,
    pack_token_ids,
    broadcast_encoder,
)
from tallywing.operators.ordering import with_row_number
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage
from tallywing.sources.tables import create_small_df

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOTS_SCHEMA = "length long, first_rank long, last_rank long, copies long, origin long, stride long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize documents, split them into pieces, and assign the pieces to training sequences.

    Returns one row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    Each document's token ids, followed by ``end_id``, are split into full sequences and a shorter
    remainder. The histogram of piece lengths (at most ``capacity`` rows) is solved as a
    cutting-stock problem. Pieces of each length are ranked by ``doc_id``, and the rank determines
    the position within a pattern. ``ids`` holds little-endian unsigned 32-bit integers, which
    Spark moves without decoding.

    Some histograms pack poorly, for example when most documents fill just over half a sequence.
    Patterns whose padding fraction would exceed ``max_padding`` are therefore concatenated and
    split at sequence boundaries. With ``max_padding=1``, a document that fits is never split.

    A null or empty text yields only the end id, and empty input yields no pieces. Rows with a null
    ``doc_id`` are dropped; for duplicate ids, the row with the greatest text is kept. Other columns
    are ignored. The result does not depend on input order or partitioning.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    spark = docs.sparkSession
    pieces = stage(_pieces(docs, tokenizer_path, end_id, capacity)).frame
    with working_steps(spark) as stage_result:
        histogram = dict(pieces.groupBy("length").count().collect())
        order_cols = ["doc_id", "start"]
        ranked = with_row_number(
            pieces.select("length", *order_cols), order_cols, "rank", within=["length"]
        )
        slots = _build_slots(plan_patterns(histogram, capacity), capacity, max_padding)
        positions = stage_result(
            _assign_positions(ranked, create_small_df(spark, slots, _SLOTS_SCHEMA))
        )
    positioned = join_lookup(pieces, positions).withColumn(
        "at", F.expr(f"positions[start DIV {capacity}]")
    )
    return _split_at_sequence_boundaries(positioned, capacity)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id, ids, doc_ids, lengths``.

    ``doc_ids`` and ``lengths`` describe the sequence's pieces. ``ids`` is an array, padded to
    ``capacity`` unless its length is a power of two.
    """
    piece = F.struct("offset", "doc_id", "length", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("length").alias("filled"),
    )
    padded_length = (
        F.when(F.bit_count("filled") == 1, F.col("filled"))
        .otherwise(capacity)
        .cast("int")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        padded_length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    unpacked = map_batches(
        sequences.select(
            "sequence_id", "pieces.doc_id", "pieces.length", padded.alias("ids")
        ),
        lambda batch: {"ids": unpack_token_ids(batch["ids"])},
        "ids array<int>",
        ["sequence_id", "doc_id", "length"],
    )
    return unpacked.selectExpr(
        "sequence_id", "ids", "doc_id AS doc_ids", "length AS lengths"
    )


def _pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    encode = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(batch: pa.RecordBatch) -> ColumnBatch:
        ids = encode(batch["text"])
        token_counts = list_lengths(ids)
        doc_index, piece_index = expand_ranges(
            np.zeros_like(token_counts), -(-token_counts // capacity)
        )
        lengths = np.minimum(token_counts[doc_index] - piece_index * capacity, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "start": piece_index * capacity,
            "length": lengths,
            "doc_tokens": token_counts[doc_index],
            "ids": pack_token_ids(to_list_array(ids.flatten(), lengths)),
        }

    return map_batches(
        deduplicate_by_id(docs.select("doc_id", "text")),
        tokenize_and_split,
        _PIECES_SCHEMA,
    )


def _build_slots(
    plan: dict[Pattern, int], capacity: int, max_padding: float
) -> list[dict[str, int]]:
    """Return one slot per piece length in each pattern, with its rank range and position.

    Positions are global token offsets across all sequences. Repetitions of a pattern are ``stride``
    apart: the capacity, or the pattern's own length if it is concatenated without padding.
    """

    def get_stride(pattern: Pattern) -> int:
        pattern_length = sum(length * copies for length, copies in pattern)
        return (
            capacity
            if capacity - pattern_length <= max_padding * capacity
            else pattern_length
        )

    slots, next_rank, pattern_origin = [], {}, 0
    for pattern in sorted(plan, key=get_stride, reverse=True):
        origin = pattern_origin
        stride = get_stride(pattern)
        for length, copies in pattern:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * plan[pattern]
            rank_range = {"first_rank": first_rank, "last_rank": next_rank[length] - 1}
            slots.append(
                rank_range
                | dict(length=length, copies=copies, origin=origin, stride=stride)
            )
            origin += length * copies
        pattern_origin += stride * plan[pattern]
    return slots


def _assign_positions(ranked: DataFrame, slots: DataFrame) -> DataFrame:
    """Return ``doc_id, positions`` rows with the global offset of each piece, in document order."""
    in_slot = F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    positioned = (
        lookup_join(ranked, stage(slots), ["length"], "inner", in_slot)
        .withColumn("turn", F.expr("rank - first_rank"))
        .withColumn(
            "at", F.expr("origin + turn DIV copies * stride + turn % copies * length")
        )
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("start", "at")))
    return positioned.groupBy("doc_id").agg(sorted_pieces["at"].alias("positions"))


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    sequence_ids = F.expr(
        f"sequence(at DIV {capacity}, (at + length - 1) DIV {capacity})"
    )
    piece_start = F.col("at")
    sequence_start = F.col("sequence_id") * capacity
    slice_start = F.greatest(piece_start, sequence_start)
    length = (
        F.least(piece_start + F.col("length"), sequence_start + capacity) - slice_start
    )
    byte_offset, byte_length = (
        (count * ID_TYPE.itemsize).cast("int")
        for count in (slice_start - piece_start, length)
    )
    return pieces.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        (F.col("start") + slice_start - piece_start).alias("start"),
        length.alias("length"),
        F.substring("ids", byte_offset + 1, byte_length).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (slice_start - sequence_start).alias("offset"),
    )
