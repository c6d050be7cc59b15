"""Substring deduplication: remove all copies of repeated windows, using a count-min prefilter."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.llm.corpus import (
    to_list_array,
    keeps_other_columns,
    deduplicate_by_id,
    working_steps,
)
from tallywing.llm.count_min import ITEMS_PER_SHARD, BlockSketch, merge_and_query
from tallywing.llm.spans import remove_windows, resolve_repeated_windows
from tallywing.llm.words import WordBatch, find_consecutive_runs, window_hashes
from tallywing.plans.staging import stage

_BLOCK_BYTES = 4 * 2**20
_AVG_BYTES_PER_WORD = 6


@keeps_other_columns
def remove_repeated_substrings(
    docs: DataFrame, window: int = 35, windows_per_shard: int = ITEMS_PER_SHARD
) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that occurs more than once.

    All copies are removed, including repeats within a document. Repeats are detected on the input
    text, before any removal.

    1. Each block of documents builds a count-min sketch of its windows. The sketches are merged per
       shard, and each block gets back which of its cells have a count of two or more. Nothing is
       broadcast.
    2. The sketch never underestimates, so there are no false negatives. Only the candidate windows
       are grouped, by a 128-bit fingerprint, to eliminate false positives.

    Returns the documents with deduplicated ``text``, plus ``n_words``, ``n_removed`` and
    ``removed_spans``. Null text stays null, and text shorter than the window is unchanged. Rows
    with a null ``doc_id`` are dropped, and duplicate ids keep the row with the greatest text.
    Other columns pass through unless their names collide with an output column.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    docs = deduplicate_by_id(docs)
    with working_steps(docs.sparkSession) as stage_result:
        candidates = stage(
            find_candidate_repeats(docs, window, windows_per_shard)
        ).frame
        repeated = stage_result(
            resolve_repeated_windows(candidates, _find_false_positives(candidates))
        )
    return remove_windows(docs, repeated.frame, window)


def find_candidate_repeats(
    docs: DataFrame, window: int, windows_per_shard: int
) -> DataFrame:
    """Return runs of windows the sketch estimates as repeated, with both fingerprint halves."""
    total_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(total_bytes / _BLOCK_BYTES))
    num_shards = 1 + total_bytes // (_AVG_BYTES_PER_WORD * windows_per_shard)
    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks))
    blocks = docs.select(block_id.alias("block"), "doc_id", "text")

    def build_sketch(texts: pa.Table) -> pa.Table:
        words = WordBatch.of(texts["text"])
        hashes = window_hashes(*words.hashes(), window)[words.windows(window)[1]]
        shards, parts = BlockSketch(hashes, num_shards).parts()
        block_ids = np.full(len(shards), texts["block"][0].as_py())
        return pa.table(
            {"block": block_ids, "shard": shards, "cells": parts.cast(pa.binary())}
        )

    def merge_sketches(parts: pa.Table) -> pa.Table:
        query_results = merge_and_query(parts["cells"]).cast(pa.binary())
        return parts.drop_columns("cells").append_column("cells", query_results)

    def select_candidates(texts: pa.Table, query_results: pa.Table) -> pa.Table:
        words = WordBatch.of(texts["text"])
        text_idx, window_starts = words.windows(window)
        high, low = (
            window_hashes(half, window)[window_starts] for half in words.hashes(2)
        )
        shard_results = query_results.sort_by("shard")["cells"]
        candidates = BlockSketch(high, num_shards).estimated_repeated(shard_results)
        text_idx, window_starts = text_idx[candidates], window_starts[candidates]
        run_starts, run_lengths = find_consecutive_runs(text_idx, window_starts)
        start = window_starts[run_starts] - words.first_of_text[text_idx[run_starts]]
        return pa.table(
            {
                "doc_id": texts["doc_id"].take(text_idx[run_starts]),
                "start": start,
                "end": start + run_lengths,
                "high": to_list_array(high[candidates].view(np.int64), run_lengths),
                "low": to_list_array(low[candidates].view(np.int64), run_lengths),
            }
        )

    part_schema = "block long, shard long, cells binary"
    sketches = (
        blocks.drop("doc_id").groupBy("block").applyInArrow(build_sketch, part_schema)
    )
    merged = stage(
        sketches.groupBy("shard").applyInArrow(merge_sketches, part_schema)
    ).frame
    cogrouped = blocks.groupBy("block").cogroup(merged.groupBy("block"))
    return cogrouped.applyInArrow(
        select_candidates,
        "doc_id long, start long, end long, high array<long>, low array<long>",
    )


def _find_false_positives(candidates: DataFrame) -> DataFrame:
    """Return the candidate windows that occur only once.

    With partial aggregation, each task shuffles a frequent window only once.
    """
    windows = candidates.select(
        "doc_id", "start", F.posexplode(F.arrays_zip("high", "low"))
    )
    grouped = windows.groupBy("col.high", "col.low").agg(
        F.count("*").alias("copies"),
        F.min("doc_id").alias("doc_id"),
        F.min(F.col("start") + F.col("pos")).alias("start"),
    )
    return grouped.where("copies = 1").selectExpr("doc_id", "start", "start + 1 AS end")
