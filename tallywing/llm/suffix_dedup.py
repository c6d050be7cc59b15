"""Passage deduplication with sparse suffix arrays, keeping the first occurrence.

Each window of ``min_words`` words is *anchored* at its minimizer: the position of its smallest
*seed*, the hash of an n-gram a quarter of the window's length. The anchor depends only on the
window's content, so identical windows have it at the same offset. Adjacent windows usually share an
anchor, and only the suffixes that start at anchors, about one in twenty, need to be sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.arrow import find_run_starts
from tallywing.llm.corpus import (
    ColumnBatch,
    join_salted,
    keeps_other_columns,
    map_batches,
    map_groups,
    deduplicate_by_id,
    working_steps,
)
from tallywing.llm.spans import remove_windows, resolve_repeated_windows
from tallywing.llm.words import (
    WordBatch,
    find_consecutive_runs,
    rolling_reduce,
    window_hashes,
)
from tallywing.plans.staging import stage

_RUNS_SCHEMA = "doc_id long, start long, end long"
_SUFFIXES_SCHEMA = (
    f"{_RUNS_SCHEMA}, seed long, crowded boolean, lead long, context binary"
)
_POSITION_BITS = np.uint64(32)


@keeps_other_columns
def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, suffixes_per_seed: int = 1024
) -> DataFrame:
    """Remove repeated passages of at least ``min_words`` words, keeping the first occurrence.

    A word is removed if and only if it is in a window of ``min_words`` words that also occurs in a
    document with a smaller ``doc_id``, or earlier in the same document.

    1. Anchors are counted by seed, and those with a unique seed are dropped.
    2. The remaining suffixes are partitioned by seed, with their surrounding words, and sorted.
       Comparing adjacent suffixes extends each match to the right, and doing the same on the
       reversed words extends it to the left.
    3. A seed with more than ``suffixes_per_seed`` suffixes is a hot key and is not sent to a single
       task. Its suffixes are split into full windows instead, which each task pre-aggregates to
       their first occurrence before the shuffle.

    Returns the documents with deduplicated ``text``, plus ``n_words``, ``n_removed`` and
    ``removed_spans``. Null text stays null, and text shorter than ``min_words`` is unchanged. Rows
    with a null ``doc_id`` are dropped, and duplicate ids keep the row with the greatest text.
    Other columns pass through unless their names collide with an output column.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    docs = deduplicate_by_id(docs)
    with working_steps(docs.sparkSession) as stage_result:
        texts = docs.select("doc_id", "text")
        suffixes = stage(
            _find_shared_suffixes(texts, min_words, suffixes_per_seed)
        ).frame
        to_compare = suffixes.where(F.col("context").isNotNull())
        regular_firsts = map_groups(
            to_compare.where("NOT crowded"),
            "seed",
            partial(_find_first_occurrences, min_words),
            _RUNS_SCHEMA,
        )
        skewed_firsts = _find_first_occurrences_skewed(
            to_compare.where("crowded"), min_words
        )
        repeated = stage_result(
            resolve_repeated_windows(
                suffixes, regular_firsts.unionByName(skewed_firsts)
            )
        )
    return remove_windows(docs, repeated.frame, min_words)


class _Anchors(NamedTuple):
    """A batch's anchors, each with the start positions of the first and last window sharing it."""

    text: np.ndarray
    place: np.ndarray
    seed: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray

    @classmethod
    def of(cls, words: WordBatch, hashes: np.ndarray, length: int) -> _Anchors:
        seed_length = max(1, length // 4)
        seeds = window_hashes(hashes, seed_length)
        # Pack the position into the low bits so that ties resolve to the leftmost seed.
        packed = seeds << _POSITION_BITS | np.arange(len(seeds), dtype=np.uint64)
        text_idx, window_starts = words.windows(length)
        minimizers = rolling_reduce(packed, length - seed_length + 1, np.minimum)[
            window_starts
        ].astype(np.uint32)
        first_idx = find_run_starts(minimizers)
        last_idx = first_idx + np.diff(first_idx, append=len(minimizers)) - 1
        pos = minimizers[first_idx].astype(np.int64)
        return cls(
            text_idx[first_idx],
            pos,
            seeds[pos].view(np.int64),
            window_starts[first_idx],
            window_starts[last_idx],
        )


def _find_shared_suffixes(
    texts: DataFrame, length: int, suffixes_per_seed: int
) -> DataFrame:
    """Return the suffixes at anchors that share their seed with at least one other anchor."""
    seeds = stage(
        map_batches(
            texts, partial(_extract_seeds, length), "doc_id long, seed long, uses long"
        )
    )
    seed_counts = seeds.frame.groupBy("seed").agg(F.sum("uses").alias("all_uses"))
    shared_seeds = stage(seed_counts.where("all_uses > 1"))
    hot_seed = F.when(F.col("all_uses") > suffixes_per_seed, F.col("seed"))
    seeds_by_doc = (
        join_salted(seeds.frame, shared_seeds, "seed")
        .groupBy("doc_id")
        .agg(
            F.collect_list("seed").alias("shared"),
            F.collect_list(hot_seed).alias("crowded"),
        )
    )
    candidate_docs = texts.join(stage(seeds_by_doc).frame.hint("merge"), "doc_id")
    return map_batches(
        candidate_docs, partial(_extract_suffixes, length), _SUFFIXES_SCHEMA
    )


def _extract_seeds(length: int, batch: pa.RecordBatch) -> ColumnBatch:
    words = WordBatch.of(batch["text"])
    anchors = _Anchors.of(words, *words.hashes(), length)
    first_idx, counts = _unique_with_counts(anchors.text, anchors.seed)
    doc_ids = batch["doc_id"].take(anchors.text[first_idx])
    return {"doc_id": doc_ids, "seed": anchors.seed[first_idx], "uses": counts}


def _extract_suffixes(length: int, batch: pa.RecordBatch) -> ColumnBatch:
    """Emit one suffix row per anchor with a shared seed.

    ``context`` is the text covered by the anchor's windows, and ``lead`` is the number of context
    words before the anchor. A context that repeats an earlier one in the same document cannot be a
    first occurrence, so it is left null.
    """
    words = WordBatch.of(batch["text"])
    (hashes,) = words.hashes()
    anchors = _Anchors.of(words, hashes, length)
    is_shared = np.isin(anchors.seed, batch["shared"].flatten().to_numpy())
    text_idx, anchor_pos, seed, first, last = (column[is_shared] for column in anchors)

    fingerprints = window_hashes(hashes, length)
    contexts: list[bytes | None] = [None] * len(text_idx)
    byte_start = words.starts[first]
    byte_end = words.ends[last + length - 1]
    for row in _unique_with_counts(
        text_idx, last - first, fingerprints[first], fingerprints[last]
    )[0]:
        contexts[row] = words.data[byte_start[row] : byte_end[row]].tobytes()
    return {
        "doc_id": batch["doc_id"].take(text_idx),
        "start": first - words.first_of_text[text_idx],
        "end": last + 1 - words.first_of_text[text_idx],
        "seed": seed,
        "crowded": np.isin(seed, batch["crowded"].flatten().to_numpy()),
        "lead": anchor_pos - first,
        "context": contexts,
    }


def _find_first_occurrences(
    length: int, suffixes: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Yield the first occurrence of each distinct window, given all suffixes of a set of seeds."""
    suffixes = suffixes.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    start, end, lead = (suffixes[name].to_numpy() for name in ("start", "end", "lead"))
    words = WordBatch.of(suffixes["context"])
    codes = words.encoded()[1]
    anchor = (words.first_of_text[:-1] + lead)[:, None]
    # Reads outside a context return arbitrary words, but none of its windows include them.
    forward = _SuffixArray(codes.take(anchor + np.arange(length), mode="clip"))
    backward = _SuffixArray(codes.take(anchor - 1 - np.arange(length), mode="clip"))

    is_first = np.zeros((len(lead), length), bool)
    for offset in range(lead.max() + 1):
        # Select the windows that start `offset` words before their anchor.
        rows = np.flatnonzero((offset <= lead) & (lead - offset < end - start))
        content_key = backward.classes(offset) * len(lead) + forward.classes(
            length - offset
        )
        first_rows = rows[np.unique(content_key[rows], return_index=True)[1]]
        is_first[first_rows, lead[first_rows] - offset] = True

    row_idx, window_idx = np.nonzero(is_first)
    run_starts, run_lengths = find_consecutive_runs(row_idx, window_idx)
    first = start[row_idx[run_starts]] + window_idx[run_starts]
    yield {
        "doc_id": suffixes["doc_id"].take(row_idx[run_starts]),
        "start": first,
        "end": first + run_lengths,
    }


class _SuffixArray:
    """A suffix array over rows of word codes, with its longest common prefix (LCP) array."""

    def __init__(self, rows: np.ndarray):
        order = np.argsort(rows.view(f"V{rows.shape[1] * rows.itemsize}").ravel())
        self._rank = np.argsort(order)
        self._common = np.logical_and.accumulate(
            rows[order[1:]] == rows[order[:-1]], 1
        ).sum(1)

    def classes(self, depth: int) -> np.ndarray:
        """Return each row's equivalence class id, grouping rows by their first ``depth`` words."""
        return np.concatenate([[0], np.cumsum(self._common < depth)])[self._rank]


def _find_first_occurrences_skewed(suffixes: DataFrame, length: int) -> DataFrame:
    def explode_windows(batch: pa.RecordBatch) -> ColumnBatch:
        words = WordBatch.of(batch["context"])
        row_idx, window_starts = words.windows(length)
        high, low = (
            window_hashes(half, length)[window_starts].view(np.int64)
            for half in words.hashes(2)
        )
        start = (
            batch["start"].to_numpy()[row_idx]
            + window_starts
            - words.first_of_text[row_idx]
        )
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "start": start,
            "high": high,
            "low": low,
        }

    earliest = F.min(F.struct("doc_id", "start")).alias("earliest")
    contexts = suffixes.groupBy("context").agg(earliest).select("context", "earliest.*")
    windows = map_batches(
        contexts, explode_windows, "doc_id long, start long, high long, low long"
    )
    first_occurrences = (
        windows.groupBy("high", "low").agg(earliest).select("earliest.*")
    )
    return first_occurrences.withColumn("end", F.col("start") + 1)


def _unique_with_counts(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index and the row count of each distinct combination of values."""
    order = np.lexsort(columns[::-1])
    run_starts = find_run_starts(*(column[order] for column in columns))
    return order[run_starts], np.diff(run_starts, append=len(order))
