"""Removal of the words covered by repeated windows from documents."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.llm.corpus import (
    ColumnBatch,
    to_list_array,
    list_lengths,
    map_batches,
    lengths_to_offsets,
)
from tallywing.llm.words import WordBatch, from_byte_buffer, find_consecutive_runs

_RESULT_SCHEMA = "kept binary, n_words long, n_removed long, removed_spans array<struct<start:long,end:long>>"


def resolve_repeated_windows(candidates: DataFrame, retained: DataFrame) -> DataFrame:
    """Return one row per document with windows to remove: ``candidates`` minus ``retained``.

    Both inputs have columns ``doc_id, start, end``, covering the windows that start at word
    positions in ``[start, end)``. Subtracting the few retained windows needs only an aggregation,
    whereas flagging every copy of a frequent window for removal would need a join on a hot key.
    """
    signed_inputs = ((candidates, 1), (retained, -1))
    marks = (
        df.select("doc_id", "start", "end", F.lit(sign).alias("mark"))
        for df, sign in signed_inputs
    )
    net_marks = (
        DataFrame.union(*marks)
        .repartition("doc_id")
        .groupBy("doc_id", "start", "end")
        .agg(F.sum("mark").alias("mark"))
        .where("mark != 0")
    )
    return net_marks.groupBy("doc_id").agg(
        F.expr("collect_list(struct(start, end, mark)) AS marks")
    )


def remove_windows(docs: DataFrame, repeated: DataFrame, length: int) -> DataFrame:
    """Remove every word in the ``repeated`` windows from ``text``, with its trailing whitespace.

    ``repeated`` is the output of ``resolve_repeated_windows``. Adds ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans``, which are half-open ranges of word positions. All other
    bytes of the text are preserved.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    # Force a sort-merge join: Spark would size the marks on disk, a fraction of their memory use.
    marked = docs.join(repeated.hint("merge"), "doc_id", "left")
    cleaned = map_batches(
        marked, partial(_cut, length), _RESULT_SCHEMA, passthrough_cols
    )
    with_text = cleaned.withColumn("text", F.col("kept").cast("string"))
    return with_text.select(*docs.columns, "n_words", "n_removed", "removed_spans")


def _cut(length: int, batch: pa.RecordBatch) -> ColumnBatch:
    words = WordBatch.of(batch["text"])
    word_counts = words.counts()
    word_offsets = words.first_of_text
    base = np.repeat(word_offsets[:-1], list_lengths(batch["marks"]))
    start, end, mark = (
        field.to_numpy() for field in batch["marks"].flatten().flatten()
    )
    windows = np.flatnonzero(
        _compute_range_coverage(base + start, base + end, word_offsets[-1], mark) > 0
    )
    removed = np.flatnonzero(
        _compute_range_coverage(windows, windows + length, word_offsets[-1]) > 0
    )

    removed_text_idx = np.searchsorted(word_offsets, removed, "right") - 1
    run_starts, run_lengths = find_consecutive_runs(removed_text_idx, removed)
    text_idx = removed_text_idx[run_starts]
    start = removed[run_starts]
    next_word_start = np.append(words.starts, len(words.data))[start + run_lengths]
    cleaned_texts = _remove_byte_ranges(
        words,
        text_idx,
        words.starts[start],
        np.minimum(next_word_start, words.text_offsets[text_idx + 1]),
    )
    start = start - word_offsets[text_idx]
    spans = pa.StructArray.from_arrays([start, start + run_lengths], ["start", "end"])
    return {
        "kept": pc.if_else(batch["text"].is_valid(), cleaned_texts, None),
        "n_words": word_counts,
        "n_removed": np.bincount(removed_text_idx, minlength=len(word_counts)),
        "removed_spans": to_list_array(
            spans, np.bincount(text_idx, minlength=len(word_counts))
        ),
    }


def _compute_range_coverage(
    start: np.ndarray, end: np.ndarray, size: int, weight: np.ndarray | None = None
):
    """Return the total weight of the ranges covering each of ``size`` positions."""
    deltas = np.bincount(start, weight, size + 1) - np.bincount(end, weight, size + 1)
    return np.cumsum(deltas[:size])


def _remove_byte_ranges(
    words: WordBatch, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Return the texts with the given sorted, disjoint byte ranges of the batch removed."""
    boundaries = np.concatenate(
        [[0], np.column_stack([start, end]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_bytes = np.bincount(
        text_idx, end - start, len(words.text_offsets) - 1
    ).astype(np.int64)
    return from_byte_buffer(
        words.data[keep_mask], words.text_offsets - lengths_to_offsets(removed_bytes)
    )
