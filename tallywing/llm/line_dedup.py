"""Deduplication of repeated runs of lines, removed at the exact boundaries of the repetition.

Implemented entirely with DataFrame expressions; no Python runs on the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.llm.corpus import (
    join_lookup,
    join_skewed,
    keeps_other_columns,
    deduplicate_by_id,
    working_steps,
)
from tallywing.llm.expressions import has_word, let, split_lines, index_range
from tallywing.plans.staging import StagedTable, stage


@keeps_other_columns
def remove_repeated_chunks(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Remove all lines of every window that is a byte-for-byte duplicate of an earlier window.

    A sliding window covers ``min_lines`` consecutive non-blank lines (lines containing a word).
    The first occurrence in the lowest ``doc_id`` is not a duplicate, nor is any occurrence that
    overlaps it, so a long run of identical lines shrinks to one window. Adjacent or overlapping
    duplicates form one chunk. Blank lines are kept or removed with the preceding line, or with
    the following line at the start of a text.

    Returns the documents with deduplicated ``text``, plus ``n_lines`` (before removal),
    ``n_removed_lines`` and ``n_removed_chunks``. A text with fewer than ``min_lines`` non-blank
    lines is unchanged, and a null text stays null and has zero lines. Rows with a null ``doc_id``
    are dropped; for duplicate ids, the row with the greatest text is kept. Other columns pass
    through unless their names collide with an output column.
    """
    if min_lines < 1:
        raise ValueError("a chunk has at least one line")
    docs = deduplicate_by_id(docs)
    with working_steps(docs.sparkSession) as stage_result:
        duplicates = stage_result(
            _find_duplicate_windows(docs.select("doc_id", "text"), min_lines)
        )

    text, removed = F.col("text"), F.col("removed")
    # Skip line filtering for documents that have no duplicates.
    kept_lines = F.when(removed.isNull(), F.array_compact(F.array(text))).otherwise(
        _filter_lines(text, removed, min_lines)
    )
    deduplicated = join_lookup(docs, duplicates, "left").select(
        "*", F.explode(F.array(kept_lines)).alias("kept")
    )
    kept_text = F.when(text.isNotNull(), F.array_join("kept", "\n"))
    line_count = F.when(text.isNotNull(), F.size(split_lines(text))).otherwise(0)
    kept_line_count = F.when(
        F.size("kept") > 0, F.size(split_lines(kept_text))
    ).otherwise(0)
    chunk_starts = F.filter(
        removed, lambda pos, i: (i == 0) | (pos > F.get(removed, i - 1) + min_lines)
    )
    return deduplicated.select(
        *(kept_text.alias(name) if name == "text" else name for name in docs.columns),
        line_count.cast("long").alias("n_lines"),
        (line_count - kept_line_count).cast("long").alias("n_removed_lines"),
        F.coalesce(F.array_size(chunk_starts), F.lit(0))
        .cast("long")
        .alias("n_removed_chunks"),
    )


def window_hash(window: Column) -> Column:
    """Hash a window to find duplicate candidates; the hash alone never determines equality."""
    return F.xxhash64(window)


def _find_duplicate_windows(texts: DataFrame, min_lines: int) -> DataFrame:
    """Return ``doc_id, removed`` rows with the sorted positions of the windows to remove.

    Candidates are compared byte for byte in an aggregation, so each task shuffles a frequent
    window only once.
    """

    def build_candidates(lines: Column, nonblank_indices: Column) -> Column:
        def build_candidate(pos: Column, window: Column) -> Column:
            overlapping = index_range(F.greatest(pos - min_lines + 1, F.lit(0)), pos)
            matches = F.filter(
                overlapping,
                lambda i: _window_text(lines, nonblank_indices, i, min_lines) == window,
            )
            # Keep a window if its origin (the earliest identical window it overlaps) is the first occurrence.
            origin = F.coalesce(F.array_min(matches), pos)
            return F.struct(
                pos.alias("place"), origin.alias("origin"), window.alias("window")
            )

        def candidate_at(pos: Column) -> Column:
            return let(
                _window_text(lines, nonblank_indices, pos, min_lines),
                lambda w: build_candidate(pos, w),
            )

        return F.transform("places", candidate_at)

    candidate_docs = join_lookup(texts, _find_candidate_positions(texts, min_lines))
    candidates = stage(
        candidate_docs.select(
            "doc_id", F.inline(_with_split_lines(F.col("text"), build_candidates))
        )
    ).frame
    first_occurrences = candidates.groupBy("window").agg(
        F.expr("min(struct(doc_id, origin)) AS first")
    )
    duplicates = candidates.join(
        first_occurrences.select("first.*"), ["doc_id", "origin"], "left_anti"
    )
    return duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("place")).alias("removed")
    )


def _find_candidate_positions(texts: DataFrame, min_lines: int) -> StagedTable:
    """Return ``doc_id, places`` rows for windows with a repeated hash, without shuffling text."""

    def hash_windows(lines: Column, nonblank_indices: Column) -> Column:
        positions = index_range(0, F.size(nonblank_indices) - min_lines + 1)
        return F.transform(
            positions,
            lambda pos: window_hash(
                _window_text(lines, nonblank_indices, pos, min_lines)
            ),
        )

    exploded_hashes = F.posexplode(
        _with_split_lines(F.col("text"), hash_windows)
    ).alias("place", "hash")
    with working_steps(texts.sparkSession) as stage_result:
        hashes = stage(texts.select("doc_id", exploded_hashes)).frame
        repeated_hashes = stage(
            hashes.groupBy("hash").count().where("count > 1").select("hash")
        )
        candidates = join_skewed(hashes, repeated_hashes, "hash", "left_semi")
        return stage_result(
            candidates.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
        )


def _filter_lines(text: Column, removed: Column, min_lines: int) -> Column:
    """Return the non-blank lines outside all removed windows, each with its attached blank lines."""

    def select_kept_lines(lines: Column, nonblank_indices: Column) -> Column:
        def with_blank_lines(pos: Column) -> Column:
            start = F.when(pos > 0, nonblank_indices[pos]).otherwise(0)
            return _join_lines(
                lines,
                start,
                F.coalesce(F.get(nonblank_indices, pos + 1), F.size(lines)),
            )

        covered = F.flatten(
            F.transform(removed, lambda pos: index_range(pos, pos + min_lines))
        )
        return F.transform(
            F.array_except(index_range(0, F.size(nonblank_indices)), covered),
            with_blank_lines,
        )

    return _with_split_lines(text, select_kept_lines)


def _with_split_lines(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Call ``func`` with the lines of a text and the indices of the lines that contain a word."""

    def apply_to_lines(lines: Column) -> Column:
        nonblank_indices = F.filter(
            index_range(0, F.size(lines)), lambda i: has_word(lines[i])
        )
        return let(nonblank_indices, lambda indices: func(lines, indices))

    return let(split_lines(text), apply_to_lines)


def _window_text(
    lines: Column, nonblank_indices: Column, pos: Column, min_lines: int
) -> Column:
    return _join_lines(
        lines, nonblank_indices[pos], nonblank_indices[pos + min_lines - 1] + 1
    )


def _join_lines(lines: Column, start: Column, stop: Column) -> Column:
    return F.array_join(F.transform(index_range(start, stop), lambda i: lines[i]), "\n")
