"""Test deduplication of repeated multi-line chunks. All texts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tallywing.llm import line_dedup, queries
from tallywing.llm.line_dedup import remove_repeated_chunks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    assign_doc_ids,
    generate_text,
    read_texts,
    words,
)
from tests.support import get_physical_plan


def lines(rng, count):
    return [generate_text(rng, 6) for _ in range(count)]


def corpus():
    rng = random.Random(5)
    block, footer = lines(rng, 30), lines(rng, 1)
    texts = [
        [*lines(rng, prefix_length), *block, *lines(rng, 3), *footer]
        for prefix_length in range(12)
    ]
    texts += [
        block,
        block,
        [*block, *block],
        ["again"] * 50,
        footer,
        footer,
        lines(rng, 20_000),
    ]
    double_spaced = "\n\n".join(lines(rng, 9)) + "\n"
    texts += [
        rng.choices(["a", "b", "c", "c ", "", " "], k=rng.randrange(14))
        for _ in range(80)
    ]
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            double_spaced,
            double_spaced,
            *map("\n".join, texts),
        ]
    )


def get_remaining_lines(spark, texts, min_lines=2):
    docs = documents(spark, list(enumerate(map("\n".join, texts))))
    rows = index_by_doc_id(remove_repeated_chunks(docs, min_lines))
    return [rows[doc_id]["text"].splitlines() for doc_id in range(len(texts))]


def assert_later_copies_removed(result, texts, min_lines=2):
    first_occurrence_ends, expected = {}, {}
    for doc_id, text in sorted(texts.items()):
        doc_lines = [] if text is None else text.split("\n")
        non_blank_indices, removed_positions = [
            n for n, line in enumerate(doc_lines) if words(line)
        ], set()
        for pos, (start, last) in enumerate(
            zip(non_blank_indices, non_blank_indices[min_lines - 1 :])
        ):
            window = tuple(doc_lines[start : last + 1])
            if first_occurrence_ends.setdefault(window, (doc_id, last)) < (
                doc_id,
                start,
            ):
                removed_positions.update(range(pos, pos + min_lines))
        boundaries = [0, *non_blank_indices[1:], len(doc_lines)]
        removed_lines = {
            n
            for pos in removed_positions
            for n in range(boundaries[pos], boundaries[pos + 1])
        }
        expected[doc_id] = {
            "text": text
            and "\n".join(
                line for n, line in enumerate(doc_lines) if n not in removed_lines
            ),
            "n_lines": len(doc_lines),
            "n_removed_lines": len(removed_lines),
            "n_removed_chunks": sum(
                pos - 1 not in removed_positions for pos in removed_positions
            ),
        }
    assert any(row["n_removed_chunks"] for row in expected.values())
    assert index_by_doc_id(result) == expected
    assert distinct_lines(r["text"] for r in expected.values()) == distinct_lines(
        texts.values()
    )


def distinct_lines(texts):
    return {line for text in texts for line in (text or "").split("\n") if words(line)}


@pytest.mark.parametrize("size, min_lines", [("small", 1), ("large", 2), ("small", 3)])
def test_removes_later_occurrences_of_chunks(spark, at_size, min_lines):
    texts = corpus()
    result = remove_repeated_chunks(documents(spark, texts), min_lines)
    assert_later_copies_removed(result, texts, min_lines)


def test_chunk_boundaries_are_independent_of_preceding_lines(spark):
    rng = random.Random(0)
    block = lines(rng, 200)
    prefixes = [lines(rng, count) for count in range(8)]
    assert get_remaining_lines(spark, [prefix + block for prefix in prefixes]) == [
        block,
        *prefixes[1:],
    ]


@pytest.mark.parametrize("min_lines", [2, 3])
def test_consecutive_identical_lines_collapse_to_one_window(spark, min_lines):
    texts = [
        ["again"] * 50,
        ["before", *["again"] * 181, "after"],
        ["x", *["more"] * 7, "y"],
    ]
    expected = [
        ["again"] * min_lines,
        ["before", "after"],
        ["x", *["more"] * min_lines, "y"],
    ]
    assert get_remaining_lines(spark, texts, min_lines) == expected


def test_removes_duplicate_chunks_but_keeps_single_repeated_lines(spark):
    texts = {1: "a\nb\nc", 2: "a\nb\nc", 3: "a\nb\nc ", 4: "a", 5: "a", 6: "a\nb \nc"}
    rows = index_by_doc_id(remove_repeated_chunks(documents(spark, texts)))
    assert {doc_id: row["text"] for doc_id, row in rows.items()} == texts | {
        2: "",
        3: "c ",
    }


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "window_hash", lambda window: F.length(window) % 2)
    texts = corpus()
    assert_later_copies_removed(remove_repeated_chunks(documents(spark, texts)), texts)


def test_query_uses_no_python_udfs_and_matches_brute_force(spark, sample_dir):
    result = queries.documents_without_repeated_lines(spark, sample_dir)
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Pandas")
    )
    assert_later_copies_removed(result, read_texts(sample_dir))


def test_removes_short_duplicate_block_at_any_position(spark):
    rng = random.Random(1)
    texts, expected = [], []
    for block in [lines(rng, length) for length in range(2, 6)]:
        for occurrence, counts in enumerate(
            [(3, 3), (0, 1), (1, 0), (0, 6), (6, 0), (1, 1), (4, 5)]
        ):
            prefix, suffix = (lines(rng, count) for count in counts)
            texts.append(prefix + block + suffix)
            expected.append(prefix + suffix if occurrence else texts[-1])
    assert get_remaining_lines(spark, texts) == expected
