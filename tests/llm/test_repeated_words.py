"""Test substring and suffix-array deduplication against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallywing.llm import queries, sql
from tallywing.llm.count_min import BlockSketch, merge_and_query
from tallywing.llm.substring_dedup import (
    find_candidate_repeats,
    remove_repeated_substrings,
)
from tallywing.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    index_by_doc_id,
    documents,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
    read_texts,
    words,
)


def corpus(length):
    rng = random.Random(length)
    passage, too_short, min_length_text = (
        generate_text(rng, size) for size in (3 * length, length - 1, length)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"{min_length_text}\n{generate_text(rng, 9)}\t{min_length_text}",
        too_short,
        too_short,
    ]
    for shared_text in (passage, too_short, min_length_text):
        texts += [
            f"{generate_text(rng, rng.randrange(70))} {shared_text} {generate_text(rng, n)}"
            for n in range(25)
        ]
    texts += [
        apply_random_edits(rng, passage, num_edits) for num_edits in (1, 1, 2, 2, 3, 5)
    ]
    texts += [generate_text(rng, 300, vocabulary=2) for _ in range(4)]
    texts += [
        passage.replace(" ", " \n"),
        f"{generate_text(rng, 60_000)} {passage} {generate_text(rng, 100)}",
    ]
    return assign_doc_ids(texts)


def get_word_windows(texts, length):
    """Return the text of each sliding window, keyed and ordered by ``(doc_id, word offset)``."""
    tokenized_docs = ((doc_id, words(texts[doc_id])) for doc_id in sorted(texts))
    return {
        (doc_id, start): " ".join(tokens[start : start + length])
        for doc_id, tokens in tokenized_docs
        for start in range(len(tokens) - length + 1)
    }


def every_copy(windows):
    counts = Counter(windows.values())
    return [pos for pos, window in windows.items() if counts[window] > 1]


def later_copies(windows):
    first_positions = {}
    return [
        pos
        for pos, window in windows.items()
        if first_positions.setdefault(window, pos) != pos
    ]


def assert_repeated_words_removed(result, texts, find_duplicates, length):
    removed_by_doc = {doc_id: set() for doc_id in texts}
    for doc_id, start in find_duplicates(get_word_windows(texts, length)):
        removed_by_doc[doc_id].update(range(start, start + length))
    rows = index_by_doc_id(result)
    assert rows.keys() == texts.keys() and any(removed_by_doc.values())
    for doc_id, row in rows.items():
        tokens, removed_positions = words(texts[doc_id]), removed_by_doc[doc_id]
        assert (row["n_words"], row["n_removed"]) == (
            len(tokens),
            len(removed_positions),
        )
        assert words(row["text"]) == [
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        ]
        assert removed_positions or row["text"] == texts[doc_id]
        if "removed_spans" in row:
            spans = (range(span["start"], span["end"]) for span in row["removed_spans"])
            assert [pos for span in spans for pos in span] == sorted(removed_positions)


@pytest.mark.parametrize("size, length", [("small", 1), ("large", 12), ("large", 35)])
def test_removes_all_occurrences_of_repeated_windows(spark, at_size, length):
    texts = corpus(max(length, 3))
    result = remove_repeated_substrings(
        documents(spark, texts), length, windows_per_shard=20_000
    )
    assert_repeated_words_removed(result, texts, every_copy, length)


def test_sketch_false_positives_are_not_removed(spark):
    rng = random.Random(1)
    docs = documents(spark, {doc_id: generate_text(rng, 50_000) for doc_id in range(8)})
    false_positive_count = (
        find_candidate_repeats(docs, 35, 2**20)
        .selectExpr("sum(end - start)")
        .first()[0]
    )
    assert 0 < false_positive_count < 0.01 * 8 * 50_000
    assert remove_repeated_substrings(docs).selectExpr("sum(n_removed)").first()[0] == 0


def test_merged_sketches_never_underestimate():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 2**64, 3000, np.uint64)
    blocks = [rng.choice(items, size) for size in (1, 40, 2500, 0)]
    sketches = [BlockSketch(block, 3) for block in blocks]
    parts_by_block = [dict(zip(*sketch.parts())) for sketch in sketches]
    responses_by_block = [[] for _ in blocks]
    for shard in range(3):
        block_indices = [i for i, parts in enumerate(parts_by_block) if shard in parts]
        shard_responses = merge_and_query(
            pa.array([parts_by_block[i][shard] for i in block_indices])
        )
        for i, response in zip(block_indices, shard_responses.to_pylist()):
            responses_by_block[i].append(response)
    counts = Counter(np.concatenate(blocks).tolist())
    for block, sketch, responses in zip(blocks, sketches, responses_by_block):
        is_repeated = sketch.estimated_repeated(pa.array(responses, pa.binary()))
        assert is_repeated.tolist() == [counts[item] > 1 for item in block.tolist()]


@pytest.mark.parametrize(
    "size, length, suffixes_per_seed",
    [("small", 2, 1024), ("large", 9, 5), ("large", 50, 1024), ("small", 50, 10)],
)
def test_keeps_only_first_occurrence_of_passage(
    spark, at_size, length, suffixes_per_seed
):
    texts = corpus(max(length, 3))
    result = remove_repeated_passages(
        documents(spark, texts), length, suffixes_per_seed
    )
    assert_repeated_words_removed(result, texts, later_copies, length)


def test_preserves_whitespace_outside_removed_spans(spark):
    texts = {1: "a b c d", 2: " x\ty\na b\n\nc  z \n", 3: "q b c d\n"}
    rows = index_by_doc_id(
        remove_repeated_passages(documents(spark, texts), min_words=3)
    )
    assert [rows[doc_id]["text"] for doc_id in texts] == [
        "a b c d",
        " x\ty\nz \n",
        "q ",
    ]


def test_passage_query_matches_brute_force(spark, sample_dir):
    result = queries.documents_without_repeated_passages(spark, sample_dir)
    assert_repeated_words_removed(result, read_texts(sample_dir), later_copies, 50)


def test_substring_query_matches_reference_sql(spark, sample_dir):
    result = queries.repeated_substring_digests(spark, sample_dir)
    assert_matches_sql(result, sample_dir, sql.REPEATED_SUBSTRING_DIGESTS)
