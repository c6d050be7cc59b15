"""Test the Jaccard join and its signature trees against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywing.llm import queries, signature_tree, sql
from tallywing.llm.jaccard_join import (
    SHINGLES_PER_TILE,
    find_jaccard_links,
    near_duplicate_classes,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    index_by_doc_id,
    documents,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
    words,
)


def corpus():
    rng = random.Random(3)
    frequent_text = generate_text(rng, 120)
    footer = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[frequent_text] * 40,
        frequent_text.upper(),
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    texts += [
        apply_random_edits(rng, frequent_text, rng.randrange(1, 5)) for _ in range(120)
    ]
    texts += [f"{generate_text(rng, rng.randrange(1, 25))} {footer}" for _ in range(60)]
    chained_text = generate_text(rng, 100)
    for _ in range(40):
        texts.append(chained_text := apply_random_edits(rng, chained_text, 1))
    for size in (7, 8, 9, 30, 33, 36, 120, 130, 140):
        text = generate_text(rng, size)
        texts += [
            text,
            *(
                f"{text} {generate_text(rng, extra)}"
                for extra in (1, size // 9, size // 4)
            ),
        ]
    return assign_doc_ids(
        texts
        + [generate_text(rng, rng.randrange(1, 40), vocabulary=3) for _ in range(60)]
    )


def shingles(text, length):
    tokens = words(text and text.encode().lower().decode())
    starts = range(max(len(tokens) - length + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + length]) for start in starts)


def linked(sets, threshold):
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    return {
        (a, b)
        for a, b, n in overlaps
        if n >= threshold * (len(sets[a]) + len(sets[b]) - n)
    }


def get_representatives(sets):
    min_id_by_set = {}
    return {
        doc_id: (
            min_id_by_set.setdefault(sets[doc_id], doc_id) if sets[doc_id] else doc_id
        )
        for doc_id in sorted(sets)
    }


@pytest.mark.parametrize(
    "size, length, threshold, tile",
    [
        ("small", 3, "0.9", SHINGLES_PER_TILE),
        ("large", 5, "0.8", 700),
        ("small", 1, "0.5", 2000),
    ],
)
def test_classes_match_connected_components(spark, at_size, length, threshold, tile):
    texts = corpus()
    sets = {doc_id: shingles(text, length) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in sets}
    links = linked(sets, Fraction(threshold))
    while unmerged_links := [
        (a, b) for a, b in links if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_links:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    representatives = get_representatives(sets)
    rows = index_by_doc_id(
        near_duplicate_classes(documents(spark, texts), length, float(threshold), tile)
    )
    assert {doc_id: tuple(row.values()) for doc_id, row in rows.items()} == {
        doc_id: (len(sets[doc_id]), component_ids[doc_id], representatives[doc_id])
        for doc_id in sets
    }


@pytest.mark.parametrize("threshold, tile", [("0.9", 900), ("0.3", 5000), ("1", 900)])
def test_finds_all_links_between_distinct_sets(spark, threshold, tile):
    texts = corpus()
    sets = {doc_id: shingles(text, 3) for doc_id, text in texts.items()}
    representatives = get_representatives(sets)
    links_df, members_df = find_jaccard_links(
        documents(spark, texts), 3, float(threshold), tile
    )
    assert dict(members_df.collect()) == representatives
    expected = linked(
        {doc_id: sets[doc_id] for doc_id in representatives.values()},
        Fraction(threshold),
    )
    assert sorted(map(tuple, links_df.collect())) == sorted(expected)


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: "a b c d e f g h i", 2: "a b c d e f g h i j", 3: "a b c d e f g h"}
    rows = index_by_doc_id(near_duplicate_classes(documents(spark, texts), 1, 0.9))
    assert [rows[doc_id]["component_id"] for doc_id in texts] == [1, 1, 3]


def find_pairs_with_trees(sets, is_left, is_right, threshold):
    tokens = np.array([token for token_set in sets for token in token_set], np.uint64)
    sizes = np.array([len(token_set) for token_set in sets])
    side_masks = map(np.array, (is_left, is_right))
    pairs = signature_tree.find_similar_pairs(tokens, sizes, *side_masks, threshold)
    return sorted(map(tuple, np.sort(pairs, axis=0).T.tolist()))


@settings(deadline=None)
@given(
    st.lists(
        st.frozensets(st.integers(0, 7) | st.integers(0, 200), min_size=1), min_size=1
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_trees_find_all_pairs_in_self_join_and_two_sided_join(sets, threshold):
    expected = sorted(linked(dict(enumerate(sets)), threshold))
    full_mask = [True] * len(sets)
    left_mask = [i % 3 == 0 for i in range(len(sets))]
    assert find_pairs_with_trees(sets, full_mask, full_mask, threshold) == expected
    cross_pairs = [(a, b) for a, b in expected if left_mask[a] != left_mask[b]]
    assert (
        find_pairs_with_trees(sets, left_mask, np.logical_not(left_mask), threshold)
        == cross_pairs
    )


def test_traversal_prunes_most_pairs_at_internal_nodes(monkeypatch):
    comparison_counts = []
    original_may_be_similar = signature_tree.may_be_similar

    def count_comparisons(left, right, threshold):
        comparison_counts.append(len(left.bitmaps))
        return original_may_be_similar(left, right, threshold)

    monkeypatch.setattr(signature_tree, "may_be_similar", count_comparisons)
    sets = [{*range(30 * (n // 2), 30 * (n // 2) + 29), 10**6 + n} for n in range(512)]
    pairs = find_pairs_with_trees(sets, [True] * 512, [True] * 512, Fraction(9, 10))
    assert pairs == [(n, n + 1) for n in range(0, 512, 2)]
    assert sum(comparison_counts) < 512**2 / 100


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.near_duplicate_components(spark, sample_dir)
    assert_matches_sql(result, sample_dir, sql.NEAR_DUPLICATE_COMPONENTS)
