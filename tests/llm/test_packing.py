"""Test the cutting-stock solver on known problems and the round trip of packed documents."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywing.llm import queries
from tallywing.llm.cutting_stock import plan_patterns, solve_relaxation
from tallywing.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_packed,
    documents,
    assign_doc_ids,
    generate_text,
    read_texts,
    reference_token_ids,
)
from tests.support import records


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    typical_texts = [generate_text(rng, rng.randrange(30)) for _ in range(400)]
    over_half_capacity_texts = [" a" * 36] * 900
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(rng, 9000),
            " a" * 63,
            " a" * 64,
            *over_half_capacity_texts,
            *typical_texts,
        ]
    )


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)))
def test_plan_allocates_exactly_one_slot_per_piece(histogram):
    slot_counts = Counter()
    for pattern, usage_count in plan_patterns(histogram, 40).items():
        assert (
            usage_count > 0 and sum(length * count for length, count in pattern) <= 40
        )
        slot_counts.update({length: count * usage_count for length, count in pattern})
    assert slot_counts == histogram


def test_column_generation_solves_first_fit_decreasing_worst_case():
    # First-fit decreasing needs 11,000 sequences here; the optimal packing needs 9,000.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert plan_patterns(histogram, 100) == {
        ((51, 1), (26, 1), (23, 1)): 6000,
        ((27, 2), (23, 2)): 3000,
    }


def test_lp_relaxation_reaches_textbook_optimum():
    lengths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    columns, usage_counts = solve_relaxation(lengths, demand, 100, gap=0)
    assert usage_counts.sum() == pytest.approx(452.25, abs=1e-3)
    assert usage_counts @ columns == pytest.approx(demand, abs=1e-3)


@pytest.mark.parametrize("size, max_padding", [("large", 0.02), ("small", 1)])
def test_every_token_is_packed_exactly_once(
    spark, at_size, byte_bpe, texts, max_padding
):
    ids = reference_token_ids(texts, byte_bpe, 0)
    pieces = records(
        pack_documents(documents(spark, texts), byte_bpe, 0, 64, max_padding)
    )
    sequence_lengths = assert_packed(pieces, ids, 64)
    if max_padding == 1:
        assert len(pieces) == sum(
            -(-len(token_ids) // 64) for token_ids in ids.values()
        )
    else:
        assert min(sequence_lengths[:-1]) >= 63


def test_packing_is_independent_of_partitioning(spark, request, byte_bpe, texts):
    single_partition_rows = sorted(
        pack_documents(documents(spark, texts, 1), byte_bpe, 0, 64).collect()
    )
    request.getfixturevalue("as_if_large")
    assert (
        sorted(pack_documents(documents(spark, texts, 7), byte_bpe, 0, 64).collect())
        == single_partition_rows
    )


@pytest.mark.parametrize("words, padding", [(3, 0), (4, 3)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, byte_bpe, words, padding
):
    texts = {5: " a" * words}
    pieces = pack_documents(documents(spark, texts), byte_bpe, 0, 8)
    ids = reference_token_ids(texts, byte_bpe, 0)[5] + [9] * padding
    assert assemble_sequences(pieces, 9, 8).collect() == [(0, ids, [5], [words + 1])]


def test_query_has_low_padding_and_few_document_splits(spark, byte_bpe, sample_dir):
    ids = reference_token_ids(read_texts(sample_dir), byte_bpe, 0)
    pieces = records(queries.packed_piece_digests(spark, sample_dir))
    assert np.mean(assert_packed(pieces, ids, 1024)) > 0.995 * 1024
    assert len(pieces) < 1.05 * sum(
        -(-len(token_ids) // 1024) for token_ids in ids.values()
    )
