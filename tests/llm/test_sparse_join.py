"""Test that the pre-join Bloom filter keeps all matches and drops most other rows pre-shuffle."""

import pytest

from tallywing.llm.sparse_join import apply_bloom_filter, bloom_join
from tallywing.plans.staging import stage
from tests.support import get_physical_plan


def ids(spark, *range_args):
    return spark.range(*range_args).toDF("doc_id")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    expected_ids = range(-30_000, 30_000, 10)
    df = ids(spark, expected_ids.start, expected_ids.stop)
    keys_df = ids(spark, expected_ids.start, expected_ids.stop, 10)
    filtered_ids = [
        row.doc_id for row in apply_bloom_filter(df, keys_df, "doc_id", 1000).collect()
    ]
    assert set(expected_ids) < set(filtered_ids) and len(filtered_ids) == len(
        set(filtered_ids)
    )
    assert len(filtered_ids) - len(expected_ids) < 0.04 * df.count()


@pytest.mark.parametrize("size", ["small", "large"])
@pytest.mark.parametrize("keys", [[], [None, -5, 2, 2, 99]])
def test_bloom_join_matches_inner_join_on_edge_case_keys(spark, at_size, keys):
    left_keys = [None, -(2**63), -5, 1, 2, 2, 2**63 - 1]
    left_df = spark.createDataFrame(
        [(key, "text") for key in left_keys], "doc_id long, text string"
    )
    right_table = stage(
        spark.createDataFrame([(key, 7) for key in keys], "doc_id int, seat int")
    )
    expected = [
        (key, "text", 7)
        for key in left_keys[1:]
        for right_key in keys
        if key == right_key
    ]
    assert sorted(bloom_join(left_df, right_table).collect()) == expected


def test_rows_are_filtered_before_shuffle(spark, as_if_large):
    plan = get_physical_plan(
        bloom_join(ids(spark, 1000), stage(ids(spark, 0, 1000, 100)))
    )
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange hash")
        < plan.index("LeftSemi")
    )
