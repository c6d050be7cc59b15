"""Tests for species co-occurrence within visits: edge cases and shuffle volume."""

import random
from datetime import date

import pytest

from tallywing.ecology.visits import compute_species_cooccurrence
from tallywing.plans.joins import BROADCAST_SETTING
from tallywing.sources.tables import write_table
from tests.support import assert_same_rows, frame, work_done


def make_visit_rows(x, *names, **overrides):
    defaults = {
        "x": x,
        "y": 0.0,
        "observation_date": date(2015, 3, 1),
        "category": "species",
    }
    return [defaults | {"common_name": name} | overrides for name in names]


@pytest.mark.parametrize("settings", [{}, {BROADCAST_SETTING: "0"}])
def test_pairs_ignore_duplicate_and_invalid_rows_and_use_code_point_order(
    spark, configure, settings
):
    configure(settings)
    # Synthetic names whose code point order differs from their UTF-16 order.
    low, high = "\uffee", "\U0001f426"
    rows = [
        *make_visit_rows(0.0, high, high, None),
        *make_visit_rows(-0.0, low, ""),
        *make_visit_rows(1.0, low, high),
        *make_visit_rows(2.0, ""),
        *make_visit_rows(3.0, None),
        *make_visit_rows(4.0, low, high, observation_date=None),
        *make_visit_rows(5.0, low, "hybrid", category=None),
        *(
            row
            for x in (None, float("nan"), 181.0)
            for row in make_visit_rows(x, low, "nowhere")
        ),
    ]
    pairs = compute_species_cooccurrence(frame(spark, "observations", rows)).collect()
    assert_same_rows(
        pairs, [("", low, 1, 0.75), ("", high, 1, 0.75), (low, high, 2, 1.5)]
    )
    assert (
        compute_species_cooccurrence(frame(spark, "observations", [])).collect() == []
    )


def test_counts_pairs_across_large_and_small_visits(spark):
    names = [f"{i:03}" for i in range(300)]
    rows = make_visit_rows(0.0, *names) + make_visit_rows(1.0, "000", "299")
    pairs_df = compute_species_cooccurrence(frame(spark, "observations", rows))
    assert pairs_df.count() == 300 * 299 // 2
    assert pairs_df.where("shared_visits != 1").collect() == [("000", "299", 2, 1.0)]


def test_visits_are_shuffled_once_without_species_name_strings(spark, tmp_path):
    rng, visit_count = random.Random(1), 2000
    # Use random names so that compression cannot hide their shuffle cost.
    names = [rng.randbytes(150).hex() for _ in range(16)]
    rows = [
        row
        for i in range(visit_count)
        for row in make_visit_rows(i / 100, *rng.sample(names, 5))
    ]
    observations_df = write_table(
        frame(spark, "observations", rows).coalesce(1), str(tmp_path)
    ).frame
    with work_done(spark) as metrics:
        compute_species_cooccurrence(observations_df).collect()
    assert visit_count <= metrics["rows_shuffled"] < 1.5 * visit_count
    assert metrics["bytes_shuffled"] < 60 * visit_count
