"""Query tests on small datasets with hand-computed expected results."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallywing.catalog import QUERIES
from tallywing.ecology.priorities import select_covering_zips
from tallywing.sources.tables import IDENTIFIER, table_path
from tests.support import frame


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on tables given as row lists and sorts the result."""

    def run_query(query_name, **tables):
        for table_name, rows in tables.items():
            pq.write_table(
                frame(spark, table_name, rows).toArrow(),
                table_path(tmp_path, table_name),
            )
        return sorted(map(tuple, QUERIES[query_name](spark, str(tmp_path)).collect()))

    return run_query


def seen(name, count="1", **overrides):
    return {
        "common_name": name,
        "observation_count": count,
        "category": "species",
    } | overrides


def test_flags_outlier_flock_size_for_rare_species(answer):
    observations = [
        seen("Dodo", "2"),
        seen("Dodo", "X"),
        *[seen("Wren", "3")] * 99,
        seen("Wren", "500"),
    ]
    counts = [
        ("Dodo", "6"),
        ("Dodo", "7"),
        ("Wren", "9"),
        ("Wren", "10"),
        ("Roc", "999"),
    ]
    raw_observations = [
        seen(*row, **{IDENTIFIER: str(i)}) for i, row in enumerate(counts)
    ]
    flagged = answer(
        "unusual_flock_sizes",
        observations=observations,
        raw_observations=raw_observations,
    )
    assert flagged == [("1", "Dodo", 7, 2, 2, 1), ("3", "Wren", 10, 3, 500, 100)]


def test_computes_species_ratio_per_zip(answer):
    counts = [
        ("Mallard", "X"),
        ("Mallard", "2.9"),
        ("mallard", "4"),
        ("Wren", "5"),
        ("Wren", "?"),
    ]
    observations = [seen(*row, zipcode="1") for row in counts] + [
        seen("Mallard", None, zipcode="2")
    ]
    ratios = answer("zip_species_ratio", observations=[*observations, seen("Mallard")])
    assert [(row[0], row[-1]) for row in ratios] == [("1", 0.25), ("2", 0.0)]


def test_maps_name_variants_to_most_frequent_spelling(answer):
    observations = [seen("Café Wren")] * 2 + [
        seen("CAFÉ\xa0 wren ", "7"),
        seen("Cafe Wren"),
    ]
    assert answer("name_variants", observations=observations) == [
        ("CAFÉ\xa0 wren ", "Café Wren", 1, 7)
    ]


def test_computes_species_season_dates(answer):
    observations = [
        seen("Wren", observation_date=date(2015, 3, day)) for day in range(1, 21)
    ]
    (row,) = answer("species_season_dates", observations=[*observations, seen("Wren")])
    assert [value.day for value in row if isinstance(value, date)] == [2, 10, 18]


def test_rejected_requests_report_first_validation_error(answer):
    valid_request = {
        "job_name": "time-analysis",
        "start_date": "02/21/2015",
        "end_date": "05/22/2015",
    }
    cases = [
        {},
        {"job_name": "map"},
        {"end_date": "02/30/2015"},
        {"job_name": "range-report"},
    ]
    requests = [
        valid_request | overrides | {"request_id": i}
        for i, overrides in enumerate(cases)
    ]
    assert answer("refused_requests", report_requests=requests) == [
        (1, "map", "unknown job", "job_name"),
        (2, "time-analysis", "malformed argument", "end_date"),
        (3, "range-report", "missing argument", "x_min"),
    ]


def test_priority_zips_greedily_maximize_species_coverage(answer):
    species_by_zip = {"1": "ab", "2": ["B ", "c", "d"], "3": "ae ", "4": "EA", "5": "f"}
    observations = [
        seen(name, zipcode=zipcode)
        for zipcode, names in species_by_zip.items()
        for name in names
    ]
    ignored_rows = [
        seen("g"),
        seen(None, zipcode="1"),
        seen("h", zipcode="1", category="form"),
    ]
    selected_zips = answer(
        "priority_zip_cover", observations=observations * 2 + ignored_rows
    )
    assert selected_zips == [(1, "2", 3, 3), (2, "3", 2, 5), (3, "5", 1, 6)]


@pytest.mark.parametrize("contenders", [1, 5])
def test_priority_zips_are_independent_of_candidate_batch_size(spark, contenders):
    rng = random.Random(contenders)
    species_by_zip = {
        f"{i:02}": set(rng.sample("abcdefghijklmnop", rng.randint(1, 6)))
        for i in range(30)
    }
    observations = [
        seen(name, zipcode=zipcode)
        for zipcode, names in species_by_zip.items()
        for name in names
    ]
    expected, covered = [], set()
    while (
        new_species := species_by_zip[
            best_zip := max(
                species_by_zip,
                key=lambda zipcode: len(species_by_zip[zipcode] - covered),
            )
        ]
        - covered
    ):
        covered |= new_species
        expected.append((len(expected) + 1, best_zip, len(new_species), len(covered)))
    assert (
        select_covering_zips(
            frame(spark, "observations", observations), contenders
        ).collect()
        == expected
    )
