"""Tests comparing queries with their reference SQL, if any, on sample and edge-case tables."""

from importlib import import_module

import pytest

from tallywing.catalog import QUERIES
from tests.support import assert_matches_sql, get_physical_plan


def get_reference_sql(query):
    package = query.__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), query.__name__.upper(), None)


QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, data_dir, get_reference_sql(QUERIES[name]))
    for forbidden_node in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_node not in get_physical_plan(result)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "spatial_join_zip",
        "merge_observation_changes",
        "batch_range_reports",
        "batch_zip_ratios",
        "nearest_known_sighting",
        "nearest_zip_for_unmatched",
        "refresh_zip_species_ratio",
        "name_variants",
        "outing_detections",
        "species_cooccurrence",
        "adaptive_density_grid",
        "stream_range_watch",
        "stream_prepare_observations",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(spark, odd_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), odd_dir, get_reference_sql(QUERIES[name])
    )
