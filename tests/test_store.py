"""Test store maintenance: partitioning, ZIP code reassignment, and interrupted or retried merges."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallywing.jobs.range_report import filter_sightings
from tallywing.parameters import DEFAULT_BOX, DEFAULT_DATES, ArgumentError
from tallywing.sources.buckets import ROWS_PER_BUCKET_SETTING
from tallywing.sources.layers import read_current_layer
from tallywing.sources.stores import SIGHTINGS, read_store
from tallywing.sources.tables import (
    IDENTIFIER,
    STORE_COLUMNS,
    read_observations,
    read_table,
)
from tallywing.sources.versions import VersionedFolder
from tallywing.store import sql
from tallywing.store.changes import CurrentStore, MergeStats
from tallywing.store.layout import rewrite_store_by_year, write_by_year
from tallywing.store.merge import merge_changes
from tallywing.store.recode import reassign_zip_codes
from tallywing.store.refresh import refresh_shares
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    frame,
    get_physical_plan,
    read_revised_areas,
    to_tuples,
    work_done,
)


@pytest.fixture
def inputs(spark, odd_dir):
    """Return the observations, change records and ZIP area layer of the edge-case dataset."""
    changes = read_table(spark, odd_dir, "observation_changes")
    return (
        read_observations(spark, odd_dir),
        changes,
        read_current_layer(spark, odd_dir),
    )


def assert_store_contains(spark, folder, expected_rows):
    stored = read_store(spark, str(folder)).select(*STORE_COLUMNS).toArrow()
    assert_same_rows(
        to_tuples(stored),
        [[row[name] for name in STORE_COLUMNS] for row in expected_rows],
    )


def test_partitioning_by_year_preserves_rows_and_reports_stats(
    spark, data_dir, sightings, tmp_path
):
    year_stats = rewrite_store_by_year(spark, data_dir, str(tmp_path)).collect()
    assert_store_contains(spark, tmp_path, sightings)
    rows_with_year = (
        row | {"year": getattr(row["observation_date"], "year", 0)} for row in sightings
    )
    expected = []
    for year, rows in brute_force.group_rows(rows_with_year, "year").items():
        valid_rows = list(filter(brute_force.is_valid, rows))
        dates = [row["observation_date"] for row in rows if year]
        columns = (dates, *([row[axis] for row in valid_rows] for axis in "xy"))
        bounds = (agg(values, default=None) for values in columns for agg in (min, max))
        expected.append((year or None, len(rows), *bounds))
    assert_same_rows([row[:-2] for row in year_stats], expected)
    files = list_data_files(tmp_path, ".parquet")
    assert sum(row.file_count for row in year_stats) == len(files)
    assert sum(row.byte_count for row in year_stats) == sum(
        path.stat().st_size for path in files
    )
    report = filter_sightings(
        read_store(spark, str(tmp_path)), DEFAULT_DATES, DEFAULT_BOX
    )
    assert "PartitionFilters: [isnotnull(observation_year" in get_physical_plan(report)


@pytest.mark.usefixtures("as_if_large")
def test_files_in_a_year_partition_are_spatially_clustered(spark, tmp_path):
    date_col = F.lit(date(2015, 3, 1)).alias("observation_date")
    points = spark.range(8000).select(
        F.rand(1).alias("x"), F.rand(2).alias("y"), date_col
    )
    write_by_year(points, str(tmp_path))
    files = [
        pq.read_table(path, columns=["x", "y"])
        for path in list_data_files(tmp_path, ".parquet")
    ]
    bbox_areas = [
        (file.to_pandas().max() - file.to_pandas().min()).prod() for file in files
    ]
    assert len(bbox_areas) == 8 and sum(bbox_areas) < 4


def test_reassignment_keeps_zipcode_that_still_contains_the_point(
    spark, data_dir, sightings, tmp_path
):
    locate = brute_force.make_locator(read_revised_areas(data_dir))
    reassigned = []
    for row in sightings:
        codes = locate(row["x"], row["y"])
        code = row["zipcode"] if row["zipcode"] in codes else min(codes, default=None)
        reassigned.append(row | {"zipcode": code, "move": (row["zipcode"], code)})
    expected = [
        (*transition, len(rows))
        for transition, rows in brute_force.group_rows(reassigned, "move").items()
    ]
    assert_same_rows(
        reassign_zip_codes(spark, data_dir, str(tmp_path)).collect(), expected
    )
    assert_store_contains(spark, tmp_path, reassigned)


def test_merge_is_atomic_and_idempotent(
    spark, odd_dir, inputs, tmp_path, stopped_before_commit
):
    (observations, changes, areas), folder = inputs, str(tmp_path)
    merge_changes(observations, changes.where("change_id < 50"), areas, folder)
    rows_before = read_store(spark, folder).collect()
    with stopped_before_commit():
        merge_changes(observations, changes, areas, folder)
    assert_same_rows(read_store(spark, folder).collect(), rows_before)
    for _ in range(2):
        merge_changes(observations, changes, areas, folder)
        assert_matches_sql(
            read_store(spark, folder), odd_dir, sql.MERGE_OBSERVATION_CHANGES
        )


@pytest.fixture
def merge(spark, inputs, tmp_path, configure):
    """Return a function that merges changes dated in a given month into a test store.

    The store starts with the sighting IDs a, a, b, c and d, plus 195 numeric IDs.
    """
    configure({ROWS_PER_BUCKET_SETTING: "20"})
    stored = frame(
        spark, "observations", [{IDENTIFIER: str(n)} for n in (*"aabcd", *range(195))]
    )

    def run_merge(month, **kinds_by_id):
        base_row = {
            "change_id": 1,
            "last_edited_date": datetime(2019, month, 1),
            "x": 0.0,
            "y": 0.0,
        }
        rows = [
            base_row | {IDENTIFIER: row_id, "change_kind": kind}
            for row_id, kind in kinds_by_id.items()
        ]
        changes = frame(spark, "observation_changes", rows)
        return merge_changes(stored, changes, inputs[2], str(tmp_path))

    return run_merge


def get_codes_with_letter_ids(merge_result):
    codes = merge_result.rows.select(IDENTIFIER, "zipcode")
    return sorted(codes.where(F.col(IDENTIFIER) >= "a").collect())


def test_merge_reports_stats_and_ignores_stale_changes(merge):
    june = merge(6, a="upsert", b="delete", new="upsert", unknown="delete")
    assert {"inserted": 1, "replaced": 1, "deleted": 1}.items() <= june.details.items()
    expected = [("a", "00502"), ("c", None), ("d", None), ("new", "00502")]
    assert get_codes_with_letter_ids(june) == expected
    april = merge(4, a="delete", b="upsert", unknown="upsert")
    assert get_codes_with_letter_ids(april) == expected and not any(
        april.details.values()
    )


def test_single_change_reads_and_rewrites_one_bucket(merge):
    files_before = set(merge(4).rows.inputFiles())
    result = merge(5, c="delete")
    assert result.details["buckets_read"] == 1 and result.rows.count() == 199
    assert (len(files_before), len(files_before - set(result.rows.inputFiles()))) == (
        10,
        1,
    )


def test_initial_merge_scans_store_and_its_copy_once_each(spark, inputs, tmp_path):
    _, changes, areas = inputs
    row_count = 200_000
    null_row_df = frame(spark, "observations", [{}]).drop(IDENTIFIER)
    ids_df = spark.range(row_count).select(F.col("id").cast("string").alias(IDENTIFIER))
    ids_df.crossJoin(null_row_df).write.parquet(str(tmp_path / "observations.parquet"))
    with work_done(spark) as metrics:
        merge_changes(
            read_observations(spark, tmp_path), changes, areas, str(tmp_path / "store")
        )
    assert 2 * row_count <= metrics["rows_read"] < 3 * row_count
    assert row_count <= metrics["rows_shuffled"] < 1.5 * row_count


@pytest.mark.usefixtures("as_if_large")
def test_initial_merge_creates_buckets_and_preserves_null_and_duplicate_ids(
    spark, tmp_path, configure
):
    def delete_ids(*ids):
        base_row = {
            "change_id": 1,
            "last_edited_date": datetime(2019, 4, 1),
            "change_kind": "delete",
        }
        rows = [base_row | {IDENTIFIER: row_id} for row_id in ids]
        return store.apply(frame(spark, "observation_changes", rows))

    configure({ROWS_PER_BUCKET_SETTING: "20"})
    retained_ids = [None, None, "", "b", "b", *map(str, range(30))]
    stored = frame(
        spark,
        "observations",
        [{IDENTIFIER: row_id} for row_id in [*retained_ids, *"aac"]],
    )
    store = CurrentStore(
        stored, str(tmp_path), lambda _: stored.limit(0), changes_waiting=True
    )
    assert delete_ids("a", "unknown").deleted == 1
    assert store.sightings.read(0).count() == len(retained_ids) + 3
    assert len(store.versions.contents()[SIGHTINGS]) == 2
    assert delete_ids("c") == MergeStats(applied=1, deleted=1, buckets_read=1)
    assert_same_rows(
        read_store(spark, str(tmp_path)).select(IDENTIFIER).collect(), zip(retained_ids)
    )
    delete_ids(None)
    assert store.sightings.read().count() == len(retained_ids) - 2


def test_merge_handles_rows_appended_between_merges(spark, merge, tmp_path):
    def append_sightings(*ids):
        with VersionedFolder(spark, tmp_path).revise() as revision:
            df = frame(spark, "observations", [{IDENTIFIER: row_id} for row_id in ids])
            revision.append(SIGHTINGS, df)

    append_sightings("p", "q", *map(str, range(100)))
    assert get_codes_with_letter_ids(merge(4, p="delete")) == [("q", None)]
    append_sightings("r", "s")
    merged = merge(4, r="upsert")
    assert get_codes_with_letter_ids(merged) == [
        ("q", None),
        ("r", "00502"),
        ("s", None),
    ]
    assert merged.rows.count() == 103


def test_refresh_applies_each_change_exactly_once(
    odd_dir, inputs, tmp_path, stopped_before_commit
):
    observations, changes, areas = inputs
    refresh_shares(observations, changes.limit(0), areas, "Mallard", str(tmp_path))
    with stopped_before_commit():
        refresh_shares(*inputs, "Mallard", str(tmp_path))
    for _ in range(2):
        refreshed = refresh_shares(*inputs, "Mallard", str(tmp_path))
        assert_matches_sql(refreshed, odd_dir, sql.REFRESH_ZIP_SPECIES_RATIO)
    with pytest.raises(ArgumentError, match="shares of Mallard"):
        refresh_shares(*inputs, "Dodo", str(tmp_path))


def test_incremental_refreshes_match_single_refresh(
    odd_dir, inputs, tmp_path, configure
):
    configure({ROWS_PER_BUCKET_SETTING: "40"})
    observations, changes, areas = inputs
    for predicate in (
        "change_id >= 200",
        "change_id < 120",
        "change_id BETWEEN 100 AND 220",
    ):
        batch_df = changes.where(predicate)
        refreshed = refresh_shares(
            observations, batch_df, areas, "Mallard", str(tmp_path)
        )
    assert_matches_sql(refreshed, odd_dir, sql.REFRESH_ZIP_SPECIES_RATIO)
