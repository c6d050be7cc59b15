"""Test that streams reach the same final state across batches, out-of-order data and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallywing.functions.counts import birds
from tallywing.reports.saved_requests import read_requests
from tallywing.sources.buckets import ROWS_PER_BUCKET_SETTING
from tallywing.sources.layers import read_current_layer
from tallywing.sources.stores import read_store
from tallywing.sources.tables import IDENTIFIER, read_observations, table_path
from tallywing.streaming import arrivals, sql, tallies
from tallywing.streaming.feed import Feed
from tests import brute_force
from tests.support import assert_matches_sql, records, read_table_rows

OLD_TIMESTAMP = 10**9


@pytest.fixture
def replay(spark, odd_dir, tmp_path):
    """Stream a table through a job as three files in random row order and return the final result.

    The first run processes two files. Its last batch is then deleted from the checkpoint commit
    log to simulate a crash just after the write. The second run therefore reprocesses that batch,
    followed by a third file with an old modification time.
    """

    def run(table_name, job, before_last_run=lambda run_job: None):
        rows = pq.read_table(table_path(odd_dir, table_name))
        shuffled_indices = random.Random(1).sample(range(rows.num_rows), rows.num_rows)
        landing_dir = tmp_path / "landing"
        state_dir = tmp_path / "state"
        feed = Feed(spark, table_name, str(landing_dir), files_per_batch=1)

        def write_input_file(part):
            pq.write_table(
                rows.take(shuffled_indices[part::3]), landing_dir / f"{part}.parquet"
            )

        landing_dir.mkdir()
        write_input_file(0)
        write_input_file(1)
        job(feed, str(state_dir))
        for commit_file in (state_dir / "checkpoint" / "commits").glob("*1*"):
            commit_file.unlink()
        write_input_file(2)
        os.utime(landing_dir / "2.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))
        before_last_run(lambda: job(feed, str(state_dir)))
        return job(feed, str(state_dir))

    return run


@pytest.fixture
def stop_once(stopped_before_commit):
    def run(run_job):
        with stopped_before_commit():
            run_job()

    return run


def test_ingest_deduplicates_redelivered_rows(spark, odd_dir, replay):
    areas = read_current_layer(spark, odd_dir)
    store = replay(
        "raw_observations",
        lambda feed, folder: arrivals.ingest_stream(feed, areas, folder),
    )
    assert_matches_sql(store, odd_dir, sql.STREAM_PREPARE_OBSERVATIONS)


def test_each_row_is_scored_exactly_once_by_the_same_model(spark, odd_dir, replay):
    stored = read_observations(spark, odd_dir)
    scored = replay(
        "raw_observations",
        lambda feed, folder: arrivals.score_stream(feed, stored, folder),
    )
    rows = records(scored)
    input_rows = read_table_rows(odd_dir, "raw_observations")
    assert sorted(row[IDENTIFIER] for row in rows) == sorted(
        row[IDENTIFIER] for row in input_rows
    )
    for species_rows in brute_force.group_rows(
        rows, "common_name", "scientific_name"
    ).values():
        assert (
            len(
                {(row["predicted_category"], row["confidence"]) for row in species_rows}
            )
            == 1
        )


def test_late_changes_do_not_overwrite_newer_ones(
    spark, odd_dir, replay, stop_once, tmp_path
):
    def job(feed, folder):
        return arrivals.apply_change_stream(
            feed, read_observations(spark, odd_dir), folder
        )

    updated_store = replay("observation_changes", job, stop_once)
    assert_matches_sql(updated_store.totals(), odd_dir, sql.STREAM_APPLY_CHANGES)
    by_name = read_store(spark, str(tmp_path / "state")).groupBy("common_name")
    recomputed_totals = by_name.agg(
        F.count("*").alias("row_count"), F.sum(birds()).alias("birds")
    )
    assert_matches_sql(recomputed_totals, odd_dir, sql.STREAM_APPLY_CHANGES)


def test_streaming_species_ratios_match_batch_sql(spark, odd_dir, replay):
    def job(feed, folder):
        return tallies.track_shares(
            feed, read_current_layer(spark, odd_dir), "Mallard", folder
        )

    assert_matches_sql(
        replay("raw_observations", job), odd_dir, sql.STREAM_ZIP_SPECIES_RATIO
    )


def test_late_rows_are_counted_in_their_event_time_week(odd_dir, replay, stop_once):
    weekly_totals = replay("raw_observations", tallies.track_weekly_totals, stop_once)
    assert_matches_sql(weekly_totals, odd_dir, sql.STREAM_SPECIES_WEEKLY_COUNTS)


def test_streaming_range_reports_match_batch_sql(spark, odd_dir, replay):
    def job(feed, folder):
        return tallies.track_range_reports(feed, read_requests(spark, odd_dir), folder)

    assert_matches_sql(replay("raw_observations", job), odd_dir, sql.STREAM_RANGE_WATCH)


def test_first_sighting_emits_one_new_notice_then_only_corrections(
    spark, odd_dir, replay, stop_once, tmp_path, configure
):
    configure({ROWS_PER_BUCKET_SETTING: "10"})
    first_sightings = replay("observations", tallies.track_first_sightings, stop_once)
    assert_matches_sql(first_sightings, odd_dir, sql.STREAM_FIRST_SIGHTINGS)
    notices = tallies.read_first_sighting_notices(
        spark, str(tmp_path / "state")
    ).orderBy("batch_id")
    notices_by_key = brute_force.group_rows(notices.collect(), "zipcode", "common_name")
    assert any(len(history) > 1 for history in notices_by_key.values())
    for row in first_sightings.collect():
        history = notices_by_key.pop(row[:2])
        assert [notice.notice for notice in history] == ["new"] + ["corrected"] * len(
            history[1:]
        )
        emitted = [notice[2:4] for notice in history]
        assert emitted == sorted(set(emitted), reverse=True) and emitted[-1] == row[2:4]
    assert not notices_by_key
