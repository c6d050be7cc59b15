"""Tests that ingestion accounts for every input line, including malformed ones."""

from pathlib import Path
from shutil import copy

import pytest

from tallywing.ingest.exports import read_numbered_lines
from tallywing.ingest.quality import build_violation_flags, quarantine
from tallywing.jobs.runner import run_job
from tallywing.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, layer, read_revised_areas, read_table_rows


@pytest.mark.usefixtures("as_if_large")
def test_incremental_load_reports_total_store_row_count(
    spark, odd_dir, export_folder, layer_folder, tmp_path
):
    paths = {"layer": layer_folder, "output": str(tmp_path)}
    first_run, second_run = (
        run_job(spark, "load-new", export_folder, **paths) for _ in range(2)
    )
    assert (first_run.details["new_files"], second_run.details["new_files"]) == (4, 0)
    lines = read_table_rows(odd_dir, "export_lines")
    areas = read_revised_areas(odd_dir)
    assert (
        first_run.rows_out
        == second_run.rows_out
        == len(brute_force.build_expected_store(lines, areas))
    )
    assert first_run.rows_in == len(list(brute_force.parse_export_records(lines)))


def test_line_numbers_are_consecutive_across_file_splits(
    spark, export_folder, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    path = Path(export_folder) / "plain.csv"
    numbered_lines = (
        read_numbered_lines(spark, str(path)).select("line_no", "line_text").collect()
    )
    assert sorted(numbered_lines) == list(
        enumerate(path.read_text().split("\n")[:-1], start=1)
    )


def test_malformed_records_are_quarantined_with_raw_lines(
    spark, odd_dir, export_folder, tmp_path
):
    result = run_job(spark, "ingest-exports", export_folder, output=str(tmp_path))
    lines = read_table_rows(odd_dir, "export_lines")
    assert_same_rows(
        [r[2:-1] for r in result.rows.collect()],
        brute_force.parse_export_records(lines),
    )
    malformed_rows = spark.read.parquet(str(tmp_path / "damaged")).collect()
    assert len(malformed_rows) == result.details["damaged_records"] > 0
    raw_lines = {(line["line_no"], line["line_text"]) for line in lines}
    assert all(
        row.problem and (row.line_no, row.damaged_line) in raw_lines
        for row in malformed_rows
    )
    files = Path(export_folder).iterdir()
    assert result.details["csv_bytes"] == sum(path.stat().st_size for path in files)
    assert result.details["parquet_bytes"] > 0


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    raw_df = read_table(spark, odd_dir, "raw_observations")
    result = quarantine(raw_df, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{t}") for t in ("accepted", "quarantined")
    )
    assert_same_rows(
        accepted_df.union(quarantined_df.select(accepted_df.columns)).collect(),
        raw_df.collect(),
    )
    for flag in build_violation_flags():
        assert result.details[flag] == quarantined_df.where(flag).count() > 0
