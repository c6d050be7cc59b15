"""Test the output files written by batch processing of saved requests."""

from tallywing.reports.saved_requests import (
    batch_range_reports,
    batch_species_counts,
    refused_requests,
)
from tests.support import assert_same_rows


def get_rejected_ids(spark, output_dir):
    rejected_df = spark.read.csv(f"{output_dir}/refused", header=True)
    return {int(row.request_id) for row in rejected_df.collect()}


def test_batch_range_reports_overwrites_previous_output(
    spark, small_dir, odd_dir, tmp_path
):
    batch_range_reports(spark, small_dir, str(tmp_path))
    result_df = batch_range_reports(spark, odd_dir, str(tmp_path))
    written_df = spark.read.csv(
        f"{tmp_path}/rows", result_df.schema, header=True, enforceSchema=False
    )
    assert_same_rows(written_df.collect(), result_df.collect())


def test_each_batch_writes_rejected_requests_for_own_and_unknown_jobs(
    spark, odd_dir, tmp_path
):
    rejected_rows = refused_requests(spark, odd_dir).collect()
    other_jobs = {
        batch_range_reports: "time-analysis",
        batch_species_counts: "range-report",
    }
    for run_batch, other_job in other_jobs.items():
        run_batch(spark, odd_dir, str(tmp_path))
        expected = (
            row
            for row in rejected_rows
            if row.job_name not in (other_job, "zipcode-ratio")
        )
        assert get_rejected_ids(spark, tmp_path) == {row.request_id for row in expected}
