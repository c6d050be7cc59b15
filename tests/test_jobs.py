"""End-to-end tests for the five core jobs, their output files, the job runner and the CLI."""

import csv
import json
import shutil
import struct
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallywing.catalog import QUERIES
from tallywing.cli import main
from tallywing.jobs import runner
from tallywing.jobs.runner import run_chain, run_job
from tallywing.learning.features import CATEGORIES
from tallywing.parameters import ArgumentError
from tallywing.plans.joins import BROADCAST_SETTING
from tallywing.sources.csv_reports import write_csv_report
from tallywing.sources.exports import HEADER_LINE
from tallywing.sources.tables import STORE_COLUMNS, table_path
from tests import brute_force
from tests.odd_tables import EDGE_CASE_LINES, REVISED_ARCHIVES, build_zipped_shapefile
from tests.support import (
    rings_to_shape,
    assert_same_rows,
    list_data_files,
    records,
    read_table_rows,
)

REVISED_AREAS = [area for areas in REVISED_ARCHIVES.values() for area in areas]
SPRING_DATE_RANGE = ("02/21/2015", "05/22/2015")


@pytest.fixture
def store(odd_dir):
    return table_path(odd_dir, "observations")


def expected_store(lines):
    return brute_force.build_expected_store(lines, REVISED_AREAS)


def read_single_csv(directory):
    (path,) = list_data_files(directory, ".csv")
    with open(path, newline="", encoding="utf-8") as stream:
        return list(csv.reader(stream, escapechar="\\"))


def test_prepare_data_writes_one_row_per_record_and_area(
    spark, odd_dir, export_folder, tmp_path
):
    layer = table_path(odd_dir, "zip_archives")
    result = run_job(
        spark, "prepare-data", export_folder, layer=layer, output=str(tmp_path)
    )
    assert_same_rows(
        result.rows.collect(), expected_store(read_table_rows(odd_dir, "export_lines"))
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000000"])
def test_prepare_data_accounts_for_every_record_in_plain_csv(
    spark, tmp_path, layer_folder, configure, broadcast_bytes
):
    configure({BROADCAST_SETTING: broadcast_bytes})
    boundary_line = "-118.5,34,border,,species,Mallard,Anas,2,Park,2015-03-04,1,2,"
    csv_lines = [HEADER_LINE, *EDGE_CASE_LINES, boundary_line]
    export_path = tmp_path / "export.csv"
    export_path.write_bytes("\r\n".join(csv_lines).encode())
    output = str(tmp_path / "store")
    result = run_job(
        spark, "prepare-data", str(export_path), layer=layer_folder, output=output
    )
    lines = [{"line_text": text} for text in csv_lines]
    assert_same_rows(spark.read.parquet(output).collect(), expected_store(lines))
    assert (result.rows_in, result.details["records_in_no_area"], result.rows_out) == (
        12,
        5,
        8,
    )


def test_prepare_data_resolves_columns_by_name(spark, tmp_path, layer_folder):
    header = "CATEGORY,y,x,COUNTY,OBSERVATION DATE,OBSERVATION COUNT,SCIENTIFIC NAME,COMMON NAME"
    export_path = tmp_path / "export.csv"
    paths = {"layer": layer_folder, "output": str(tmp_path / "store")}
    export_path.write_text(
        f"{header},GLOBAL UNIQUE IDENTIFIER\nform,33,-121,Kern,2015-03-04,X,A,B,id\n"
    )
    stored_rows = run_job(
        spark, "prepare-data", str(export_path), **paths
    ).rows.collect()
    assert stored_rows == [
        (-121.0, 33.0, "id", "form", "B", "A", "X", date(2015, 3, 4), "90001")
    ]
    export_path.write_text(header)
    with pytest.raises(ArgumentError, match="GLOBAL UNIQUE IDENTIFIER"):
        run_job(spark, "prepare-data", str(export_path), **paths)


def test_layer_missing_code_attribute_is_rejected_and_store_is_unchanged(
    spark, export_folder, layer_folder, tmp_path
):
    def run_prepare_data(layer, **options):
        output = str(tmp_path / "store")
        return run_job(
            spark, "prepare-data", export_folder, layer=layer, output=output, **options
        )

    stored_rows = run_prepare_data(layer_folder).rows.collect()
    layer_2020 = tmp_path / "2020.zip"
    layer_2020.write_bytes(
        build_zipped_shapefile(REVISED_AREAS, code_field=b"ZCTA5CE20")
    )
    with pytest.raises(ArgumentError, match="lacks the attribute ZCTA5CE10.*ZCTA5CE20"):
        run_prepare_data(str(layer_2020))
    assert_same_rows(spark.read.parquet(str(tmp_path / "store")).collect(), stored_rows)
    assert_same_rows(
        run_prepare_data(str(layer_2020), code_attribute="ZCTA5CE20").rows.collect(),
        stored_rows,
    )


def test_zipcode_ratio_overwrites_output_with_single_shapefile(
    spark, odd_dir, store, layer_folder, tmp_path
):
    species = "Anna's Hummingbird"
    output = tmp_path / "share map é"
    output.mkdir()
    (output / "stale.shp").write_bytes(b"")
    result = run_job(
        spark, "zipcode-ratio", store, species, layer=layer_folder, output=str(output)
    )
    ratios = brute_force.compute_ratios(
        read_table_rows(odd_dir, "observations"), species
    )
    written = [
        (r["zipcode"], rings_to_shape(r["rings"]), r["ratio"])
        for r in records(result.rows)
    ]
    assert len(written) == result.rows_out == len(REVISED_AREAS)
    assert all(
        (zipcode, shape, ratios[zipcode]) in written for zipcode, shape in REVISED_AREAS
    )
    (shp_path,) = list_data_files(output, ".shp")
    for path in (shp_path, shp_path.with_suffix(".shx")):
        assert struct.unpack_from(">i20xi", path.read_bytes()) == (
            9994,
            path.stat().st_size // 2,
        )


def test_time_analysis_writes_single_sorted_csv_matching_result(spark, store, tmp_path):
    result = run_job(
        spark, "time-analysis", store, *SPRING_DATE_RANGE, output=str(tmp_path)
    )
    header, *csv_rows = read_single_csv(tmp_path)
    assert header == ["common_name", "num_observations"]
    totals = [int(total) if total else -float("inf") for _, total in csv_rows]
    assert totals == sorted(totals, reverse=True)
    result_rows = [
        ["" if value is None else str(value) for value in r]
        for r in result.rows.collect()
    ]
    assert sorted(csv_rows) == sorted(result_rows)
    assert result.seconds > 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("parts", [1, 4])
def test_multi_partition_report_writes_requested_number_of_sorted_files(
    spark, tmp_path, parts
):
    write_csv_report(spark.range(1000), str(tmp_path), (F.desc("id"),), parts)
    files = [path.read_text().split() for path in list_data_files(tmp_path, ".csv")]
    assert [lines[0] for lines in files] == ["id"] * parts and (
        tmp_path / "_SUCCESS"
    ).exists()
    assert [int(line) for lines in files for line in lines[1:]] == list(
        range(999, -1, -1)
    )


def test_large_report_is_written_as_single_file(spark, tmp_path):
    write_csv_report(spark.range(10_000_001).selectExpr("1 AS n"), str(tmp_path))
    assert [path.stat().st_size for path in list_data_files(tmp_path, ".csv")] == [
        2 * 10_000_002
    ]


def test_empty_range_report_overwrites_output_and_reports_reason(
    spark, store, tmp_path
):
    bbox = ("-120", "34", "-118", "36")
    output = str(tmp_path)
    non_empty = run_job(
        spark, "range-report", store, *SPRING_DATE_RANGE, *bbox, output=output
    )
    assert len(read_single_csv(tmp_path)) - 1 == non_empty.rows_out > 0
    assert (
        non_empty.details["min_date"] == date(1975, 1, 1)
        and "nothing_matched" not in non_empty.details
    )
    empty = run_job(
        spark, "range-report", store, *reversed(SPRING_DATE_RANGE), *bbox, output=output
    )
    assert read_single_csv(tmp_path) == [
        ["x", "y", "global_unique_identifier", "observation_date"]
    ]
    assert empty.details["nothing_matched"] == ["the start date is after the end date"]


@pytest.mark.parametrize("day", ["'2015-03-04'", "TIMESTAMP '2015-03-04 10:00:00'"])
def test_time_analysis_accepts_inferred_types_and_uppercase_columns(
    spark, tmp_path, day
):
    spark.sql(
        f"""SELECT 1 x, 2 y, 'id' GLOBAL_UNIQUE_IDENTIFIER, 'species' CATEGORY, 'Wren' COMMON_NAME,
        'T' SCIENTIFIC_NAME, 7 OBSERVATION_COUNT, {day} OBSERVATION_DATE, '00501' ZIPCode"""
    ).write.parquet(f"{tmp_path}/store")
    result = run_job(
        spark,
        "time-analysis",
        f"{tmp_path}/store",
        *SPRING_DATE_RANGE,
        output=f"{tmp_path}/out",
    )
    assert result.rows.collect() == [("Wren", 7)]


@pytest.mark.parametrize(
    "arguments",
    [
        ("heat-map", "store"),
        ("time-analysis", "store", "02/21/2015"),
        ("time-analysis", "store", "2/21/2015", "05/22/2015"),
        ("range-report", "store", *SPRING_DATE_RANGE, "-120", "34", "east", "36"),
        ("zipcode-ratio", "store", "Mallard"),
    ],
)
def test_invalid_arguments_are_rejected_before_job_runs(arguments):
    with pytest.raises(ArgumentError):
        run_job(None, *arguments, output="unused")


@pytest.mark.parametrize(
    "output", ["data/store", "data/store/", "data", ".", "data/other/.."]
)
def test_output_path_cannot_overwrite_input(output):
    with pytest.raises(ArgumentError, match="would replace the input"):
        run_job(None, "time-analysis", "data/store", *SPRING_DATE_RANGE, output=output)


def test_chain_resumes_from_first_incomplete_job(
    spark, odd_dir, export_folder, layer_folder, tmp_path, monkeypatch
):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(
            runner.CORE_JOBS, "time-analysis", runner.Job(raise_interrupted, ())
        )
        run_chain(spark, export_folder, layer_folder, str(tmp_path))
    first_run_files = list_data_files(tmp_path / "prepare-data", ".parquet")
    report = run_chain(spark, export_folder, layer_folder, str(tmp_path)).collect()
    assert list_data_files(tmp_path / "prepare-data", ".parquet") == first_run_files

    lines = read_table_rows(odd_dir, "export_lines")
    stored_rows = [dict(zip(STORE_COLUMNS, row)) for row in expected_store(lines)]
    spring_rows = [
        row
        for row in stored_rows
        if "2015-02-21" <= str(row["observation_date"]) <= "2015-05-22"
    ]
    rows_out = {
        "zipcode-ratio": sum(
            zipcode in {r["zipcode"] for r in stored_rows}
            for zipcode, _ in REVISED_AREAS
        ),
        "time-analysis": len({row["common_name"] for row in spring_rows}),
        "range-report": sum(
            -120 <= row["x"] <= -118 and 34 <= row["y"] <= 36 for row in spring_rows
        ),
        "predict-category": sum(row["category"] in CATEGORIES for row in stored_rows),
    }
    prepare_counts = (
        "prepare-data",
        len(list(brute_force.parse_export_records(lines))),
        len(stored_rows),
    )
    downstream_counts = [
        (job, len(stored_rows), count) for job, count in rows_out.items()
    ]
    assert [row[:3] for row in report] == [prepare_counts, *downstream_counts]
    assert all(row.seconds > 0 for row in report)


def test_chain_restarts_after_completion_or_input_change(
    spark, export_folder, layer_folder, tmp_path, monkeypatch
):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    def run_and_get_first_row():
        return run_chain(
            spark, str(export_dir), layer_folder, str(tmp_path / "results")
        ).first()

    export_dir = shutil.copytree(export_folder, tmp_path / "exports")
    monkeypatch.setattr(
        runner, "CORE_JOBS", {"prepare-data": runner.JOBS["prepare-data"]}
    )
    first_run = run_and_get_first_row()
    second_run = run_and_get_first_row()
    assert (
        first_run.rows_in == second_run.rows_in
        and first_run.seconds != second_run.seconds
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(
            runner.CORE_JOBS, "time-analysis", runner.Job(raise_interrupted, ())
        )
        run_and_get_first_row()
    shutil.copy(export_dir / "clean.csv", export_dir / "new.csv")
    monkeypatch.setitem(runner.CORE_JOBS, "time-analysis", runner.JOBS["time-analysis"])
    assert run_and_get_first_row().rows_in == first_run.rows_in + 2


@pytest.mark.usefixtures("spark")
def test_cli_runs_jobs_and_queries(odd_dir, store, tmp_path: Path, capsys):
    bbox = ["-120", "34", "-118.5", "36"]
    assert (
        main(
            [
                "range-report",
                store,
                *SPRING_DATE_RANGE,
                *bbox,
                "--output",
                f"{tmp_path}/report",
            ]
        )
        == 0
    )
    assert (
        json.loads(capsys.readouterr().out)["rows_out"]
        == len(read_single_csv(tmp_path / "report")) - 1
    )
    options = ["--species", "Dodo", "--save", f"{tmp_path}/q"]
    assert main(["query", "zip_totals", odd_dir, *options]) == 0
    assert list_data_files(tmp_path / "q", ".parquet")
    assert main(["query", "zip_totals", f"{tmp_path}/nowhere"]) == 2
    assert "nowhere/observations.parquet does not exist" in capsys.readouterr().err
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)


@pytest.mark.parametrize(
    "arguments",
    [
        ["time-analysis", "store", "2/1/2015", "05/22/2015", "--output", "unused"],
        [
            "time-analysis",
            "store",
            *SPRING_DATE_RANGE,
            "--output",
            "unused",
            "--parts",
            "0",
        ],
        ["query", "no_such_query", "data"],
        ["query", "extent_stats", "data", "--max-zoom", "3"],
        ["query", "extent_stats", "data", "--species", "Mallard"],
        ["query", "extent_stats", "data", "--save", "data"],
    ],
)
def test_cli_reports_invalid_arguments(arguments, capsys):
    assert main(arguments) == 2
    assert capsys.readouterr().err.startswith("tallywing: ")
