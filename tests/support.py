"""Helpers for building small inputs and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallywing.functions.geometry import RINGS_TYPE
from tallywing.sources.tables import SCHEMAS, create_small_df, table_path
from tests import brute_force


def read_table_rows(data_dir, table):
    """Read a table's rows as dictionaries without using Spark."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def frame(spark, table, rows):
    """Create a DataFrame with the given table's schema, filling missing columns with null."""
    return create_small_df(spark, rows, SCHEMAS[table])


def shape_to_rings(shape):
    return shape and [
        [{"x": float(x), "y": float(y)} for x, y in ring] for ring in shape
    ]


def rings_to_shape(rings):
    return rings and [[(vertex["x"], vertex["y"]) for vertex in ring] for ring in rings]


def layer(spark, shapes):
    """Create a polygon layer DataFrame from a mapping of ZIP codes to shapes."""
    rows = [
        {"area_id": z, "zipcode": z, "rings": shape_to_rings(shape)}
        for z, shape in shapes.items()
    ]
    return create_small_df(
        spark, rows, f"area_id string, zipcode string, rings {RINGS_TYPE}"
    )


def read_shapes(data_dir):
    return {
        row["zcta5ce10"]: rings_to_shape(row["rings"])
        for row in read_table_rows(data_dir, "zip_areas")
    }


def read_revised_areas(data_dir):
    return list(
        brute_force.read_shapefile_areas(read_table_rows(data_dir, "zip_archives"))
    )


def read_geojson_features(directory):
    """Read newline-delimited GeoJSON features from an output directory."""
    files = list_data_files(directory, ".txt")
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


def records(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def to_tuples(table: pa.Table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


@cache
def _connect_duckdb(data_dir):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE TABLE {table} AS FROM '{table_path(data_dir, table)}'"
        )
    return connection


def run_sql(data_dir, statement) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in a data directory."""
    return _connect_duckdb(data_dir).sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two multisets of rows are equal, comparing floats within a tolerance."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
        ]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, statement):
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def list_data_files(directory, suffix):
    return sorted(Path(directory).glob(f"**/[!._]*{suffix}"))


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark):
    """Yield input and shuffle metrics for the jobs run in the block, populated only on exit."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(),
            rows_shuffled=stage.shuffleWriteRecords(),
            rows_fetched=stage.shuffleReadRecords(),
            bytes_shuffled=stage.shuffleWriteBytes(),
        )
