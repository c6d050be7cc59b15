"""Tests for a new installation, which has boundaries and saved requests but no sightings yet."""

import pyarrow.parquet as pq
import pytest

from tallywing.catalog import QUERIES
from tallywing.sources.tables import SCHEMAS, table_path

FIXED_TABLES = ("zip_areas", "zip_archives", "report_requests")
MODEL_DEPENDENT_QUERIES = ("category_model_metrics", "stream_category_scoring")


@pytest.fixture(scope="module")
def empty_dir(odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        rows = pq.read_table(table_path(odd_dir, table))
        pq.write_table(
            rows if table in FIXED_TABLES else rows[:0], table_path(output_dir, table)
        )
    return str(output_dir)


@pytest.mark.parametrize("name", MODEL_DEPENDENT_QUERIES)
def test_training_without_sightings_raises_clear_error(spark, empty_dir, name):
    with pytest.raises(ValueError, match="no rows to learn from"):
        QUERIES[name](spark, empty_dir)
