"""Test that physical plans have the properties needed to scale to large, skewed data."""

import math
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallywing.catalog import QUERIES
from tallywing.jobs.range_report import filter_sightings
from tallywing.operators.ordering import top_k_per_group
from tallywing.parameters import DEFAULT_BOX, DEFAULT_DATES
from tallywing.plans.joins import BROADCAST_SETTING, lookup_join, target_rows_per_split
from tallywing.plans.staging import stage, staging_scope
from tallywing.sources.folders import OwnedFolder, get_working_folder
from tallywing.sources.layers import read_current_layer
from tallywing.sources.stores import read_store
from tallywing.sources.tables import read_observations, table_path
from tallywing.store.recode import reassign_zipcodes
from tests.support import layer, get_physical_plan


def test_date_and_bounding_box_filters_are_pushed_down(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    store = read_store(spark, table_path(small_dir, "observations"))
    plan = get_physical_plan(filter_sightings(store, DEFAULT_DATES, DEFAULT_BOX))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    for column in ("x", "y", "observation_date"):
        assert (
            f"GreaterThanOrEqual({column}," in pushed_filters
            and f"LessThanOrEqual({column}," in pushed_filters
        )
    assert "common_name" not in read_schema


@pytest.mark.parametrize(
    "name", ["zip_species_ratio", "zip_totals", "zip_ratio_change"]
)
def test_ratio_queries_use_one_scan_and_one_shuffle(spark, small_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_spatial_join_avoids_shuffling_points_and_python_udfs(spark, small_dir):
    plan = get_physical_plan(QUERIES["spatial_join_zip"](spark, small_dir))
    plan_above_scan = plan[
        : re.search("FileScan.*global_unique_identifier", plan).start()
    ]
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan
    assert not re.search("Python|Arrow|lambdafunction", plan)


def test_zipcode_reassignment_probes_index_once_without_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        reassign_zipcodes(
            read_observations(spark, odd_dir), read_current_layer(spark, odd_dir)
        )
    )
    assert plan.count("Join [_band") == 1 and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "row_count, piece", [(100, 1000), (10**7, 6250), (10**12, 2_000_000)]
)
def test_hot_key_split_size_is_bounded(row_count, piece):
    assert target_rows_per_split(row_count, task_count=200) == piece


def test_top_k_applies_partial_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    top_df = top_k_per_group(df, ["group"], [F.desc("id")], 2, "rank")
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial", get_physical_plan(top_df), re.DOTALL
    )
    assert sorted(row.id for row in top_df.collect()) == [96, 97, 98, 99]


def test_broadcast_decision_uses_in_memory_size_not_file_size(spark, configure):
    configure({BROADCAST_SETTING: "1000000"})
    df = spark.range(100)
    compressible = stage(df.withColumn("texts", F.array_repeat(F.lit("a" * 1000), 20)))
    assert "SortMergeJoin" in get_physical_plan(lookup_join(df, compressible, ["id"]))
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(df, compressible.select("id"), ["id"])
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffled_lookup_join_is_exact_and_splits_hot_keys_across_partitions(
    spark, how
):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 500)
    skewed_df = spark.range(0, 30_000, 1, 16).withColumn("key", key)
    lookup = stage(
        spark.range(600).select(
            (F.col("id") % 300).alias("key"), F.col("id").alias("v")
        )
    )
    joined = lookup_join(skewed_df, lookup, ["key"], how)
    expected = skewed_df.join(lookup.frame, "key", how)
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, expected.collect()))
    key_partitions = (
        joined.select("key", F.spark_partition_id().alias("task")).distinct().collect()
    )
    hot_key = None if how == "left_anti" else 0
    assert sum(row.key == hot_key for row in key_partitions) >= 4


def test_staged_tables_use_working_folder_and_are_deleted_on_scope_exit(spark):
    with staging_scope():
        staged = stage(spark.range(10), total=F.sum("id"))
        assert (staged.row_count, staged.figures) == (10, {"total": 45})
        folder = Path(urlparse(staged.frame.inputFiles()[0]).path).parent
        assert folder.parent.samefile(urlparse(get_working_folder(spark)).path)
    assert not folder.exists()


def test_working_folder_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_working_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_working_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_owned_folder_rejects_existing_path(spark, tmp_path: Path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
