"""Test shapefile I/O and versioned tables."""

import zipfile
from pathlib import Path

import pytest
from tallywing.parameters import ArgumentError
from tallywing.plans.staging import stage
from tallywing.sources import shapefile_writer
from tallywing.sources.buckets import ROWS_PER_BUCKET_SETTING, BucketedTable
from tallywing.sources.layers import read_published_layer
from tallywing.sources.shapefile_writer import write_shapefile
from tallywing.sources.stores import read_store
from tallywing.sources.tables import read_table
from tallywing.sources.versions import VersionedFolder
from tests.odd_tables import square
from tests.support import list_data_files, frame


def test_oversized_shapefile_is_rejected_unless_split_into_parts(
    spark, odd_dir, tmp_path, monkeypatch
):
    areas = read_table(spark, odd_dir, "zip_areas")
    folder = str(tmp_path)
    write_shapefile(areas, folder)
    (shp_path,) = list_data_files(tmp_path, ".shp")
    monkeypatch.setattr(shapefile_writer, "_MOST_BYTES", shp_path.stat().st_size - 1)
    with pytest.raises(ArgumentError, match="more parts"):
        write_shapefile(areas, folder)
    assert (
        shp_path.exists() and write_shapefile(areas, folder, parts=4) == areas.count()
    )


def test_reading_layer_from_folder_without_shapefiles_raises(spark, export_folder):
    with pytest.raises(ArgumentError, match="no shapefile"):
        read_published_layer(spark, export_folder)


def test_version_is_visible_only_after_commit(spark, tmp_path, stopped_before_commit):
    folder = VersionedFolder(spark, tmp_path)

    def write_version(row_count):
        with folder.revise() as revision:
            revision.append("log", spark.range(row_count))
            revision.replace("last", spark.range(row_count))

    def read_state():
        return folder.latest(), *(
            folder.read(t, "id bigint").count() for t in ("last", "log")
        )

    assert read_state() == (-1, 0, 0)
    write_version(3)
    with stopped_before_commit():
        write_version(100)
    assert read_state() == (0, 3, 3)
    write_version(5)
    assert read_state() == (1, 5, 8)
    with pytest.raises(ArgumentError, match="no store of sightings"):
        read_store(spark, str(tmp_path))


def test_cleanup_removes_only_snapshots_from_current_run(spark, tmp_path):
    previous_run = VersionedFolder(spark, tmp_path)
    current_run = VersionedFolder(spark, tmp_path)
    for folder in [previous_run] * 2 + [current_run] * 12:
        with folder.revise() as revision:
            revision.replace("last", spark.range(0, 1, 1, 1))
    versions = sorted(tmp_path.iterdir())
    assert [
        n for n, version in enumerate(versions) if not (version / "last").exists()
    ] == [2, 3]
    assert sorted(map(Path, current_run.superseded(9))) == [
        path / "last" for path in versions[1:5]
    ]


def test_bucketed_table_adds_buckets_and_upserts_by_nullable_key(
    spark, tmp_path, configure
):
    def upsert(values):
        staged = stage(
            spark.createDataFrame(list(values.items()), "key int, value string")
        )
        table = BucketedTable(
            VersionedFolder(spark, tmp_path), "t", staged.frame.schema, ["key"]
        )
        selection = table.select(staged.frame)
        with table.versions.revise() as revision:
            selection.replace(revision, staged)
        return (
            len(selection.hit),
            len(selection.spare),
            sorted(table.read().collect(), key=str),
        )

    configure({ROWS_PER_BUCKET_SETTING: "25"})
    bulk_values = dict.fromkeys([None, *range(97)], "old")
    upsert({None: "first", 500: "first"})
    upsert(bulk_values)
    matched_count, untouched_count, rows = upsert({None: "new"})
    assert (matched_count, untouched_count, len(rows)) == (1, 3, 99)
    assert dict(rows) == bulk_values | {None: "new", 500: "first"}
