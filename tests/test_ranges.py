"""Test species ranges, clustering, gap filling and overlays against pure-Python references."""

import math
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tallywing.ecology.ranges import (
    compute_range_hulls,
    sighting_clusters,
    species_range_hulls,
    species_range_patches,
)
from tallywing.geography.crosswalk import zip_edition_crosswalk
from tallywing.geography.neighbourhood import zip_ratio_gap_fill
from tallywing.parameters import DEFAULT_DATES, DateRange
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_geojson_features,
    frame,
    read_revised_areas,
    read_shapes,
    work_done,
)


def test_range_hulls_match_brute_force_and_are_written_as_geojson(
    spark, data_dir, sightings, tmp_path
):
    expected = []
    valid_rows = filter(brute_force.is_valid, sightings)
    for name, rows in brute_force.group_rows(valid_rows, "common_name").items():
        points = {(row["x"], row["y"]) for row in rows}
        cells = {(math.floor(32 * x), math.floor(32 * y)) for x, y in points}
        ring = brute_force.compute_convex_hull(points)
        area_and_perimeter = brute_force.clockwise_area(ring), brute_force.length(
            [ring]
        )
        expected.append((name, len(points), len(cells), *area_and_perimeter))
    assert_same_rows(
        species_range_hulls(spark, data_dir, str(tmp_path)).collect(), expected
    )
    written = [
        tuple(feature["properties"].values())
        for feature in read_geojson_features(tmp_path)
    ]
    assert_same_rows(written, expected)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_hulls_ignore_duplicates_null_names_and_invalid_coordinates(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda _: F.lit(0))
    points_by_name = {
        "triangle": [(-0.0, -0.0), (0.0, 0.0), (3.0, 0.0), (0.0, 4.0), (0.01, 0.01)]
        * 2,
        "": [(1.0, 1.0), (1.0, 1.0), (None, 1.0)],
        "nowhere": [(math.nan, 0.0), (181.0, 0.0), (0.0, None)],
        None: [(5.0, 5.0)],
    }
    rows = [
        {"common_name": name, "x": x, "y": y}
        for name in points_by_name
        for x, y in points_by_name[name]
    ]
    hulls = compute_range_hulls(frame(spark, "observations", rows))
    expected = [("triangle", 4, 3, 6.0, 12.0), ("", 1, 1, 0.0, 0.0)]
    assert_same_rows(hulls.drop("ring").collect(), expected)
    assert "-0.0" not in str(hulls.select("ring").collect())
    assert compute_range_hulls(frame(spark, "observations", [])).collect() == []


def test_hull_points_are_shuffled_without_names_and_fetched_once(spark):
    row_count, row_id = 20_000, F.col("id")
    # Use hashes as synthetic names so that they do not compress.
    name = F.sha2((row_id % 199).cast("string"), 512).alias("common_name")
    df = spark.range(row_count, numPartitions=2).select(
        name, (row_id / row_count).alias("x")
    )
    with work_done(spark) as metrics:
        compute_range_hulls(df.withColumn("y", F.col("x"))).collect()
    assert metrics["rows_fetched"] == metrics["rows_shuffled"] > row_count
    assert metrics["bytes_shuffled"] < 60 * row_count


def test_patches_are_connected_components_of_each_range(spark, data_dir, sightings):
    shapes, expected = read_shapes(data_dir), []
    neighbours = brute_force.neighbours(shapes)
    for name, rows in brute_force.group_rows(sightings, "common_name").items():
        patches = brute_force.find_components(
            {row["zipcode"] for row in rows} & set(shapes), neighbours
        )
        patch_ids = list(patches.values())
        expected += [
            (name, code, patch, patch_ids.count(patch))
            for code, patch in patches.items()
        ]
    assert_same_rows(species_range_patches(spark, data_dir).collect(), expected)


def test_sighting_clusters_match_brute_force_density_clusters(
    spark, data_dir, sightings
):
    species_rows = filter(
        brute_force.is_valid,
        brute_force.group_rows(sightings, "common_name")["Mallard"],
    )
    weights = {
        point: len(rows)
        for point, rows in brute_force.group_rows(species_rows, "x", "y").items()
    }
    expected = brute_force.density_clusters(weights, 1 / 64, 5)
    assert_same_rows(sighting_clusters(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    "dates", [DEFAULT_DATES, DateRange(date(2015, 3, 1), date(2015, 3, 2))]
)
def test_gap_fill_propagates_ratios_from_observed_areas(
    spark, data_dir, sightings, dates
):
    shapes = read_shapes(data_dir)
    by_day = brute_force.group_rows(sightings, "observation_date")
    rows_in_range = [
        row
        for day, rows in by_day.items()
        if dates.start <= day <= dates.end
        for row in rows
    ]
    neighbours, filled, step = brute_force.neighbours(shapes), {}, 0
    frontier = {
        code: ratio
        for code, ratio in brute_force.compute_ratios(rows_in_range).items()
        if code in shapes
    }
    while frontier:
        filled |= {code: (step, ratio) for code, ratio in frontier.items()}
        filled_neighbours = {
            code: neighbours[code] & filled.keys() for code in shapes.keys() - filled
        }
        frontier = {
            code: fmean(filled[n][1] for n in sources)
            for code, sources in filled_neighbours.items()
            if sources
        }
        step += 1
    expected = [(code, *filled.get(code, (None, None))) for code in shapes]
    assert_same_rows(
        zip_ratio_gap_fill(spark, data_dir, dates=dates).collect(), expected
    )


def test_crosswalk_overlap_shares_match_brute_force(spark, data_dir):
    def compute_area(shape):
        return sum(map(brute_force.clockwise_area, shape))

    def compute_bbox(shape):
        return [
            (min(axis), max(axis))
            for axis in zip(*(point for ring in shape for point in ring))
        ]

    old, new = read_shapes(data_dir), {}
    for code, shape in read_revised_areas(data_dir):
        if shape:
            new.setdefault(code, []).extend(shape)
    rows = zip_edition_crosswalk(spark, data_dir).collect()
    for zipcode_rows in brute_force.group_rows(rows, "old_zipcode").values():
        assert sum(row.old_share for row in zipcode_rows) <= 1 + 1e-9

    # The brute-force overlap is quadratic in vertex count, so sample about 60 of the simpler areas.
    simple_codes = [
        code for code, shape in sorted(old.items()) if sum(map(len, shape)) < 100
    ]
    sampled_codes = simple_codes[:: len(simple_codes) // 60 + 1]
    new_bboxes = {z: compute_bbox(s) for z, s in new.items()}
    expected = []
    for code in sampled_codes:
        old_bbox = compute_bbox(old[code])
        for new_code, new_bbox in new_bboxes.items():
            if all(a < d and c < b for (a, b), (c, d) in zip(old_bbox, new_bbox)):
                overlap = brute_force.overlap(old[code], new[new_code])
                shares = (
                    overlap / compute_area(shape)
                    for shape in (old[code], new[new_code])
                )
                expected.append((code, new_code, *shares))
    actual = [row for row in rows if row.old_zipcode in sampled_codes]
    assert_same_rows(actual, [row for row in expected if row[2] >= 0.001])
