"""Tests for map outputs that cannot be expressed in SQL, checked against brute-force geometry."""

import json
import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tallywing.maps.grids import map_point_sample, sample_points_per_cell
from tallywing.maps.layers import (
    simplify_zip_layer,
    zip_prefix_ratio_layer,
    zip_ratio_geojson_export,
)
from tallywing.maps.tiles import PALETTE, TILE_PIXELS, choropleth_image_tiles
from tallywing.sources.tables import IDENTIFIER, read_observations
from tests import brute_force
from tests.support import (
    rings_to_shape,
    list_data_files,
    read_geojson_features,
    records,
    read_shapes,
)

TOLERANCE = 0.005


def extract_polygons(feature):
    """Return a MultiPolygon's polygons, with rings reversed to the shapefile winding order."""
    assert (feature["type"], feature["geometry"]["type"]) == ("Feature", "MultiPolygon")
    coordinates = feature["geometry"]["coordinates"]
    return [
        [list(map(tuple, reversed(ring))) for ring in polygon]
        for polygon in coordinates
    ]


def test_geojson_export_preserves_vertices_and_nests_holes(
    spark, data_dir, sightings, tmp_path
):
    rows = zip_ratio_geojson_export(spark, data_dir, output=str(tmp_path)).collect()
    shapes = read_shapes(data_dir)
    ratios = brute_force.compute_ratios(sightings)
    features_by_zip = {
        feature["properties"]["zipcode"]: feature
        for feature in read_geojson_features(tmp_path)
    }
    assert (
        sorted(row.zipcode for row in rows)
        == sorted(features_by_zip)
        == sorted(shapes.keys() & ratios)
    )
    for row in rows:
        assert json.loads(row.feature) == features_by_zip[row.zipcode]
        assert (
            row.ratio
            == features_by_zip[row.zipcode]["properties"]["ratio"]
            == ratios[row.zipcode]
        )
        polygons = extract_polygons(features_by_zip[row.zipcode])
        rings = [ring for polygon in polygons for ring in polygon]
        assert sorted(rings) == sorted(shapes[row.zipcode])
        assert (row.polygon_count, row.hole_count) == (
            len(polygons),
            len(rings) - len(polygons),
        )
        for shell, *holes in polygons:
            assert brute_force.clockwise_area(shell) > 0
            for hole in holes:
                enclosing_shells = (
                    p[0] for p in polygons if brute_force.contains(p[:1], *hole[0])
                )
                assert shell == min(enclosing_shells, key=brute_force.clockwise_area)


def test_zip_prefix_features_match_reported_area_and_perimeter(
    spark, data_dir, tmp_path
):
    rows = zip_prefix_ratio_layer(spark, data_dir, output=str(tmp_path)).collect()
    features_by_prefix = {
        feature["properties"]["zip_prefix"]: feature
        for feature in read_geojson_features(tmp_path)
    }
    assert len(features_by_prefix) == len(rows)
    for row in rows:
        rings = [
            ring
            for polygon in extract_polygons(features_by_prefix[row.zip_prefix])
            for ring in polygon
        ]
        assert sum(map(brute_force.clockwise_area, rings)) == pytest.approx(
            row.planar_area
        )
        assert brute_force.length(rings) == pytest.approx(row.outline_length)
        assert features_by_prefix[row.zip_prefix]["properties"]["ratio"] == row.ratio


def split_ring(ring, split_vertices):
    """Split a closed ring into the paths between consecutive split vertices."""
    indices = [
        index for index, point in enumerate(ring[:-1]) if point in split_vertices
    ] or [0]
    doubled_ring = ring[:-1] + ring
    return [
        doubled_ring[a : b + 1]
        for a, b in pairwise([*indices, indices[0] + len(ring) - 1])
    ]


def test_simplification_respects_tolerance_vertex_budget_and_shared_borders(
    spark, data_dir
):
    shapes = read_shapes(data_dir)
    rows = records(simplify_zip_layer(spark, data_dir))
    assert sorted(row["zipcode"] for row in rows) == sorted(shapes)
    adjacency = defaultdict(set)
    for a, b in (
        edge for shape in shapes.values() for edge in brute_force.edges(shape)
    ):
        adjacency[a].add(b)
        adjacency[b].add(a)
    junctions = {
        point for point, neighbours in adjacency.items() if len(neighbours) > 2
    }
    retained_vertices = {
        point for row in rows for ring in rings_to_shape(row["rings"]) for point in ring
    }
    assert junctions <= retained_vertices

    vertex_count = reference_vertex_count = 0
    for row in rows:
        original_shape = shapes[row["zipcode"]]
        simplified_shape = rings_to_shape(row["rings"])
        assert (row["ring_count"], row["vertices_before"]) == (
            len(original_shape),
            sum(map(len, original_shape)),
        )
        for original_ring, ring in zip(original_shape, simplified_shape, strict=True):
            assert ring[:-1] == [
                point for point in original_ring[:-1] if point in retained_vertices
            ]
            assert ring[0] == ring[-1] and len(set(ring)) >= 3
            replaced_paths = split_ring(original_ring, retained_vertices)
            assert not any(
                brute_force.douglas_peucker(path, TOLERANCE) for path in replaced_paths
            )
            arcs = split_ring(original_ring, junctions)
            reference_vertex_count += 1 + sum(
                1 + brute_force.douglas_peucker(arc, TOLERANCE) for arc in arcs
            )
            vertex_count += len(ring)
    assert vertex_count <= 1.25 * reference_vertex_count


def decode_png_pixels(png):
    start = png.index(b"IDAT") + 4
    scanlines = zlib.decompress(
        png[start : start + int.from_bytes(png[start - 8 : start - 4], "big")]
    )
    return [
        scanlines[n + 1 : n + 1 + TILE_PIXELS]
        for n in range(0, len(scanlines), TILE_PIXELS + 1)
    ]


def pixel_to_lon_lat(tile, column, row):
    normalized_x, normalized_y = (
        (tile_index + (pixel + 0.5) / TILE_PIXELS) / 2**tile.zoom
        for tile_index, pixel in ((tile.tile_x, column), (tile.tile_y, row))
    )
    return 360 * normalized_x - 180, math.degrees(
        math.atan(math.sinh(math.pi * (1 - 2 * normalized_y)))
    )


def test_choropleth_tiles_colour_each_area_by_ratio(
    spark, data_dir, sightings, tmp_path
):
    tiles = choropleth_image_tiles(
        spark, data_dir, max_zoom=7, output=str(tmp_path)
    ).collect()
    assert len(list_data_files(tmp_path, ".png")) == len(tiles)
    assert {tile.zoom for tile in tiles} == set(range(8))
    no_data_entry, absent_entry, *ratio_classes = json.loads(
        (tmp_path / "legend.json").read_text()
    )
    locate = brute_force.make_locator(read_shapes(data_dir).items())
    ratios = brute_force.compute_ratios(sightings)
    background_colour, outline_colour = PALETTE[:2]

    def expected_colour(tile, column, row):
        zipcodes = locate(*pixel_to_lon_lat(tile, column, row))
        neighbour_zipcodes = (
            locate(*pixel_to_lon_lat(tile, column + dx, row + 1 - dx)) for dx in (0, 1)
        )
        if tile.zoom >= 6 and any(
            other_zipcodes != zipcodes for other_zipcodes in neighbour_zipcodes
        ):
            return outline_colour
        if not zipcodes:
            return background_colour
        if (ratio := ratios.get(zipcodes[0])) is None or ratio <= 0:
            return (no_data_entry if ratio is None else absent_entry)["colour"]
        return next(
            entry["colour"] for entry in ratio_classes if ratio <= entry["up_to"]
        )

    rng = random.Random(1)
    for tile in tiles:
        pixels = decode_png_pixels(
            (tmp_path / f"{tile.zoom}/{tile.tile_x}/{tile.tile_y}.png").read_bytes()
        )
        for column, row in (rng.choices(range(TILE_PIXELS), k=2) for _ in range(60)):
            assert PALETTE[pixels[row][column]] == expected_colour(tile, column, row)


def test_per_cell_sample_is_unbiased_and_deterministic(spark, data_dir, sightings):
    points_by_cell = defaultdict(set)
    for row in filter(brute_force.is_valid, sightings):
        cell = math.floor(8 * row["x"]), math.floor(8 * row["y"])
        points_by_cell[cell].add((row[IDENTIFIER], row["x"], row["y"]))
    sample = map_point_sample(spark, data_dir).collect()
    assert len(set(sample)) == len(sample) and all(
        row[:3] in points_by_cell[row[3:5]] for row in sample
    )
    expected = {
        (*cell, len(points)): min(20, len(points))
        for cell, points in points_by_cell.items()
    }
    assert Counter(row[3:] for row in sample) == expected

    ranks = {
        p: (i + 0.5) / len(points)
        for points in points_by_cell.values()
        for i, p in enumerate(sorted(points))
    }
    sampled_ranks = [ranks[row[:3]] for row in sample if row.cell_sightings > 20]
    assert abs(sum(sampled_ranks) - len(sampled_ranks) / 2) <= 4 * math.sqrt(
        len(sampled_ranks) / 12
    )
    repartitioned_df = read_observations(spark, data_dir).repartition(5)
    assert set(sample_points_per_cell(repartitioned_df).collect()) == set(sample)
