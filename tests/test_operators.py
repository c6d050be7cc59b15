"""Test the distributed operators against brute-force references on edge-case inputs."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, pairwise, product

import pytest
from pyspark.sql import functions as F

from tallywing.geography.crosswalk import build_crosswalk
from tallywing.operators import matrix_products
from tallywing.operators.components import connected_components, star_components
from tallywing.operators.density_clusters import cluster_by_density
from tallywing.operators.dissolve import dissolve
from tallywing.operators.heavy_hitters import find_heavy_hitters
from tallywing.operators.hulls import compute_convex_hulls
from tallywing.operators.matrix_products import (
    count_cooccurrences,
    find_cosine_neighbours,
)
from tallywing.operators.nearest import find_nearest_candidates
from tallywing.operators.ordering import with_row_number
from tallywing.operators.overlay import compute_overlap_areas
from tallywing.operators.spreading import propagate_means
from tallywing.plans.staging import stage
from tallywing.sources.tables import create_small_df
from tests import brute_force
from tests.odd_tables import EDGE_CASE_POINTS, SHAPES, square
from tests.support import rings_to_shape, assert_same_rows, layer, records


def table(spark, rows, schema):
    names = [column.split()[0] for column in schema.split(", ")]
    return create_small_df(spark, [dict(zip(names, row)) for row in rows], schema)


def make_star_ring(rng, x, y, num_vertices):
    """Build a star-shaped clockwise ring on a 0.25 grid, so many test points lie on its boundary."""
    by_angle = {}
    for dx, dy in [(1, 0), (0, 1), (-1, 0), (0, -1)]:
        by_angle[math.atan2(dy, dx)] = (x + dx / 2, y + dy / 2)
    while len(by_angle) < num_vertices:
        dx = rng.randint(-12, 12)
        dy = rng.randint(-12, 12)
        if divisor := math.gcd(dx, dy):
            by_angle[math.atan2(dy // divisor, dx // divisor)] = (
                x + dx / 4,
                y + dy / 4,
            )
    ring = [point for _, point in sorted(by_angle.items(), reverse=True)]
    return ring + ring[:1]


def make_rectilinear_ring(rng):
    """Build a clockwise ring of horizontal and vertical edges, some of them collinear."""

    def make_steps(sign):
        heights = {n: sign * rng.randint(1, 4) / 2 for n in range(-8, 8)}
        return [(x / 2, y) for n, y in heights.items() for x in (n, n + 1)]

    top, bottom = make_steps(1), make_steps(-1)
    return top + bottom[::-1] + top[:1]


def make_edge_case_areas_and_points(scale):
    rng = random.Random(1)
    shapes = {
        f"s{n}": [make_star_ring(rng, n % 3 - 1, n % 2, 5 + 9 * n)] for n in range(6)
    }
    shapes |= SHAPES | {"steps": [make_rectilinear_ring(rng)]}
    points = [(x / 4, y / 4) for x, y in product(range(-18, 19), repeat=2)]
    points += [(rng.uniform(-4, 4), rng.uniform(-4, 4)) for _ in range(500)]

    def scale_points(coords):
        return [(x * scale, y * scale) for x, y in coords]

    shapes = {code: list(map(scale_points, shape)) for code, shape in shapes.items()}
    return shapes | {"none": None}, scale_points(points) + EDGE_CASE_POINTS


def make_points_df(spark, points):
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    return table(spark, rows, "number int, x double, y double")


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_nearest_candidates_are_pruned_and_include_nearest_neighbour(spark, block_rows):
    rng = random.Random(2)
    stddevs = [1e-6, 0.1, 10]
    items = {(rng.gauss(0, s), rng.gauss(0, s)) for s in stddevs for _ in range(1500)}
    queries = [
        (rng.gauss(0, s), rng.gauss(0, s)) for s in [*stddevs, 100] for _ in range(50)
    ]
    staged_queries, staged_items = (
        stage(table(spark, points, "x double, y double")) for points in (queries, items)
    )
    candidates = find_nearest_candidates(
        staged_queries, "xy", staged_items, ["xy"], block_rows=block_rows
    )
    candidates_by_query = defaultdict(list)
    for row in records(candidates):
        candidates_by_query[row["x"], row["y"]].append(
            (row["item"]["x"], row["item"]["y"])
        )
    for query in queries:
        assert (
            min(items, key=lambda item: math.dist(item, query))
            in candidates_by_query[query]
        )
    assert sum(map(len, candidates_by_query.values())) < len(queries) * len(items) / 10


@pytest.mark.usefixtures("as_if_large")
def test_nearest_segment_search_handles_skewed_and_missing_groups(spark):
    rng = random.Random(10)
    names = ["huge"] * 9000 + [f"tiny {i}" for i in range(40)]
    starts = [(name, rng.gauss(0, 1), rng.gauss(0, 1)) for name in names]
    segments = [
        (n, x, y, x + rng.gauss(0, 0.1) * rng.choice([0, 1, 9]), y)
        for n, x, y in starts
    ]
    query_groups = ["huge"] * 100 + names[-40:] + ["missing"]
    queries = [(name, rng.gauss(0, 2), rng.gauss(0, 2)) for name in query_groups]
    candidates = find_nearest_candidates(
        stage(table(spark, queries, "name string, x double, y double")),
        ["x", "y"],
        stage(
            table(
                spark,
                segments,
                "name string, x1 double, y1 double, x2 double, y2 double",
            )
        ),
        [["x1", "y1"], ["x2", "y2"]],
        group="name",
        block_rows=2000,
    )

    def min_distance(name, *point):
        group_segments = (segment[1:] for segment in segments if segment[0] == name)
        return min(
            (brute_force.segment_distance(point, s[:2], s[2:]) for s in group_segments),
            default=None,
        )

    nearest = candidates.groupBy("name", "x", "y").min("distance").collect()
    assert_same_rows(nearest, [(*query, min_distance(*query)) for query in queries])


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_handles_long_chains_across_blocks(spark):
    nodes = random.Random(3).sample(range(4096), 600)
    edges = [edge for start in (0, 400, 598) for edge in pairwise(nodes[start:][:198])]
    block_key_fns = [
        lambda node, bits=bits: F.shiftright(node, bits) for bits in (6, 9, 12)
    ]
    staged = stage(table(spark, edges, "a bigint, b bigint"))
    labels = connected_components(staged, block_key_fns, edges_per_task=10).frame
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    assert dict(labels.collect()) == brute_force.find_components(
        list(adjacency), adjacency
    )


@pytest.mark.usefixtures("as_if_large")
def test_star_components_handles_hub_chain_and_isolated_node(spark):
    chain = random.Random(11).sample(range(5000, 6000), 200)
    edges = [*((2999, n) for n in range(2999)), *pairwise(chain), (7000, 7000), (3, 3)]
    expected = (
        dict.fromkeys(range(3000), 0) | dict.fromkeys(chain, min(chain)) | {7000: 7000}
    )
    assert (
        dict(star_components(table(spark, edges, "a int, b int")).frame.collect())
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_in_groups_spanning_partitions(spark):
    df = spark.range(900).selectExpr("id", "id >= 100 AS large")
    numbered_rows = (
        with_row_number(df, ["id"], "number", within=["large"]).orderBy("id").collect()
    )
    assert [row.number for row in numbered_rows] == [*range(100), *range(800)]


@pytest.mark.parametrize("bridged", [False, True])
def test_dense_cells_merge_only_when_a_pair_is_within_radius(spark, bridged):
    rng = random.Random(4)
    # Two dense diagonal lines slightly more than the radius apart, plus scattered points.
    lines = [
        (t + gap, -t + gap)
        for gap in (0.0, 0.71)
        for t in (n / 1200 for n in range(400))
    ]
    bridge = [(0.2 + 0.004, -0.2 + 0.004)] * bridged
    scattered = [(rng.uniform(3, 18), rng.uniform(-8, 8)) for _ in range(250)]
    chain = [(float(x), 30.0) for x in range(-170, 170)]
    weights = {point: rng.choice([1, 1, 2]) for point in lines + bridge + scattered}
    weights |= dict.fromkeys(chain, 2)
    rows = [(*point, weight) for point, weight in weights.items()]
    points = table(spark, rows, "x double, y double, weight bigint")
    clusters = [tuple(row) for row in cluster_by_density(points, 1.0, 5).collect()]
    assert_same_rows(clusters, brute_force.density_clusters(weights, 1.0, 5))
    assert len({row[4:] for row in clusters if row[:2] in set(lines)}) == (
        1 if bridged else 2
    )


@pytest.mark.usefixtures("as_if_large")
def test_hulls_merge_across_batches_and_handle_degenerate_input(spark):
    rng = random.Random(5)
    groups = {
        "cloud": [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(2000)],
        "lattice": [(float(x), float(y)) for x, y in product(range(9), repeat=2)] * 2,
        "line": [(float(n), 2.0 * n) for n in range(20)],
        "upright": [(1.0, float(n)) for n in range(5)],
        "point": [(3.0, 4.0)] * 70,
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    rng.shuffle(rows)
    hulls = compute_convex_hulls(
        table(spark, rows, "name string, x double, y double"), "name"
    )
    actual = {row["name"]: rings_to_shape([row["ring"]])[0] for row in records(hulls)}
    assert actual == {
        name: brute_force.compute_convex_hull(points) for name, points in groups.items()
    }


@pytest.mark.usefixtures("as_if_large")
def test_cooccurrence_counts_are_exact_when_large_sets_are_chunked(spark):
    rng = random.Random(6)
    names = [f"n{i}" for i in range(40)] + ["", "\uffee", "\U0001f426"]
    item_sets = [
        (rng.sample(names, size), rng.randint(1, 3))
        for size in [0, 1, 2, 5, 8, 43] * 60
    ]
    expected = Counter()
    for items, weight in item_sets:
        expected.update(
            dict.fromkeys(combinations_with_replacement(sorted(items), 2), weight)
        )
    counts = count_cooccurrences(
        table(spark, item_sets, "items array<string>, weight bigint"), 4
    )
    assert {(a, b): count for a, b, count in counts.collect()} == expected


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_cosine_neighbours_are_independent_of_block_size(
    spark, block_rows, monkeypatch
):
    monkeypatch.setattr(matrix_products, "_FEATURES_PER_STEP", 4)
    rng = random.Random(7)
    vectors = {
        f"k{n:02}": {feature: rng.randint(1, 2) for feature in rng.sample("abcde", 2)}
        for n in range(30)
    } | {"loner": {"z": 1}}
    expected = []
    for key, vector in vectors.items():
        similarities = {
            other: sum(
                value * vector.get(feature, 0)
                for feature, value in other_vector.items()
            )
            / (math.hypot(*vector.values()) * math.hypot(*other_vector.values()))
            for other, other_vector in vectors.items()
            if other != key and vector.keys() & other_vector.keys()
        }
        top_k = sorted(
            similarities, key=lambda other: (-round(similarities[other], 9), other)
        )[:3]
        expected += [
            (key, rank, other, similarities[other])
            for rank, other in enumerate(top_k, 1)
        ]
    rows = [
        (key, *entry) for key, vector in vectors.items() for entry in vector.items()
    ]
    entries = table(spark, rows, "key string, feature string, value bigint")
    assert_same_rows(find_cosine_neighbours(entries, 3, block_rows).collect(), expected)


def test_cosine_neighbours_prunes_blocks_that_cannot_improve_top_k(spark, monkeypatch):
    tiles = []
    original_fn = matrix_products.promising_tiles

    def record_tiles(*args):
        tiles.extend(original_fn(*args).collect())
        return original_fn(*args)

    monkeypatch.setattr(matrix_products, "promising_tiles", record_tiles)
    rows = [
        (f"k{n:02}", *entry)
        for n in range(40)
        for entry in [(f"f{n // 8}", 9), ("all", 1)]
    ]
    entries = table(spark, rows, "key string, feature string, value bigint")
    neighbours = (
        find_cosine_neighbours(entries, 2, block_rows=4).where("key = 'k15'").collect()
    )
    assert sorted(row.other for row in neighbours) == ["k08", "k09"]
    assert sorted(tiles) == [(block, block + 1) for block in range(0, 10, 2)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("order", ["sorted", "reversed", "shuffled"])
def test_heavy_hitter_error_bounds_hold_for_any_input_order(spark, order):
    key_counts = {0: 3000, 1: 200, 2: 199, 3: 149, 4: 20} | dict.fromkeys(
        range(5, 6437), 1
    )
    keys = sorted(Counter(key_counts).elements(), reverse=order == "reversed")
    if order == "shuffled":
        random.Random(8).shuffle(keys)
    df = table(spark, [(key,) for key in keys], "key bigint").coalesce(2)
    actual = {
        row.key: row for row in find_heavy_hitters(df, ["key"], 0.02, 0.005).collect()
    }
    assert {0, 1} <= actual.keys() <= {0, 1, 2}
    for key, row in actual.items():
        assert (
            row.total_rows == 10_000 and 0 <= key_counts[key] - row.row_estimate <= 50
        )


def test_overlap_areas_are_exact_for_crossing_nested_equal_and_touching_shapes(spark):
    rng = random.Random(9)
    left = {f"a{n}": [make_star_ring(rng, n, 0, 12)] for n in range(3)} | SHAPES
    right = (
        {f"b{n}": [make_star_ring(rng, 0.1, n, 15)] for n in range(3)}
        | SHAPES
        | {"c": [make_rectilinear_ring(rng)]}
    )
    overlaps = compute_overlap_areas(layer(spark, left), layer(spark, right)).collect()
    actual = {(a, b): area for a, b, area, *_ in overlaps}
    for a, b in product(left, right):
        expected = brute_force.overlap(left[a], right[b])
        assert actual.get((a, b), 0.0) == pytest.approx(expected, abs=1e-11), (a, b)


def test_crosswalk_does_not_double_count_overlapping_records_of_a_zipcode(spark):
    rng = random.Random(12)
    shape_b1 = [make_star_ring(rng, 20, 0, 14)]
    shape_b2 = [make_star_ring(rng, 20.6, 0.3, 17)]
    squares = {
        "a 1": [square(0, 0, 2)],
        "a 2": [square(1, 0, 2)],
        "a 3": [square(1, 0, 2)],
    }
    new = layer(
        spark,
        squares
        | {"a 4": None, "b 1": shape_b1, "b 2": shape_b2, "c 1": [square(0, 0, 1)]},
    )
    old = layer(spark, {"x": [square(0.5, 0, 2)], "y": [square(15, -5, 10)]})
    crosswalk = build_crosswalk(
        old, new.withColumn("zipcode", F.substring_index("zipcode", " ", 1))
    )
    union_area = sum(
        map(brute_force.clockwise_area, shape_b1 + shape_b2)
    ) - brute_force.overlap(shape_b1, shape_b2)
    expected = [
        ("x", "a", 1.0, 4 / 6),
        ("x", "c", 0.125, 0.5),
        ("y", "b", union_area / 100, 1.0),
    ]
    assert_same_rows(crosswalk.collect(), expected)


def test_dissolve_preserves_holes_and_separates_polygons_touching_at_a_corner(spark):
    districts = {
        "frame": [cell for cell in product(range(3), repeat=2) if cell != (1, 1)],
        "checkers": [(0, 1), (1, 0), (2, 1), (1, 2)],
        "pinched": [
            cell for cell in product(range(3), repeat=2) if cell not in ((1, 1), (2, 2))
        ],
    }
    shapes = {
        f"{name} {cell}": [square(*cell, 1)]
        for name in districts
        for cell in districts[name]
    }
    areas = layer(spark, shapes).withColumn(
        "district", F.substring_index("zipcode", " ", 1)
    )
    ring_areas = {
        row["district"]: sorted(
            map(brute_force.clockwise_area, rings_to_shape(row["rings"]))
        )
        for row in records(dissolve(areas, "district"))
    }
    assert ring_areas == {
        "frame": [-1, 9],
        "checkers": [1, 1, 1, 1],
        "pinched": [-1, 8],
    }


def test_propagate_means_fills_long_chain_and_averages_at_midpoint(spark):
    seeds = {0: 1.0, 22: 3.0}
    chain = [
        (n, [m for m in (n - 1, n + 1) if 0 <= m <= 22], seeds.get(n))
        for n in range(23)
    ]
    nodes = table(
        spark, [*chain, (99, [], None)], "node int, neighbours array<int>, value double"
    )
    filled = {
        row.node: (row.step, row.value) for row in propagate_means(nodes).collect()
    }
    expected = {n: (n, 1.0) for n in range(11)} | {22 - n: (n, 3.0) for n in range(11)}
    assert filled == expected | {11: (11, 2.0), 99: (None, None)}
