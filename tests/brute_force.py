"""Brute-force Python reference implementations of logic that is awkward to express in SQL."""

import csv
import io
import math
import re
import struct
import zipfile
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np

from tallywing.sources.exports import HEADER_LINE

ASCII_WHITESPACE = " \t\n\v\f\r"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def bird_count(text):
    if text is None or text == "X":
        return int(text == "X")
    if not re.fullmatch(DECIMAL_PATTERN, text.strip(ASCII_WHITESPACE)):
        return None
    count = int(Decimal(text))
    return count if -(2**31) <= count < 2**31 else None


def number(text):
    is_numeric = re.fullmatch(
        DECIMAL_PATTERN + "([eE][+-]?[0-9]+)?", (text or "").strip(ASCII_WHITESPACE)
    )
    return float(text) if is_numeric else None


def parse_iso_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def parse_export_records(lines):
    """Parse CSV export lines and yield the eight retained fields of each record."""
    for line in lines:
        text = line["line_text"]
        if text.strip(ASCII_WHITESPACE) and text != HEADER_LINE:
            fields = next(csv.reader([text], escapechar="\\"))
            f = [field or None for field in fields] + [None] * 13
            yield number(f[0]), number(f[1]), f[2], f[4], f[5], f[6], f[
                7
            ], parse_iso_date(f[9])


def build_expected_store(lines, areas):
    locate = make_locator(areas)
    return [
        (*record, code)
        for record in parse_export_records(lines)
        for code in locate(*record[:2])
    ]


def read_shapefile_areas(archives):
    """Yield (code, shape) records from zipped shapefiles, read sequentially without the index."""
    for archive in archives:
        with zipfile.ZipFile(io.BytesIO(archive["archive_bytes"])) as zip_file:
            members = {
                name[-3:].lower(): zip_file.read(name) for name in zip_file.namelist()
            }
        shp = members["shp"]
        dbf = members["dbf"]
        shp_offset = 108
        num_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
        code_offset = header_size + 1 + sum(dbf[48 : dbf.index(b"ZCTA5CE10") : 32])
        for start in range(
            code_offset, code_offset + num_records * record_size, record_size
        ):
            shape = None
            if shp[shp_offset]:
                num_parts, num_points = struct.unpack_from("<ii", shp, shp_offset + 36)
                values = struct.unpack_from(
                    f"<{num_parts}i{2 * num_points}d", shp, shp_offset + 44
                )
                vertices = list(zip(values[num_parts::2], values[num_parts + 1 :: 2]))
                shape = [
                    vertices[a:b]
                    for a, b in pairwise([*values[:num_parts], num_points])
                ]
            yield dbf[start : start + 5].decode(), shape
            shp_offset += 8 + 2 * int.from_bytes(
                shp[shp_offset - 4 : shp_offset], "big"
            )


def is_valid(row):
    return (
        None not in (row["x"], row["y"])
        and abs(row["x"]) <= 180
        and abs(row["y"]) <= 90
    )


def compute_ratios(rows, species="Mallard", key=lambda zipcode: zipcode):
    totals, species_totals = Counter(), Counter()
    for row in rows:
        if row["zipcode"] is not None:
            count = bird_count(row["observation_count"]) or 0
            totals[key(row["zipcode"])] += count
            species_totals[key(row["zipcode"])] += count * (
                row["common_name"] == species
            )
    return {
        code: species_totals[code] / total if total > 0 else 0.0
        for code, total in totals.items()
    }


def birds(rows):
    return sum(bird_count(row["observation_count"]) or 0 for row in rows)


def group_rows(rows, *columns):
    """Group rows by the given columns, skipping rows with a null in any of them."""
    groups = defaultdict(list)
    for row in rows:
        if None not in (key := tuple(row[column] for column in columns)):
            groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def edges(shape):
    return [edge for ring in shape for edge in pairwise(ring)]


def contains(shape, x, y):
    """Run an even-odd point-in-polygon test in exact arithmetic, including the boundary."""
    if (
        not shape
        or x is None
        or y is None
        or not (math.isfinite(x) and math.isfinite(y))
    ):
        return False
    crossings = 0
    for (x1, y1), (x2, y2) in edges(shape):
        if y1 == y2 == y and min(x1, x2) <= x <= max(x1, x2):
            return True
        if y1 != y2 and min(y1, y2) <= y <= max(y1, y2):
            t = (Fraction(y) - Fraction(y1)) / (Fraction(y2) - Fraction(y1))
            crossing_x = Fraction(x1) + t * (Fraction(x2) - Fraction(x1))
            if crossing_x == x:
                return True
            crossings += crossing_x > x and y < max(y1, y2)
    return crossings % 2 == 1


def make_locator(areas):
    """Return a function mapping a point to the sorted codes of the (code, shape) areas it is in."""
    areas_with_bounds = []
    for code, shape in areas:
        if shape:
            xs, ys = zip(*(point for ring in shape for point in ring))
            areas_with_bounds.append((min(xs), max(xs), min(ys), max(ys), code, shape))

    @cache
    def locate(x, y):
        if x is None or y is None:
            return []
        candidates = (
            area
            for w, e, s, n, *area in areas_with_bounds
            if w <= x <= e and s <= y <= n
        )
        return sorted(code for code, shape in candidates if contains(shape, x, y))

    return locate


def clockwise_area(ring):
    base_y = ring[0][1]
    return (
        math.fsum(
            (x2 - x1) * (y1 + y2 - 2 * base_y) for (x1, y1), (x2, y2) in pairwise(ring)
        )
        / 2
    )


def length(shape):
    return math.fsum(math.dist(*edge) for edge in edges(shape))


def segment_distance(point, start, end):
    p, a, b = (complex(*coords) for coords in (point, start, end))
    t = min(1, max(0, ((p - a) / (b - a)).real)) if a != b else 0
    return abs(p - a - t * (b - a))


def douglas_peucker(path, tolerance):
    """Count the interior vertices of a path that Douglas-Peucker simplification retains."""
    distances = [segment_distance(point, path[0], path[-1]) for point in path]
    if max(distances) <= tolerance:
        return 0
    split = distances.index(max(distances))
    return 1 + sum(
        douglas_peucker(part, tolerance) for part in (path[: split + 1], path[split:])
    )


def neighbours(shapes):
    codes_by_vertex = defaultdict(set)
    adjacency = defaultdict(set)
    for code, shape in shapes.items():
        for point, _ in edges(shape):
            codes_by_vertex[point].add(code)
    for codes in codes_by_vertex.values():
        for code in codes:
            adjacency[code] |= codes - {code}
    return adjacency


def find_components(nodes, adjacency):
    """Map each node to the smallest node in its connected component."""
    labels, nodes = {}, set(nodes)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) in nodes and node not in labels:
                labels[node] = root
                stack += adjacency[node]
    return labels


def density_clusters(weights, radius, min_weight):
    points = list(weights)
    xs, ys = np.array(points).T
    neighbourhoods = {
        (x, y): [
            points[i]
            for i in np.flatnonzero((xs - x) ** 2 + (ys - y) ** 2 <= radius**2)
        ]
        for x, y in points
    }
    core_points = [
        p for p in weights if sum(weights[q] for q in neighbourhoods[p]) >= min_weight
    ]
    labels = find_components(core_points, neighbourhoods)
    for point, weight in weights.items():
        label = min(
            (labels[q] for q in neighbourhoods[point] if q in labels),
            default=(None, None),
        )
        yield *point, weight, point in labels, *label


def compute_convex_hull(points):
    """Return the convex hull as a closed clockwise ring, using gift wrapping in exact arithmetic."""
    exact_points = sorted({(Fraction(x), Fraction(y)) for x, y in points})
    ring = [exact_points[0]]
    while len(ring) == 1 or ring[-1] != ring[0]:
        (x, y), best = ring[-1], exact_points[0]
        for candidate in exact_points:
            cross = (best[0] - x) * (candidate[1] - y) - (best[1] - y) * (
                candidate[0] - x
            )
            if cross > 0 or (
                cross == 0 and math.dist(candidate, (x, y)) > math.dist(best, (x, y))
            ):
                best = candidate
        ring.append(best)
    return [(float(x), float(y)) for x, y in ring]


def overlap(shape_a, shape_b):
    """Return the intersection area of two shapes, summed over slabs in which no edges cross."""
    slab_bounds = {y for shape in (shape_a, shape_b) for ring in shape for _, y in ring}
    for (x1, y1), (x2, y2) in edges(shape_a):
        for (x3, y3), (x4, y4) in edges(shape_b):
            if determinant := (x2 - x1) * (y4 - y3) - (y2 - y1) * (x4 - x3):
                t = ((x3 - x1) * (y4 - y3) - (y3 - y1) * (x4 - x3)) / determinant
                y = y1 + t * (y2 - y1)
                if 0 < t < 1 and min(y3, y4) < y < max(y3, y4):
                    slab_bounds.add(y)

    def get_scanline_intervals(shape, y):
        crossing_edges = [(a, b) for a, b in edges(shape) if (a[1] > y) != (b[1] > y)]
        xs = sorted(
            x1 + (x2 - x1) * (y - y1) / (y2 - y1)
            for (x1, y1), (x2, y2) in crossing_edges
        )
        return list(zip(xs[::2], xs[1::2]))

    area = 0.0
    for low, high in pairwise(sorted(slab_bounds)):
        intervals_a, intervals_b = (
            get_scanline_intervals(shape, (low + high) / 2)
            for shape in (shape_a, shape_b)
        )
        width = sum(
            max(0, min(b, d) - max(a, c))
            for a, b in intervals_a
            for c, d in intervals_b
        )
        area += width * (high - low)
    return area


def murmur3(data, seed=42):
    """Return the signed 32-bit MurmurHash3 (x86) of a byte string."""

    def rotate_left(value, bits):
        value &= 0xFFFFFFFF
        return (value << bits | value >> (32 - bits)) & 0xFFFFFFFF

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15) * 0x1B873593
            & 0xFFFFFFFF
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & 0xFFFFFFFF
    return state - 2**32 * (state >= 2**31)


def tokens(name):
    if not name:
        return [""]
    normalized = name.lower().rstrip(ASCII_WHITESPACE)
    return re.split(f"[{ASCII_WHITESPACE}]", normalized) if normalized else []
