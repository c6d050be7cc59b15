"""Geometry functions implemented as Spark expressions.

A shape is an array of rings, and a ring is a closed array of ``(x, y)`` vertices (last = first).
Outer rings run clockwise and holes counter-clockwise. ``x`` is longitude and ``y`` latitude;
measurements are planar unless the function name says otherwise.

Functions with an ``_sql`` suffix return SQL strings for use inside SQL lambda expressions.
"""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywing.parameters import BoundingBox

EARTH_RADIUS_KM = 6371.0088
WORLD_BOUNDS = BoundingBox(-180.0, -90.0, 180.0, 90.0)
RINGS_TYPE = "array<array<struct<x:double,y:double>>>"


def is_valid_point(x: str = "x", y: str = "y") -> Column:
    """Check whether the coordinates are within the valid longitude and latitude ranges."""
    return WORLD_BOUNDS.contains(x, y)


def squared_norm(components: Iterable[Column]) -> Column:
    """Return the squared Euclidean norm of a vector of any dimension."""
    return reduce(add, (F.pow(component, 2) for component in components))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def shape_bounds(rings: str) -> dict[str, Column]:
    """Return the bounding box of a shape as ``min_x``, ``min_y``, ``max_x`` and ``max_y``."""
    return {
        f"{bound}_{axis}": F.expr(f"array_{bound}(flatten({rings}).{axis})")
        for bound in ("min", "max")
        for axis in "xy"
    }


def ring_edges_sql(ring: str) -> str:
    """Build SQL for a ring's edges as an ordered array of ``(x1, y1, x2, y2)`` structs."""
    num_edges = f"greatest(array_size({ring}) - 1, 0)"
    slices = ", ".join(
        f"slice({ring}.{axis}, {start}, {num_edges})"
        for start in (1, 2)
        for axis in "xy"
    )
    return f"CAST(arrays_zip({slices}) AS array<struct<x1:double,y1:double,x2:double,y2:double>>)"


def _sum_over_edges_sql(ring: str, term: str) -> str:
    return f"aggregate({ring_edges_sql(ring)}, 0D, (total, e) -> total + {term})"


def ring_area_sql(ring: str) -> str:
    """Build SQL for a ring's signed area: positive for an outer ring, negative for a hole."""
    # Measure heights relative to the first vertex to preserve precision for very small rings.
    heights = f"(e.y1 - {ring}[0].y) + (e.y2 - {ring}[0].y)"
    return _sum_over_edges_sql(ring, f"(e.x2 - e.x1) * ({heights}) / 2")


def ring_contains_sql(ring: str, x: str, y: str) -> str:
    """Build a ray-casting point-in-ring predicate. The point must not lie on the boundary."""
    is_left = f"(e.x2 - e.x1) * ({y} - e.y1) > (e.y2 - e.y1) * ({x} - e.x1)"
    crosses_eastward_ray = (
        f"(e.y1 > {y}) != (e.y2 > {y}) AND ({is_left}) = (e.y2 > e.y1)"
    )
    return f"{_sum_over_edges_sql(ring, f'int({crosses_eastward_ray})')} % 2 = 1"


def shape_area(rings: str) -> Column:
    """Return the area of a shape in square degrees, excluding holes."""
    return F.expr(
        f"aggregate({rings}, 0D, (size, one) -> size + {ring_area_sql('one')})"
    )


def shape_perimeter(rings: str) -> Column:
    """Return the total length of all rings of a shape."""
    ring_length = _sum_over_edges_sql("one", "hypot(e.x2 - e.x1, e.y2 - e.y1)")
    return F.expr(f"aggregate({rings}, 0D, (length, one) -> length + {ring_length})")


def great_circle_km(x1: str, y1: str, x2: str, y2: str) -> Column:
    """Return the haversine distance in km between two points, given their column names."""
    lat_term, lon_term = (
        f"pow(sin(radians({b} - {a}) / 2), 2)" for a, b in ((y1, y2), (x1, x2))
    )
    haversine = f"{lat_term} + cos(radians({y1})) * cos(radians({y2})) * {lon_term}"
    return F.expr(f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least(1, {haversine})))")


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in km."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(chord > 2, 1.0).otherwise(chord / 2))


def unit_vector(x: str = "x", y: str = "y") -> list[Column]:
    """Convert a point to a 3D unit vector, avoiding edge cases at the antimeridian and poles."""
    longitude, latitude = F.radians(x), F.radians(y)
    return [
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    ]


def mercator_x(x: Column) -> Column:
    """Project longitude to normalized Web Mercator x, from 0 (west edge) to 1 (east edge)."""
    return (x + 180) / 360


def mercator_y(y: Column) -> Column:
    """Project latitude to normalized Web Mercator y, from 0 (top edge) to 1 (bottom edge)."""
    latitude = F.radians(y)
    return (1 - F.log(F.tan(latitude) + 1 / F.cos(latitude)) / math.pi) / 2
