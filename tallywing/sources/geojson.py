"""GeoJSON (RFC 7946) built by native expressions and written as one feature per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.functions.geometry import ring_area_sql, ring_contains_sql


def _ring_coordinates_sql(ring: str) -> str:
    """SQL for a ring's coordinates, in the opposite direction, as GeoJSON wants them."""
    return f"transform(reverse({ring}), vertex -> array(vertex.x, vertex.y))"


def _feature_json(kind: str, coordinates: str, properties: list[str]) -> Column:
    feature = F.expr(f"""named_struct(
        'type', 'Feature',
        'properties', struct({", ".join(properties)}),
        'geometry', named_struct('type', '{kind}', 'coordinates', {coordinates}))""")
    return F.to_json(feature, {"ignoreNullFields": "false"})


def with_polygon_feature(layer: DataFrame, properties: list[str]) -> DataFrame:
    """Add ``polygon_count``, ``hole_count`` and a MultiPolygon ``feature`` made from ``rings``.

    A layer lists its rings loosely; GeoJSON wants each hole under its own outer ring, which is the
    smallest one around it. Rings of a dissolved shape may touch at a vertex, so a hole is placed by
    the middle of an edge.
    """
    measured = f"""transform(rings, (ring, number) -> named_struct(
        'area', {ring_area_sql("ring")}, 'number', number, 'ring', ring,
        'x', (ring[0].x + ring[1].x) / 2, 'y', (ring[0].y + ring[1].y) / 2))"""
    around = f"filter(shells, shell -> {ring_contains_sql('shell.ring', 'hole.x', 'hole.y')})"
    holes = f"""transform(filter(measured, one -> one.area <= 0),
        hole -> named_struct('owner', array_min({around}).number, 'ring', hole.ring))"""
    polygons = f"""transform(shells, shell -> transform(
        array(shell.ring) || filter(holes, hole -> hole.owner = shell.number).ring,
        ring -> {_ring_coordinates_sql("ring")}))"""
    return (
        layer.withColumn("measured", F.expr(measured))
        .withColumn("shells", F.expr("filter(measured, one -> one.area > 0)"))
        .withColumn("holes", F.expr(holes))
        .select(
            *layer.columns,
            F.array_size("shells").alias("polygon_count"),
            F.array_size("holes").alias("hole_count"),
            _feature_json("MultiPolygon", polygons, properties).alias("feature"),
        )
    )


def outline_feature(ring: str, properties: list[str]) -> Column:
    """A feature for one clockwise ring, which may have shrunk to a line or a point."""
    positions = _ring_coordinates_sql(ring)
    corners = F.size(ring) - 1
    return (
        F.when(corners == 1, _feature_json("Point", f"{positions}[0]", properties))
        .when(
            corners == 2,
            _feature_json("LineString", f"slice({positions}, 1, 2)", properties),
        )
        .otherwise(_feature_json("Polygon", f"array({positions})", properties))
    )


def write_features(features: DataFrame, folder: str) -> None:
    """Write the ``feature`` column in parallel, in place of earlier output."""
    features.select("feature").write.mode("overwrite").text(folder)
