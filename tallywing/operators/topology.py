"""Edge extraction and adjacency for polygon layers.

Neighbouring areas are expected to have the same vertices along a shared border.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.geometry import ring_edges_sql


def explode_edges(areas: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ring edge, with ``keep_cols`` and the endpoints ``x1, y1, x2, y2``."""
    rings = areas.select(*keep_cols, F.explode("rings").alias("ring"))
    return rings.selectExpr(*keep_cols, f"inline({ring_edges_sql('ring')})")


def build_adjacency_lists(areas: DataFrame) -> DataFrame:
    """Return each ``zipcode`` with its ``neighbours``, the other areas that share a vertex with it."""
    vertex_zipcodes = (
        areas.select("zipcode", F.inline(F.flatten("rings")))
        .groupBy("x", "y")
        .agg(F.sort_array(F.collect_set("zipcode")).alias("codes"))
        .select("codes")
        .distinct()
    )
    adjacent_zipcodes = F.flatten(F.collect_list("codes"))
    return (
        vertex_zipcodes.withColumn("zipcode", F.explode("codes"))
        .groupBy("zipcode")
        .agg(F.array_except(adjacent_zipcodes, F.array("zipcode")).alias("neighbours"))
    )
