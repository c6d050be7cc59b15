"""Vector map layers: GeoJSON species shares, dissolved districts and simplified boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.geometry import shape_perimeter, shape_area
from tallywing.operators.dissolve import dissolve
from tallywing.operators.simplify import simplify_layer
from tallywing.parameters import DEFAULT_SPECIES
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage
from tallywing.reports.shares import compute_species_share, compute_zip_ratios
from tallywing.reports.summaries import zip_prefix
from tallywing.sources.folders import resolve_output_folder
from tallywing.sources.geojson import with_polygon_feature, write_features
from tallywing.sources.layers import read_current_layer
from tallywing.sources.tables import read_observations


def share_features(
    observations: DataFrame, areas: DataFrame, species: str
) -> DataFrame:
    """Build a GeoJSON ``feature`` with the species' share for each area that has observations."""
    joined = lookup_join(
        areas, stage(compute_zip_ratios(observations, species)), ["zipcode"]
    )
    layer = joined.select("zipcode", "ratio", "rings")
    return with_polygon_feature(layer, ["zipcode", "ratio"]).drop("rings")


def build_district_layer(
    observations: DataFrame, areas: DataFrame, species: str
) -> DataFrame:
    """Return the dissolved ``rings``, area, perimeter and species share per three-digit prefix."""
    prefix = zip_prefix().alias("zip_prefix")
    district_areas = areas.select(prefix, "rings")
    return (
        district_areas.groupBy("zip_prefix")
        .agg(F.count("*").alias("area_count"))
        .join(dissolve(district_areas, "zip_prefix"), "zip_prefix")
        .join(
            compute_species_share(observations, species, prefix), "zip_prefix", "left"
        )
        .select(
            "zip_prefix",
            "area_count",
            shape_area("rings").alias("planar_area"),
            shape_perimeter("rings").alias("outline_length"),
            "ratio",
            "rings",
        )
    )


def build_simplified_layer(areas: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return each area's simplified rings along with its original ring and vertex counts."""
    original_counts = areas.select(
        "area_id",
        "zipcode",
        F.size("rings").alias("ring_count"),
        F.size(F.flatten("rings")).alias("vertices_before"),
    )
    return original_counts.join(simplify_layer(areas, tolerance), "area_id").drop(
        "area_id"
    )


def zip_ratio_geojson_export(
    spark: SparkSession,
    data_dir: str,
    species: str = DEFAULT_SPECIES,
    output: str | None = None,
) -> DataFrame:
    """Write one species' share per ZIP area as GeoJSON, one feature per line."""
    observations = read_observations(spark, data_dir)
    areas = read_current_layer(spark, data_dir)
    features = stage(share_features(observations, areas, species)).frame
    write_features(features, resolve_output_folder(spark, output, "share-features"))
    return features


def zip_prefix_ratio_layer(
    spark: SparkSession,
    data_dir: str,
    species: str = DEFAULT_SPECIES,
    output: str | None = None,
) -> DataFrame:
    """Dissolve ZIP areas into three-digit districts and write one species' share as GeoJSON."""
    observations = read_observations(spark, data_dir)
    areas = read_current_layer(spark, data_dir)
    districts = stage(build_district_layer(observations, areas, species)).frame
    features = with_polygon_feature(districts, ["zip_prefix", "ratio"])
    write_features(features, resolve_output_folder(spark, output, "district-features"))
    return districts.drop("rings")


def simplify_zip_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify ZIP boundaries for display without introducing gaps between adjacent areas."""
    return build_simplified_layer(read_current_layer(spark, data_dir))
