"""Species range analyses: size, fragmentation, year-over-year change and hotspots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywing.functions.counts import is_species
from tallywing.functions.geometry import is_valid_point, shape_perimeter, shape_area
from tallywing.operators.components import connected_components_by_block
from tallywing.operators.density_clusters import cluster_by_density
from tallywing.operators.hulls import compute_convex_hulls
from tallywing.operators.topology import build_adjacency_lists
from tallywing.parameters import DEFAULT_DATES, DEFAULT_SPECIES, DateRange
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import StagedTable, stage
from tallywing.sources.folders import resolve_output_folder
from tallywing.sources.geojson import outline_feature, write_features
from tallywing.sources.layers import read_current_layer
from tallywing.sources.tables import read_observations

_CELLS_PER_DEGREE = 32
_AREA_EPSILON = 1e-10


def compute_range_change(observations: DataFrame, dates: DateRange) -> DataFrame:
    """Count the ZIP codes each species retained, gained and lost versus the same dates a year earlier.

    Only ZIP codes with observations in both periods are compared, since the others were not
    surveyed in at least one period.
    """
    periods = {"earlier": dates.year_before().contains(), "later": dates.contains()}
    earlier = F.col("earlier")
    later = F.col("later")
    zip_window = Window.partitionBy("zipcode")
    return (
        observations.where(
            F.col("zipcode").isNotNull() & (periods["earlier"] | periods["later"])
        )
        .groupBy("zipcode", "common_name")
        .agg(
            *(
                F.bool_or(in_period).alias(period)
                for period, in_period in periods.items()
            )
        )
        .withColumn(
            "comparable",
            F.bool_or(earlier).over(zip_window) & F.bool_or(later).over(zip_window),
        )
        .where(F.col("comparable") & F.col("common_name").isNotNull())
        .groupBy("common_name")
        .agg(
            F.count_if(earlier & later).alias("kept_zips"),
            F.count_if(~earlier).alias("gained_zips"),
            F.count_if(~later).alias("lost_zips"),
        )
    )


def compute_range_hulls(observations: DataFrame) -> DataFrame:
    """Compute each species' convex hull, its area and perimeter, and distinct point and cell counts.

    Duplicate points do not affect a hull, so hulls are aggregated directly from the scanned rows.
    Only the counts need to shuffle the points, and they can use a compact key instead of the name.
    """
    valid_observations = observations.where(
        is_valid_point() & F.col("common_name").isNotNull()
    )
    # Adding zero normalizes -0.0 to 0.0, so that a vertex is always serialized the same way.
    points = valid_observations.select(
        "common_name", *((F.col(axis) + 0.0).alias(axis) for axis in "xy")
    )
    hulls = stage(compute_convex_hulls(points, "common_name"))
    join_key = _build_name_key(hulls)
    distinct_points = points.select(join_key.alias("key"), "x", "y").distinct()
    occupancy = (
        distinct_points.groupBy(
            "key", *(F.floor(F.col(axis) * _CELLS_PER_DEGREE) for axis in "xy")
        )
        .count()
        .groupBy("key")
        .agg(F.sum("count").alias("point_count"), F.count("*").alias("occupied_cells"))
    )
    ranges = occupancy.join(hulls.frame.withColumn("key", join_key), "key")
    area = shape_area("array(ring)")
    return ranges.select(
        "common_name", "point_count", "occupied_cells", "ring"
    ).withColumns(
        {
            "hull_area": F.when(area < _AREA_EPSILON, 0.0).otherwise(area),
            "hull_perimeter": shape_perimeter("array(ring)"),
        }
    )


def _build_name_key(hulls: StagedTable) -> Column:
    """Return the hash of ``common_name``, or the name itself if ``hulls`` has a hash collision."""
    name_hash = F.xxhash64("common_name")
    is_unique = hulls.frame.select(name_hash).distinct().count() == hulls.row_count
    return name_hash if is_unique else F.col("common_name")


def label_range_patches(observations: DataFrame, areas: DataFrame) -> DataFrame:
    """Label each species' occupied ZIP areas with their connected component (patch).

    Each species' graph is a subgraph of the layer's adjacency graph, so its size is bounded
    regardless of the number of observations.
    """
    valid_observations = observations.where(
        F.col("common_name").isNotNull() & F.col("zipcode").isNotNull()
    )
    occupied_zips = valid_observations.select("common_name", "zipcode").distinct()
    self_and_neighbours = F.explode(F.array_append("neighbours", F.col("zipcode")))
    edges = (
        lookup_join(occupied_zips, stage(build_adjacency_lists(areas)), ["zipcode"])
        .select(
            "common_name", F.col("zipcode").alias("a"), self_and_neighbours.alias("b")
        )
        .where(F.col("a") <= F.col("b"))
        .join(
            occupied_zips.withColumnRenamed("zipcode", "b"),
            ["common_name", "b"],
            "left_semi",
        )
    )
    patches = connected_components_by_block(edges, "common_name").toDF(
        "common_name", "zipcode", "patch_code"
    )
    patch_window = Window.partitionBy("common_name", "patch_code")
    return patches.withColumn("patch_size", F.count("*").over(patch_window))


def cluster_sighting_locations(
    observations: DataFrame, species: str, radius: float = 1 / 64, min_rows: int = 5
) -> DataFrame:
    """Cluster a species' points where at least ``min_rows`` observations lie within ``radius``."""
    species_observations = observations.where(is_valid_point() & is_species(species))
    points = species_observations.groupBy("x", "y").agg(F.count("*").alias("weight"))
    return cluster_by_density(points, radius, min_rows).withColumnRenamed(
        "weight", "row_count"
    )


def species_range_change(
    spark: SparkSession, data_dir: str, dates: DateRange = DEFAULT_DATES
) -> DataFrame:
    """Count the ZIP codes each species retained, gained and lost year over year."""
    return compute_range_change(read_observations(spark, data_dir), dates)


def species_range_hulls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure each species' range by convex hull and grid cells, and write the hulls as GeoJSON."""
    hulls = stage(compute_range_hulls(read_observations(spark, data_dir))).frame
    metrics = hulls.drop("ring")
    features = hulls.select(outline_feature("ring", metrics.columns).alias("feature"))
    write_features(features, resolve_output_folder(spark, output, "range-outlines"))
    return metrics


def species_range_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each species' range into connected patches of ZIP areas to measure fragmentation."""
    return label_range_patches(
        read_observations(spark, data_dir), read_current_layer(spark, data_dir)
    )


def sighting_clusters(
    spark: SparkSession, data_dir: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Find dense clusters of one species' observations, regardless of ZIP boundaries."""
    return cluster_sighting_locations(read_observations(spark, data_dir), species)
