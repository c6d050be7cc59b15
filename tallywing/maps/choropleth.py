"""Choropleth data for species shares: colour classes, legend ranges and a raster of values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywing.operators.trapezoids import side_at, trapezoids
from tallywing.parameters import DEFAULT_SPECIES
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage
from tallywing.reports.shares import compute_all_species_shares, compute_zip_ratios
from tallywing.sources.layers import read_current_layer
from tallywing.sources.tables import read_observations

CLASS_COUNT = 5


def assign_quantile_classes(observations: DataFrame) -> DataFrame:
    """Bucket each species' ZIP codes into quantile classes by share, keeping ties in one class.

    Each window partition holds at most one row per ZIP code.
    """
    species_window = Window.partitionBy("common_name")
    zero_based_rank = F.rank().over(species_window.orderBy("ratio")) - 1
    colour_class = 1 + F.floor(
        CLASS_COUNT * zero_based_rank / F.count("*").over(species_window)
    )
    class_window = Window.partitionBy("common_name", "colour_class")
    return (
        compute_all_species_shares(observations)
        .where(F.col("common_name").isNotNull() & (F.col("ratio") > 0))
        .select(
            "common_name",
            "zipcode",
            "ratio",
            colour_class.cast("int").alias("colour_class"),
        )
        .withColumn("class_min", F.min("ratio").over(class_window))
        .withColumn("class_max", F.max("ratio").over(class_window))
    )


def rasterize(areas: DataFrame, pixels_per_degree: int = 64) -> DataFrame:
    """Return each pixel whose centre lies in an area, with the smallest matching ``zipcode``.

    Areas are decomposed into trapezoids and filled by scanline, so no spatial lookup is needed.
    """

    def explode_pixels(
        df: DataFrame, axis: str, low: Column, high: Column
    ) -> DataFrame:
        pixel_range = F.sequence(
            *(F.floor(bound * pixels_per_degree).cast("int") for bound in (low, high))
        )
        centre = (F.col(f"pixel_{axis}") + 0.5) / pixels_per_degree
        exploded = df.withColumn(f"pixel_{axis}", F.explode(pixel_range)).withColumn(
            axis, centre
        )
        return exploded.where(F.col(axis).between(low, high))

    scanlines = explode_pixels(
        trapezoids(areas, "zipcode"), "y", F.col("south"), F.col("north")
    )
    west = side_at("west", "y")
    east = side_at("east", "y")
    pixels = explode_pixels(scanlines.repartition("pixel_y"), "x", west, east)
    return pixels.groupBy("pixel_x", "pixel_y").agg(F.min("zipcode").alias("zipcode"))


def choropleth_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five quantile colour classes and their legend ranges for each species' share map."""
    return assign_quantile_classes(read_observations(spark, data_dir))


def choropleth_raster(
    spark: SparkSession, data_dir: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Rasterize one species' share map at 64 pixels per degree."""
    ratios = stage(compute_zip_ratios(read_observations(spark, data_dir), species))
    pixels = rasterize(read_current_layer(spark, data_dir))
    return lookup_join(pixels, ratios, ["zipcode"], "left").select(
        *pixels.columns, "ratio"
    )
