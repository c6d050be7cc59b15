"""Summary reports on the observation store: extent, rollup totals and coverage gaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.counts import sum_columns
from tallywing.reports.shares import filter_with_zipcode
from tallywing.sources.layers import read_current_layer
from tallywing.sources.tables import read_observations


def zip_prefix() -> Column:
    """Return the three-digit ZIP code prefix."""
    return F.substring("zipcode", 1, 3)


def extent_aggregates() -> list[Column]:
    """Return aggregates for the min and max coordinates and dates, and the row count."""
    columns = {"x": "x", "y": "y", "date": "observation_date"}
    min_max_aggs = [
        agg_func(column).alias(f"{prefix}_{name}")
        for name, column in columns.items()
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    return [*min_max_aggs, F.count("*").alias("row_count")]


def rollup_by_area_and_year(observations: DataFrame) -> DataFrame:
    """Roll up rows, birds and distinct species by ZIP code, prefix and overall, yearly and all-time.

    Observations are pre-aggregated by ZIP code, year and common name. Only those rows are exploded
    into the six grouping sets, and they retain the names needed for an exact distinct count.
    """
    sum_aggs = sum_columns("row_count", "birds")
    preaggregated_df = (
        filter_with_zipcode(observations.where(F.col("observation_date").isNotNull()))
        .groupBy("zipcode", F.year("observation_date").alias("year"), "common_name")
        .agg(F.count("*").alias("row_count"), F.sum("birds").alias("birds"))
    )
    levels = {"zip": F.col("zipcode"), "prefix": zip_prefix(), "all": F.lit("all")}
    area_by_level = F.map_from_arrays(F.lit(list(levels)), F.array(*levels.values()))
    group_keys = ["area_level", "area_code", "observation_year"]
    return (
        preaggregated_df.select(
            "*", F.explode(area_by_level).alias("area_level", "area_code")
        )
        .withColumn("observation_year", F.explode(F.array("year", F.lit(None))))
        .groupBy(*group_keys, "common_name")
        .agg(*sum_aggs)
        .groupBy(*group_keys)
        .agg(*sum_aggs, F.count("common_name").alias("name_count"))
    )


def compute_coverage_by_zip(observations: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute survey effort and bird density for every ZIP code in the observations or the layer."""
    zip_stats_df = (
        filter_with_zipcode(observations)
        .groupBy("zipcode", "observation_date")
        .agg(F.count("*").alias("rows"), F.sum("birds").alias("birds"))
        .groupBy("zipcode")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("birds").alias("birds"),
            F.count("observation_date").alias("days"),
            F.max("observation_date").alias("last_date"),
        )
    )
    status = (
        F.when(F.col("area_id").isNull(), "no_boundary")
        .when(F.col("rows") == 0, "unvisited")
        .otherwise("mapped")
    )
    density = F.when(F.col("aland10") > 0, F.col("birds") / (F.col("aland10") / 1e6))
    return (
        zip_stats_df.join(areas, "zipcode", "full")
        .fillna(0, ["rows", "birds", "days"])
        .select(
            "zipcode",
            status.alias("status"),
            F.col("rows").alias("row_count"),
            F.col("days").alias("survey_days"),
            "last_date",
            density.alias("birds_per_km2"),
        )
    )


def extent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and the spatial and temporal extent of the observations."""
    return read_observations(spark, data_dir).agg(*extent_aggregates())


def zip_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up observations, birds and species by ZIP code, prefix and overall, yearly and all-time."""
    return rollup_by_area_and_year(read_observations(spark, data_dir))


def zip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report survey effort per ZIP code, including unvisited areas and codes with no boundary."""
    return compute_coverage_by_zip(
        read_observations(spark, data_dir), read_current_layer(spark, data_dir)
    )
