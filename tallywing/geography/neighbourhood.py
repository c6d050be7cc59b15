"""Hotspot detection and imputation of species ratios across neighbouring ZIP areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.operators.spreading import propagate_means
from tallywing.operators.topology import build_adjacency_lists
from tallywing.parameters import DEFAULT_DATES, DEFAULT_SPECIES, DateRange
from tallywing.plans.staging import stage
from tallywing.reports.shares import compute_zip_ratios
from tallywing.sources.layers import read_current_layer
from tallywing.sources.stores import filter_by_date_range
from tallywing.sources.tables import read_observations


def compute_hotspot_scores(ratios: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* score of each area over itself and its neighbours.

    Areas without a ratio are excluded, both from the output and as neighbours.
    """
    staged = stage(
        ratios.join(build_adjacency_lists(areas), "zipcode"),
        mean=F.avg("ratio"),
        deviation=F.when(F.min("ratio") < F.max("ratio"), F.stddev_pop("ratio")),
    )
    n, k = staged.row_count, F.count("*")
    mean, stddev = (F.lit(staged.figures[name]) for name in ("mean", "deviation"))
    std_error = stddev * F.sqrt(F.try_divide(k * (n - k), F.lit(n - 1)))
    # Adjacency is symmetric, so exploding emits an area's ratio to every group it belongs to.
    centre = F.explode(F.array_append("neighbours", F.col("zipcode")))
    return (
        staged.frame.withColumn("centre", centre)
        .groupBy(F.col("centre").alias("zipcode"))
        .agg(
            F.max(F.when(F.col("centre") == F.col("zipcode"), F.col("ratio"))).alias(
                "ratio"
            ),
            k.cast("int").alias("group_size"),
            F.try_divide(F.sum("ratio") - k * mean, std_error).alias("z_score"),
        )
        .where(F.col("ratio").isNotNull())
    )


def impute_missing_ratios(ratios: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each area's observed or imputed ratio and the iteration in which it was filled."""
    nodes = build_adjacency_lists(areas).join(ratios, "zipcode", "left")
    imputed_df = propagate_means(nodes.toDF("node", "neighbours", "value"))
    return imputed_df.select("node", "step", "value").toDF(
        "zipcode", "fill_round", "ratio"
    )


def zip_ratio_hotspots(
    spark: SparkSession, data_dir: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Score ZIP areas for spatial clusters of unusually high or low ratios of a species."""
    ratios = compute_zip_ratios(read_observations(spark, data_dir), species)
    return compute_hotspot_scores(ratios, read_current_layer(spark, data_dir))


def zip_ratio_gap_fill(
    spark: SparkSession,
    data_dir: str,
    species: str = DEFAULT_SPECIES,
    dates: DateRange = DEFAULT_DATES,
) -> DataFrame:
    """Compute ZIP ratios for a date range, imputing unvisited areas from their neighbours."""
    ratios = compute_zip_ratios(
        filter_by_date_range(read_observations(spark, data_dir), dates), species
    )
    return impute_missing_ratios(ratios, read_current_layer(spark, data_dir))
