"""Approximate reports based on sketches, histograms and samples that stay small as data grows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywing.functions.counts import PRESENT_NOT_COUNTED, bird_count, sum_columns
from tallywing.functions.geometry import is_valid_point
from tallywing.operators.heavy_hitters import find_heavy_hitters
from tallywing.parameters import DEFAULT_SPECIES
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage
from tallywing.reports.shares import compute_species_share
from tallywing.sources.folders import resolve_output_folder
from tallywing.sources.tables import (
    IDENTIFIER,
    read_observations,
    read_table,
    write_table,
)

# 2**13 registers give a standard error of about 1.1%.
_SKETCH_BITS = 13
_PERCENTILES = (50, 90, 99)


def build_yearly_sketches(observations: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of common names and observation IDs per ZIP code and year."""

    def build_sketch(column: str) -> Column:
        # Hash the values first because HLL sketches ignore empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, _SKETCH_BITS)

    return (
        observations.dropna(subset=["zipcode", "observation_date"])
        .groupBy("zipcode", F.year("observation_date").alias("observation_year"))
        .agg(
            F.count("*").alias("row_count"),
            build_sketch("common_name").alias("name_sketch"),
            build_sketch(IDENTIFIER).alias("sighting_sketch"),
        )
    )


def estimate_richness(sketches: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge yearly sketches by ``keys`` and estimate distinct species and observations.

    To estimate a range of years, filter the sketches first.
    """

    def estimate_distinct(prefix: str) -> Column:
        merged = F.hll_union_agg(f"{prefix}_sketch")
        # Force a union, because the estimate of a never-merged sketch depends on insertion order.
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(
            f"{prefix}_estimate"
        )

    return sketches.groupBy(*keys).agg(
        *sum_columns("row_count"),
        estimate_distinct("name"),
        estimate_distinct("sighting"),
    )


def compute_flock_size_quantiles(observations: DataFrame) -> DataFrame:
    """Compute flock size percentiles and the maximum per species, over rows with a numeric count.

    Reported counts have low cardinality, so a histogram is about as small as a quantile sketch.
    It is also much faster to build, and the window runs over only its bins.
    """
    species_window = Window.partitionBy("common_name")
    size = F.col("size")
    quantiles = (
        F.min(F.when(F.col("percent") >= percentile, size)).alias(f"p{percentile}")
        for percentile in _PERCENTILES
    )
    running_count, total_count = (
        F.sum("count").over(w) for w in (species_window.orderBy(size), species_window)
    )
    return (
        observations.where(F.col("common_name").isNotNull())
        .where(F.col("observation_count") != PRESENT_NOT_COUNTED)
        .groupBy("common_name", bird_count().alias("size"))
        .agg(F.count("*").alias("count"))
        .where(size > 0)
        .withColumn("percent", 100 * running_count / total_count)
        .groupBy("common_name")
        .agg(
            F.sum("count").alias("counted_rows"),
            *quantiles,
            F.max(size).alias("max_size"),
        )
    )


def find_outlier_flocks(
    incoming_df: DataFrame, baseline_df: DataFrame, factor: int = 3
) -> DataFrame:
    """Return incoming counts above ``factor`` times their species' baseline 99th percentile.

    ``counted_rows`` is the number of baseline observations behind that threshold.
    """
    stat_cols = ("p99", "max_size", "counted_rows")
    thresholds = stage(
        compute_flock_size_quantiles(baseline_df).select("common_name", *stat_cols)
    )
    counts_df = incoming_df.select(
        IDENTIFIER, "common_name", bird_count().alias("bird_count")
    )
    joined_df = lookup_join(counts_df, thresholds, ["common_name"])
    outliers_df = joined_df.where(F.col("bird_count") / factor > F.col("p99"))
    return outliers_df.select(*counts_df.columns, *stat_cols)


def find_busiest_sites(observations: DataFrame, support: float = 0.001) -> DataFrame:
    """Find sites with roughly a ``support`` fraction or more of the rows with valid coordinates."""
    # Adding zero normalizes -0.0 to 0.0 so that both map to the same site.
    sites_df = observations.where(is_valid_point()).select(
        *((F.col(c) + 0.0).alias(c) for c in "xy")
    )
    return find_heavy_hitters(sites_df, ["x", "y"], support, error=support / 4)


def estimate_share_from_sample(
    observations: DataFrame, species: str, one_in: int, seed: int
) -> DataFrame:
    """Estimate a species' share per ZIP code from a Bernoulli sample, scaling sums by ``one_in``."""
    shares_df = compute_species_share(observations.sample(1 / one_in, seed), species)
    return shares_df.select(
        "zipcode",
        F.col("row_count").alias("sampled_rows"),
        (F.col("total_birds") * one_in).alias("total_estimate"),
        (F.col("species_birds") * one_in).alias("species_estimate"),
        "ratio",
    )


def approx_species_richness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct species and observations per ZIP code, and save the yearly sketches."""
    sketches = build_yearly_sketches(read_observations(spark, data_dir))
    stored_df = write_table(
        sketches, resolve_output_folder(spark, output, "richness-sketches")
    ).frame
    rollup_year = F.explode(F.array("observation_year", F.lit(None)))
    exploded_df = stored_df.withColumn("observation_year", rollup_year)
    return estimate_richness(exploded_df, "zipcode", "observation_year")


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate flock size quantiles per species, for use as outlier thresholds."""
    return compute_flock_size_quantiles(read_observations(spark, data_dir))


def unusual_flock_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw counts far above their species' baseline as likely data entry errors."""
    raw_df = read_table(spark, data_dir, "raw_observations")
    return find_outlier_flocks(raw_df, read_observations(spark, data_dir))


def approx_busiest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with at least 0.1% of all observations, without counting every site."""
    return find_busiest_sites(read_observations(spark, data_dir))


def sampled_zip_ratio(
    spark: SparkSession, data_dir: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Estimate a species' share per ZIP code from a 10% random sample."""
    return estimate_share_from_sample(
        read_observations(spark, data_dir), species, one_in=10, seed=1
    )
