"""Visit-level analyses. A visit is a distinct location and date, used as the unit of survey effort."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.geometry import is_valid_point
from tallywing.operators.matrix_products import count_cooccurrences
from tallywing.plans.codebook import DictionaryEncoding
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage
from tallywing.sources.tables import read_observations

VISIT_KEY = ("x", "y", "observation_date")


def filter_visit_observations(observations: DataFrame) -> DataFrame:
    """Keep observations with a valid point and a non-null date."""
    return observations.where(is_valid_point() & F.col("observation_date").isNotNull())


def collect_species_per_visit(observations: DataFrame) -> DataFrame:
    """Collect each visit's distinct ``names``; array size is bounded by the number of bird names."""
    visits = filter_visit_observations(observations).groupBy(*VISIT_KEY)
    return visits.agg(F.collect_set("common_name").alias("names"))


def compute_species_cooccurrence(observations: DataFrame) -> DataFrame:
    """Compute shared visits and lift for each co-occurring pair, using species-level records only."""
    species_observations = observations.where(
        "category = 'species' AND common_name IS NOT NULL"
    )
    encoding = DictionaryEncoding.of(species_observations, "common_name")
    itemsets = collect_species_per_visit(encoding.encode(species_observations)).select(
        F.col("names").alias("items")
    )
    visits = stage(itemsets, longest=F.max(F.size("items")))
    weighted_visits = visits.frame.withColumn("weight", F.lit(1))
    pair_counts = stage(
        count_cooccurrences(weighted_visits, longest=visits.figures["longest"])
    )
    diagonal = pair_counts.frame.where(F.col("a") == F.col("b")).withColumnRenamed(
        "together", "own"
    )
    marginal_counts = stage(
        encoding.decode(diagonal.withColumn("common_name", F.col("a")))
    )
    pairs = pair_counts.frame.where(F.col("a") != F.col("b"))
    for side in "ab":
        pairs = lookup_join(
            pairs, marginal_counts.select(side, "own", "common_name"), [side]
        )
        pairs = pairs.withColumnsRenamed(
            {"own": f"{side}_own", "common_name": f"{side}_name"}
        )
    marginal_product = F.col("a_own").cast("double") * F.col("b_own")
    return pairs.select(
        F.least("a_name", "b_name").alias("name_a"),
        F.greatest("a_name", "b_name").alias("name_b"),
        F.col("together").alias("shared_visits"),
        (F.col("together") * float(visits.row_count) / marginal_product).alias("lift"),
    )


def compute_reporting_trends(observations: DataFrame) -> DataFrame:
    """Compute each species' reporting rate and the least-squares slope of its presence on year.

    The slope needs only yearly visit counts, per species and overall, so absence rows are never
    materialized.
    """
    # Append a null sentinel name to every visit, so the null group holds the totals over all visits.
    exploded_name = F.explode(
        F.array_append("names", F.lit(None).cast("string"))
    ).alias("common_name")
    year = F.col("year").cast("decimal(9, 0)")
    visit_count = F.col("count").cast("decimal(18, 0)")
    sums = stage(
        collect_species_per_visit(observations)
        .select(exploded_name, F.year("observation_date").alias("year"))
        .groupBy("common_name", "year")
        .count()
        .groupBy("common_name")
        .agg(
            F.sum(visit_count).alias("visits"),
            F.sum(visit_count * year).alias("years"),
            F.sum(visit_count * year * year).alias("squares"),
        ),
        **{
            name: _get_all_visits_total(name) for name in ("visits", "years", "squares")
        },
    )
    total_visits, year_sum, year_sq_sum = (
        F.lit(sums.figures[name]) for name in ("visits", "years", "squares")
    )
    covariance = total_visits * F.col("years") - F.col("visits") * year_sum
    variance = total_visits * year_sq_sum - year_sum * year_sum
    slope = F.try_divide(covariance.cast("double"), variance.cast("double"))
    return sums.frame.where(F.col("common_name").isNotNull()).select(
        "common_name",
        F.col("visits").cast("bigint").alias("present_visits"),
        (F.col("visits").cast("double") / total_visits).alias("reporting_rate"),
        F.round(slope, 10).alias("yearly_trend"),
    )


def _get_all_visits_total(column: str) -> Column:
    return F.max(F.when(F.col("common_name").isNull(), F.col(column)))


def species_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits shared by each pair of species and compute the pair's lift."""
    return compute_species_cooccurrence(read_observations(spark, data_dir))


def species_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly trend in the fraction of visits that report each species."""
    return compute_reporting_trends(read_observations(spark, data_dir))
