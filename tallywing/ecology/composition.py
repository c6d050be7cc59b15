"""Species composition per ZIP code: diversity metrics and similarity between ZIP codes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywing.operators.matrix_products import find_cosine_neighbours
from tallywing.reports.shares import sum_birds_by_zip_and_name
from tallywing.sources.tables import read_observations


def get_positive_bird_counts(observations: DataFrame) -> DataFrame:
    """Sum ``birds`` by ZIP code and common name, keeping only positive totals."""
    named_observations = observations.where(F.col("common_name").isNotNull())
    return sum_birds_by_zip_and_name(named_observations).where(F.col("birds") > 0)


def compute_diversity_by_zip(observations: DataFrame) -> DataFrame:
    """Compute richness, Shannon index and top species per ZIP code from species-level records."""
    share = F.col("birds") / F.sum("birds").over(Window.partitionBy("zipcode"))
    top_species = F.min(F.struct(-F.col("birds"), "common_name"))["common_name"]
    return (
        get_positive_bird_counts(observations.where(F.col("category") == "species"))
        .withColumn("share", share)
        .groupBy("zipcode")
        .agg(
            F.count("*").alias("richness"),
            F.sum("birds").alias("birds"),
            F.abs(F.sum(F.col("share") * F.log("share"))).alias("shannon"),
            top_species.alias("top_species"),
        )
    )


def find_most_similar_zips(observations: DataFrame, k: int = 5) -> DataFrame:
    """Find each ZIP code's ``k`` nearest neighbours by cosine similarity of species counts."""
    profiles = get_positive_bird_counts(observations).toDF("key", "feature", "value")
    neighbours = find_cosine_neighbours(profiles, k)
    return neighbours.toDF("zipcode", "similar_rank", "similar_zipcode", "similarity")


def zip_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute species richness and Shannon diversity for each ZIP code."""
    return compute_diversity_by_zip(read_observations(spark, data_dir))


def similar_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ZIP code, find the five others with the most similar species composition."""
    return find_most_similar_zips(read_observations(spark, data_dir))
