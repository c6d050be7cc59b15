"""Detect spelling variants of bird names, which aggregations would treat as separate species."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.counts import birds
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage
from tallywing.sources.tables import read_observations


def normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase Unicode NFD, trimming and collapsing whitespace."""

    @F.arrow_udf("string")
    def normalize_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    return F.trim(F.regexp_replace(F.lower(normalize_nfd(name)), r"[\s\xa0]+", " "))


def find_spelling_variants(observations: DataFrame) -> DataFrame:
    """Return each name variant with its row and bird counts and the most frequent spelling."""
    spellings = stage(
        observations.where(F.col("common_name").isNotNull())
        .groupBy("common_name")
        .agg(F.count("*").alias("row_count"), F.sum(birds()).alias("birds"))
        .withColumn("plain", normalize_name(F.col("common_name")))
    ).frame
    most_frequent = F.min(F.struct(-F.col("row_count"), "common_name"))["common_name"]
    canonical_names = stage(
        spellings.groupBy("plain").agg(most_frequent.alias("usual_name"))
    )
    variants = lookup_join(spellings, canonical_names, ["plain"]).where(
        "common_name != usual_name"
    )
    return variants.select("common_name", "usual_name", "row_count", "birds")


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ from the canonical spelling only in case, spacing or Unicode form."""
    return find_spelling_variants(read_observations(spark, data_dir))
