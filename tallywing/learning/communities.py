"""Cluster ZIP codes into bird communities with k-means over their species shares.

A ZIP code's profile is the vector of the square roots of its species shares, so distances between
profiles are Hellinger distances, which keep a few abundant species from dominating. Profiles are
sparse vectors; only the few centroids are dense, with one dimension per common name.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywing.ecology.composition import get_positive_bird_counts
from tallywing.operators.ordering import with_row_number
from tallywing.plans.concurrency import run_concurrently
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import StagedTable, stage
from tallywing.sources.tables import read_observations, create_small_df

NUM_COMMUNITIES = 8

_SCHEMA = "zipcode string, birds bigint, community int, centre_distance double"
_SEEDS = (1, 2, 3, 4)
_BYTES_PER_TASK = 32 * 2**20


def cluster_zips(
    observations: DataFrame, num_clusters: int = NUM_COMMUNITIES
) -> DataFrame:
    """Return each ZIP code's ``community`` and its distance to that community's centroid."""
    share = F.col("birds") / F.sum("birds").over(Window.partitionBy("zipcode"))
    entries = stage(
        get_positive_bird_counts(observations).withColumn("value", F.sqrt(share))
    )
    if not entries.row_count:
        return create_small_df(observations.sparkSession, [], _SCHEMA)
    profiles = stage(_build_profile_vectors(entries.frame))
    assignments = stage(
        _fit_best_model(profiles, num_clusters)
        .transform(profiles.frame)
        .drop("features")
    )
    return _compute_centroid_distances(entries.frame, assignments)


def _build_profile_vectors(entries_df: DataFrame) -> DataFrame:
    """Build a sparse ``features`` vector per ``zipcode``, with one dimension per common name."""
    name_index = stage(
        with_row_number(
            entries_df.select("common_name").distinct(), ["common_name"], "index"
        )
    )
    num_features = name_index.row_count

    def to_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector_fields = {
                "type": np.zeros(batch.num_rows, np.int8),
                "size": np.full(batch.num_rows, num_features, np.int32),
                "indices": batch["index"],
                "values": batch["value"],
            }
            features = pa.record_batch(vector_fields).to_struct_array()
            yield batch.select(["zipcode"]).append_column("features", features)

    sorted_entries = F.expr(
        "sort_array(collect_list(struct(int(index) AS index, value))) AS entries"
    )
    grouped_df = (
        lookup_join(entries_df, name_index, ["common_name"])
        .groupBy("zipcode")
        .agg(sorted_entries)
    )
    schema = StructType.fromDDL("zipcode string").add("features", VectorUDT())
    return grouped_df.select("zipcode", "entries.index", "entries.value").mapInArrow(
        to_vectors, schema
    )


def _fit_best_model(profiles: StagedTable, num_clusters: int) -> KMeansModel:
    """Fit k-means once per seed; select by most non-empty clusters, then lowest training cost."""
    # Initial centroids are sampled by row position, so fix partitioning and order for determinism.
    num_partitions = math.ceil(profiles.byte_count / _BYTES_PER_TASK)
    partitioned_df = profiles.frame.repartition(
        num_partitions, "zipcode"
    ).sortWithinPartitions("zipcode")

    def fit_with_seed(seed: int) -> tuple[int, float, int, KMeansModel]:
        k_means = KMeans(k=num_clusters, seed=seed, initSteps=4, maxIter=100, tol=1e-9)
        # The block solver fails when there are fewer distinct profiles than clusters.
        model = (
            k_means.setSolver("row").setPredictionCol("community").fit(partitioned_df)
        )
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return -num_non_empty, model.summary.trainingCost, seed, model

    candidates = run_concurrently(
        partitioned_df.sparkSession, *(partial(fit_with_seed, seed) for seed in _SEEDS)
    )
    return min(candidates)[-1]


def _compute_centroid_distances(
    entries_df: DataFrame, assignments: StagedTable
) -> DataFrame:
    """Compute the Euclidean distance from each ZIP code's sparse profile to its centroid.

    The squared distance is the sum of squared differences for names present in the ZIP code, plus
    the squared centroid values for all other names.
    """
    assigned_df = lookup_join(entries_df, assignments, ["zipcode"])
    sums_df = assigned_df.groupBy("community", "common_name").agg(
        F.sum("value").alias("total")
    )
    sums_with_size_df = lookup_join(
        sums_df, stage(assignments.frame.groupBy("community").count()), ["community"]
    )
    centroids = stage(
        sums_with_size_df.selectExpr(
            "community", "common_name", "total / count AS mean"
        )
    )
    squared_norm = F.sum(F.pow("mean", 2))
    centroid_norms_df = centroids.frame.groupBy("community").agg(
        squared_norm.alias("all_mass"), F.count("*").alias("all_names")
    )
    zip_stats_df = (
        lookup_join(assigned_df, centroids, ["community", "common_name"])
        .groupBy("zipcode", "community")
        .agg(
            F.sum("birds").alias("birds"),
            F.expr("sum(pow(value - mean, 2)) AS offset"),
            squared_norm.alias("mass"),
            F.count("*").alias("names"),
        )
    )
    distance_expr = (
        "sqrt(offset + if(names = all_names, 0, greatest(all_mass - mass, 0)))"
    )
    joined_df = lookup_join(zip_stats_df, stage(centroid_norms_df), ["community"])
    return joined_df.selectExpr(
        "zipcode", "birds", "community", f"{distance_expr} AS centre_distance"
    )


def zip_community_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ZIP codes into eight bird communities."""
    return cluster_zips(read_observations(spark, data_dir))
