"""Incrementally refresh persisted per-ZIP totals and species shares from change records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.counts import birds, species_bird_count, share
from tallywing.operators.polygon_index import PolygonIndex
from tallywing.parameters import DEFAULT_SPECIES
from tallywing.plans.staging import staging_scope
from tallywing.sources.folders import claim_state_folder, resolve_output_folder
from tallywing.sources.layers import read_current_layer
from tallywing.sources.tables import read_observations, read_table
from tallywing.store.changes import IncrementalTotals


def refresh_shares(
    observations: DataFrame,
    changes: DataFrame,
    areas: DataFrame,
    species: str,
    folder: str,
) -> DataFrame:
    """Apply changes to the totals persisted in ``folder``, creating them on the first call.

    The result compares the latest totals with the initial totals from ``observations``, regardless
    of how many refreshes have run since.
    """
    claim_state_folder(observations.sparkSession, folder, f"shares of {species}")
    measures = {"birds": birds(), "own": species_bird_count(species)}
    with staging_scope():
        index = PolygonIndex.build(areas)
        store = IncrementalTotals(observations, folder, index.join, "zipcode", measures)
        store.apply(changes)

    def read_shares(version: int, suffix: str) -> DataFrame:
        return store.totals(version).select(
            "zipcode",
            F.col("birds").alias(f"birds_{suffix}"),
            share("own", "birds").alias(f"ratio_{suffix}"),
        )

    comparison = read_shares(0, "before").join(
        read_shares(store.versions.latest(), "after"), "zipcode", "full"
    )
    return (
        comparison.where(F.col("zipcode").isNotNull())
        .fillna(0)
        .select("zipcode", "birds_before", "birds_after", "ratio_before", "ratio_after")
    )


def refresh_zip_species_ratio(
    spark: SparkSession,
    data_dir: str,
    species: str = DEFAULT_SPECIES,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the persisted per-ZIP totals and return the before and after values."""
    return refresh_shares(
        read_observations(spark, data_dir),
        read_table(spark, data_dir, "observation_changes"),
        read_current_layer(spark, data_dir),
        species,
        resolve_output_folder(spark, output, "zip-totals"),
    )
