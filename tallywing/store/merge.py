"""Merge changes into the store, rewriting only the affected buckets.

Each merge is committed atomically as one version of the store, so readers never see a partial
update.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywing.operators.polygon_index import PolygonIndex
from tallywing.plans.staging import staging_scope
from tallywing.results import JobResult, timed
from tallywing.sources.folders import claim_state_folder, resolve_output_folder
from tallywing.sources.layers import read_current_layer
from tallywing.sources.tables import STORE_COLUMNS, read_observations, read_table
from tallywing.store.changes import CurrentStore


@timed
def merge_changes(
    original: DataFrame, changes: DataFrame, areas: DataFrame, folder: str
) -> JobResult:
    """Apply the latest change to each sighting, recomputing ZIP codes for upserts.

    The store in ``folder`` is initialized from ``original`` if it does not exist. A change is
    ignored if a previous merge applied a newer one to the same sighting. The result contains the
    full merged store and the counts of changes applied and rows added.
    """
    claim_state_folder(original.sparkSession, folder, "a merged store")
    with staging_scope():
        index = PolygonIndex.build(areas)
        has_changes = not changes.isEmpty()
        store = CurrentStore(
            original.select(*STORE_COLUMNS), folder, index.join, has_changes
        )
        details = store.apply(changes)._asdict()
    counts = details.pop("applied"), details.pop("rows_added")
    return JobResult(store.sightings.read(), *counts, details)


def merge_observation_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge updates, inserts and deletes into a copy of the store, and return it."""
    return merge_changes(
        read_observations(spark, data_dir),
        read_table(spark, data_dir, "observation_changes"),
        read_current_layer(spark, data_dir),
        resolve_output_folder(spark, output, "merged-store"),
    ).rows
