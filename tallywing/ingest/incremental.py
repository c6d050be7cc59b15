"""Incremental loading of new export files, with a ledger that accounts for every record.

A load's rows and ledger entries are committed atomically as one version of the store. After a
failure, the next run retries only the unfinished load, without losing or duplicating records.
A file is assumed complete once it is visible, so upload it under a dot-prefixed temporary name.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.counts import sum_columns
from tallywing.ingest.boundaries import open_index
from tallywing.operators.polygon_index import PolygonIndex
from tallywing.plans.staging import stage, staging_scope
from tallywing.results import JobResult, timed
from tallywing.sources.exports import read_exports
from tallywing.sources.folders import HadoopPath, escape_glob
from tallywing.sources.layers import CODE_ATTRIBUTE
from tallywing.sources.stores import SIGHTINGS
from tallywing.sources.tables import STORE_SCHEMA, create_small_df
from tallywing.sources.versions import VersionedFolder

_LEDGER, _UNMATCHED = "ledger", "unmatched"
_LEDGER_METRICS = ("record_count", "unmatched_records", "stored_rows")
_LEDGER_SCHEMA = "file_name string, " + ", ".join(
    f"{name} bigint" for name in _LEDGER_METRICS
)
_MAX_FILES_PER_LOAD = 10_000


class IncrementalLoader:
    """Appends whole export files to a versioned store that analysis jobs can read directly."""

    def __init__(self, spark: SparkSession, folder: str, index: PolygonIndex):
        self._spark = spark
        self._index = index
        self._versions = VersionedFolder(spark, folder)

    def ledger(self) -> DataFrame:
        """Return the ledger, with one row per loaded file."""
        return self._versions.read(_LEDGER, _LEDGER_SCHEMA)

    def store(self) -> DataFrame:
        """Return the loaded records, with one row per record and containing area."""
        return self._versions.read(SIGHTINGS, STORE_SCHEMA)

    def unmatched(self) -> DataFrame:
        """Return the loaded records that did not match any area."""
        return self._versions.read(_UNMATCHED, STORE_SCHEMA).drop("zipcode")

    def pending(self, landing: str, max_files: int) -> list[str]:
        """List the first ``max_files`` exports (CSV files or part folders) not in the ledger."""
        available_df = self._as_table(HadoopPath(self._spark, landing).names())
        pending_df = available_df.join(self.ledger(), "file_name", "left_anti")
        return [
            row.file_name for row in pending_df.orderBy("file_name").take(max_files)
        ]

    def load(self, landing: str, max_files: int = _MAX_FILES_PER_LOAD) -> int:
        """Load pending exports and return the number loaded.

        ``max_files`` limits the work lost on failure; remaining files are left for the next call.
        """
        file_names = self.pending(landing, max_files)
        if not file_names:
            return 0
        records = read_exports(
            self._spark, [escape_glob(f"{landing}/{name}") for name in file_names]
        )
        with_ids = records.withColumn("record_id", F.monotonically_increasing_id())
        target_table = F.when(F.col("zipcode").isNull(), _UNMATCHED).otherwise(
            SIGHTINGS
        )
        with staging_scope(), self._versions.revise() as revision:
            revision.contents.setdefault(SIGHTINGS, [])
            parsed_once = (
                with_ids if self._index.is_broadcast else stage(with_ids).frame
            )
            joined_df = revision.append_split(
                self._index.join(parsed_once, "left"), target_table
            )
            file_metrics = _compute_file_metrics(
                joined_df, self._export_of(landing).alias("file_name")
            )
            ledger_entries = (
                self._as_table(file_names)
                .join(file_metrics, "file_name", "left")
                .fillna(0)
            )
            revision.append(_LEDGER, ledger_entries.hint("rebalance"))
        return len(file_names)

    def _as_table(self, file_names: list[str]) -> DataFrame:
        return create_small_df(
            self._spark,
            [{"file_name": name} for name in file_names],
            "file_name string",
        )

    def _export_of(self, landing: str) -> Column:
        """Extract the name of the top-level landing folder entry from ``source_file``."""
        depth = len(re.split("/+", HadoopPath(self._spark, landing).uri().rstrip("/")))
        encoded_name = F.split("source_file", "/+")[depth]
        return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def _compute_file_metrics(joined_df: DataFrame, export_name: Column) -> DataFrame:
    """Compute the ledger metrics for each export.

    Bitmap aggregation counts a record that matches several areas once, without shuffling rows.
    """
    record_number = F.col("record_id") + 1
    bucket_metrics = joined_df.groupBy(
        "source_file", F.bitmap_bucket_number(record_number)
    ).agg(
        F.bitmap_count(
            F.bitmap_construct_agg(F.bitmap_bit_position(record_number))
        ).alias("record_count"),
        F.count_if(F.col("zipcode").isNull()).alias("unmatched_records"),
        F.count("zipcode").alias("stored_rows"),
    )
    return bucket_metrics.groupBy(export_name).agg(*sum_columns(*_LEDGER_METRICS))


@timed
def load_new_exports(
    spark: SparkSession,
    landing: str,
    layer: str,
    output: str,
    code_attribute: str = CODE_ATTRIBUTE,
) -> JobResult:
    """Load the exports in the landing folder that are not yet in the store.

    The result contains the ledger and cumulative totals for all files loaded so far.
    """
    loader = IncrementalLoader(spark, output, open_index(spark, layer, code_attribute))
    new_file_count = 0
    while loaded_count := loader.load(landing):
        new_file_count += loaded_count
    ledger = loader.ledger()
    record_count, unmatched_count, stored_count = (
        total or 0 for total in ledger.groupBy().sum(*_LEDGER_METRICS).first()
    )
    details = {"new_files": new_file_count, "records_in_no_area": unmatched_count}
    return JobResult(ledger, record_count, stored_count, details)
