"""Hash-bucketed versioned tables, where an update reads and rewrites only the affected buckets.

Each bucket is a folder such as ``bucket=3-of-8``, with rows sorted by key. An update rebuckets the
whole table if it finds that the table needs more than twice its current bucket count. Rows that a
loader appended outside the buckets are bucketed by the next update.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import StagedTable, stage
from tallywing.sources.versions import PendingVersion, VersionedFolder

ROWS_PER_BUCKET_SETTING = "spark.tallywing.rowsPerBucket"
_DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Limits the number of paths in a version's manifest.
_MAX_BUCKETS = 2**16
# Name of both the column that flags replaced rows and the partition they are written to.
_REPLACED = "_replaced"


@dataclass(frozen=True)
class BucketedTable:
    """A versioned table that supports replacing rows by key. Keys may be null or duplicated."""

    versions: VersionedFolder
    name: str
    schema: StructType
    key: Sequence[str]
    loaded_rows: dict[str, int] = field(default_factory=dict, init=False, compare=False)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the full table at the given version, or at the latest by default."""
        return self.versions.read(self.name, self.schema, version)

    def create(
        self, pending_version: PendingVersion, df: DataFrame, row_count: int
    ) -> None:
        """Overwrite the table with ``df``, deriving the bucket count from ``row_count``."""
        _write_buckets(
            self, pending_version, df, _compute_bucket_count(self, row_count), keep=[]
        )

    def load(self, pending_version: PendingVersion, df: DataFrame) -> None:
        """Append rows without a shuffle, caching their count for the update that buckets them."""
        result = pending_version.append(self.name, df)
        self.loaded_rows[pending_version.contents[self.name][-1]] = result.row_count

    def select(self, changes_df: DataFrame) -> BucketSelection:
        """Select the buckets and rows that match the keys in ``changes_df``."""
        paths = self.versions.contents().get(self.name, [])
        label_by_path = {path: path.partition("/bucket=")[2] for path in paths}
        bucket_count = next(
            (
                int(label.partition("-of-")[2])
                for label in label_by_path.values()
                if label
            ),
            1,
        )
        keys = stage(
            changes_df.select(F.struct(*self.key).alias("_row_key")),
            buckets=F.collect_set(_bucket_label(F.col("_row_key"), bucket_count)),
        )
        affected_labels = set(keys.figures["buckets"])
        affected_paths = [
            path
            for path, label in label_by_path.items()
            if not label or label in affected_labels
        ]
        return BucketSelection(
            self,
            keys,
            bucket_count,
            affected_paths,
            sorted(set(paths) - set(affected_paths)),
        )


@dataclass(frozen=True)
class BucketSelection:
    """Selected keys of a table, with the affected (``hit``) and unaffected (``spare``) paths."""

    table: BucketedTable
    keys: StagedTable
    bucket_count: int
    hit: list[str]
    spare: list[str]

    def rows(self) -> DataFrame:
        """Return the rows that match the selected keys."""
        return self._matching(self.keys, "left_semi")

    def replace(self, pending_version: PendingVersion, new_rows: StagedTable) -> None:
        """Replace the matching rows with ``new_rows``, which must contain only selected keys."""
        self._rewrite(pending_version, self._matching(self.keys, "left_anti"), new_rows)

    def swap(self, pending_version: PendingVersion, new_rows: StagedTable) -> DataFrame:
        """Replace the matching rows and return the old ones in one pass. Keys must be distinct.

        The old rows are stored as a separate table, which the next swap supersedes.
        """
        flagged_keys = self.keys.with_numbers({_REPLACED: F.lit(1)})
        self._rewrite(pending_version, self._matching(flagged_keys, "left"), new_rows)
        table_name = self.table.name
        manifest = pending_version.contents
        replaced_paths = [
            path for path in manifest[table_name] if path.endswith(_REPLACED)
        ]
        manifest[table_name] = [
            path for path in manifest[table_name] if path not in replaced_paths
        ]
        manifest[table_name + _REPLACED] = replaced_paths
        return self._read(replaced_paths)

    def _rewrite(
        self,
        pending_version: PendingVersion,
        existing_df: DataFrame,
        new_rows: StagedTable,
    ) -> None:
        table = self.table
        merged_df = existing_df.unionByName(new_rows.frame, allowMissingColumns=True)
        row_count = new_rows.row_count + self._count(self.hit)
        if not any("/bucket=" in path for path in self.hit + self.spare):
            table.create(pending_version, merged_df, row_count)
            return
        if _compute_bucket_count(table, row_count) > 2 * len(
            self.keys.figures["buckets"]
        ):
            row_count += self._count(self.spare)
            if _compute_bucket_count(table, row_count) > 2 * self.bucket_count:
                full_df = merged_df.unionByName(
                    self._read(self.spare), allowMissingColumns=True
                )
                table.create(pending_version, full_df, row_count)
                return
        _write_buckets(table, pending_version, merged_df, self.bucket_count, self.spare)

    def _matching(self, keys: StagedTable, how: str) -> DataFrame:
        keyed_df = self._read(self.hit).withColumn(
            "_row_key", F.struct(*self.table.key)
        )
        return lookup_join(keyed_df, keys, ["_row_key"], how).drop("_row_key")

    def _read(self, paths: list[str]) -> DataFrame:
        return self.table.versions.read_paths(paths, self.table.schema)

    def _count(self, paths: list[str]) -> int:
        cached_counts = self.table.loaded_rows
        uncached_paths = [path for path in paths if path not in cached_counts]
        uncached_count = self._read(uncached_paths).count() if uncached_paths else 0
        return uncached_count + sum(cached_counts.get(path, 0) for path in paths)


def _compute_bucket_count(table: BucketedTable, row_count: int) -> int:
    rows_per_bucket = table.versions.spark.conf.get(
        ROWS_PER_BUCKET_SETTING, str(_DEFAULT_ROWS_PER_BUCKET)
    )
    return min(max(1, math.ceil(row_count / int(rows_per_bucket))), _MAX_BUCKETS)


def _bucket_label(key: Column, bucket_count: int) -> Column:
    bucket_id = F.pmod(F.xxhash64(key), F.lit(bucket_count))
    return F.concat(bucket_id.cast("string"), F.lit(f"-of-{bucket_count}"))


def _write_buckets(
    table: BucketedTable,
    pending_version: PendingVersion,
    df: DataFrame,
    bucket_count: int,
    keep: list[str],
) -> None:
    bucketed_df = df.withColumn(
        "bucket", _bucket_label(F.struct(*table.key), bucket_count)
    )
    # Rebalance so that a bucket skewed by a hot key is split across tasks.
    bucketed_df = bucketed_df.hint("rebalance", "bucket")
    if _REPLACED in df.columns:
        partition_value = F.when(F.col(_REPLACED).isNull(), F.col("bucket")).otherwise(
            _REPLACED
        )
        bucketed_df = bucketed_df.withColumn("bucket", partition_value).drop(_REPLACED)
    sorted_df = bucketed_df.sortWithinPartitions("bucket", *table.key)
    pending_version.replace_parts(table.name, sorted_df, "bucket", keep)
