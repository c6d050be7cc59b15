"""Apply upserts and deletes to the sightings table and maintain aggregates incrementally."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywing.functions.counts import sum_columns
from tallywing.plans.concurrency import run_concurrently
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage, staging_scope
from tallywing.sources.buckets import BucketedTable
from tallywing.sources.stores import SIGHTINGS
from tallywing.sources.tables import IDENTIFIER, SIGHTING_COLUMNS
from tallywing.sources.versions import PendingVersion, VersionedFolder

_RECENCY_COLUMNS = ("last_edited_date", "change_id")
_APPLIED_SCHEMA = (
    f"{IDENTIFIER} string, last_edited_date timestamp_ntz, change_id bigint"
)


class MergeStats(NamedTuple):
    """Merge metrics: counts of affected sightings, rows added and buckets read."""

    applied: int = 0
    inserted: int = 0
    replaced: int = 0
    deleted: int = 0
    rows_added: int = 0
    buckets_read: int = 0


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest upsert or delete per sighting, breaking ties by highest ``change_id``."""
    value_columns = [
        column
        for column in changes.columns
        if column not in (IDENTIFIER, *_RECENCY_COLUMNS)
    ]
    return (
        changes.where(F.col("change_kind").isin("upsert", "delete"))
        .groupBy(IDENTIFIER)
        .agg(F.max(F.struct(*_RECENCY_COLUMNS, *value_columns)).alias("winner"))
        .select(IDENTIFIER, "winner.*")
    )


class CurrentStore:
    """A versioned table of current sightings, initialized from ``original``.

    A second table records when each sighting last changed, including deleted sightings, so
    duplicate and stale changes are ignored regardless of arrival order. Both tables are bucketed
    by identifier, and all tables in the folder are committed atomically as one version.

    ``to_rows`` transforms upsert records into rows with the columns of ``original``.
    With ``changes_waiting``, the initial load is unbucketed and bucketing is deferred to the first
    merge, since a few changes per bucket would rewrite every bucket anyway.
    """

    def __init__(
        self,
        original: DataFrame,
        folder: str,
        to_rows: Callable[[DataFrame], DataFrame],
        changes_waiting: bool = False,
    ):
        self.versions = VersionedFolder(original.sparkSession, folder)
        self.sightings = BucketedTable(
            self.versions, SIGHTINGS, original.schema, [IDENTIFIER]
        )
        self._applied = BucketedTable(
            self.versions, "applied", StructType.fromDDL(_APPLIED_SCHEMA), [IDENTIFIER]
        )
        self._to_rows = to_rows
        self._changes_waiting = changes_waiting
        if self.versions.latest() < 0:
            with staging_scope(), self.versions.revise() as revision:
                self._begin(revision, original)

    def apply(self, changes: DataFrame) -> MergeStats:
        """Replace or delete all rows of each sighting that has a newer change."""
        with staging_scope():
            is_upsert = F.col("change_kind") == "upsert"
            new_changes = stage(
                self._newer(get_latest_changes(changes)), upserts=F.count_if(is_upsert)
            )
            if not new_changes.row_count:
                return MergeStats()

            upserts = self._to_rows(
                new_changes.frame.where(is_upsert).select(*SIGHTING_COLUMNS)
            )
            sighting_buckets, added, applied_buckets = run_concurrently(
                self.versions.spark,
                lambda: self.sightings.select(new_changes.frame),
                lambda: stage(upserts.select(*self.sightings.schema.names)),
                lambda: self._applied.select(new_changes.frame),
            )
            change_kinds = new_changes.select(IDENTIFIER, "change_kind")
            with self.versions.revise() as revision:
                removed = sighting_buckets.swap(revision, added)
                matched = lookup_join(
                    removed.select(IDENTIFIER).distinct(), change_kinds, [IDENTIFIER]
                )
                (replaced, deleted), *_ = run_concurrently(
                    self.versions.spark,
                    matched.select(F.count_if(is_upsert), F.count_if(~is_upsert)).first,
                    lambda: applied_buckets.replace(
                        revision, new_changes.select(IDENTIFIER, *_RECENCY_COLUMNS)
                    ),
                    lambda: self._follow(revision, removed, added.frame),
                )
        inserted = new_changes.figures["upserts"] - replaced
        return MergeStats(
            new_changes.row_count,
            inserted,
            replaced,
            deleted,
            added.row_count,
            len(sighting_buckets.hit),
        )

    def _newer(self, latest_changes: DataFrame) -> DataFrame:
        """Keep only changes newer than the last one applied to the same sighting."""
        if self._applied.name not in self.versions.contents():
            return latest_changes
        incoming = stage(latest_changes).frame
        applied = self._applied.select(incoming).rows()
        recency = F.struct(*_RECENCY_COLUMNS)
        last_applied = applied.select(IDENTIFIER, recency.alias("earlier"))
        is_newer = F.col("earlier").isNull() | (recency > F.col("earlier"))
        return (
            incoming.join(last_applied, IDENTIFIER, "left")
            .where(is_newer)
            .drop("earlier")
        )

    def _begin(self, revision: PendingVersion, original: DataFrame) -> None:
        if self._changes_waiting:
            self.sightings.load(revision, original)
        else:
            self.sightings.create(revision, original, original.count())

    def _follow(
        self, revision: PendingVersion, removed: DataFrame, added: DataFrame
    ) -> None:
        """Hook for subclasses to update derived tables from the removed and added rows."""


class IncrementalTotals(CurrentStore):
    """A store of current sightings with persisted per-key sums that are updated incrementally."""

    def __init__(
        self,
        original: DataFrame,
        folder: str,
        to_rows: Callable[[DataFrame], DataFrame],
        key: str,
        measures: dict[str, Column],
    ):
        self._key = key
        self._measures = {"row_count": F.lit(1).cast("bigint")} | measures
        versions = VersionedFolder(original.sparkSession, folder)
        self._totals = BucketedTable(
            versions, "totals", self._terms(original, 1).schema, [key]
        )
        super().__init__(original, folder, to_rows)

    def totals(self, version: int | None = None) -> DataFrame:
        """Return ``row_count`` and sums for each key with rows; version 0 is the initial load."""
        return self._totals.read(version)

    def _begin(self, revision: PendingVersion, original: DataFrame) -> None:
        super()._begin(revision, original)
        totals = stage(self._add_up(self._terms(original, 1)))
        self._totals.create(revision, totals.frame, totals.row_count)

    def _follow(
        self, revision: PendingVersion, removed: DataFrame, added: DataFrame
    ) -> None:
        deltas = stage(
            self._add_up(self._terms(removed, -1).union(self._terms(added, 1)))
        ).frame
        affected_buckets = self._totals.select(deltas)
        totals = self._add_up(affected_buckets.rows().unionByName(deltas))
        affected_buckets.replace(revision, stage(totals.where("row_count > 0")))

    def _terms(self, df: DataFrame, sign: int) -> DataFrame:
        signed_measures = (
            (sign * measure).alias(name) for name, measure in self._measures.items()
        )
        return df.select(self._key, *signed_measures)

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._key).agg(*sum_columns(*self._measures))
