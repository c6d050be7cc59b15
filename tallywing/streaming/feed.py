"""The Parquet file source and restartable sinks shared by the streaming jobs.

Volunteers report sightings years late and all of them must be counted, so no job uses a watermark.
Stateful queries keep their state off-heap in RocksDB unless the session sets another state store.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallywing.plans.staging import stage, staging_scope
from tallywing.sources.buckets import BucketedTable
from tallywing.sources.folders import HadoopPath
from tallywing.sources.tables import SCHEMAS, create_small_df, table_path
from tallywing.sources.versions import PendingVersion, VersionedFolder

NOTICES = "notices"
Transform = Callable[[DataFrame], DataFrame]

_TABLE = "table"
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming source for one table's Parquet files at a path.

    By default, a job processes all available files in micro-batches and stops; rerunning it with
    the same output folder processes only new files. With a trigger ``interval`` such as
    ``"1 minute"``, it keeps running instead.
    """

    spark: SparkSession
    table: str
    path: str
    files_per_batch: int = 1000
    interval: str | None = None

    @classmethod
    def of_table(cls, spark: SparkSession, data_dir: str, table: str) -> "Feed":
        """Create a feed for a table in ``data_dir``."""
        return cls(spark, table, table_path(data_dir, table))

    def rows(self) -> DataFrame:
        """Return a streaming DataFrame with the table's declared schema."""
        # The file source accepts only directories and globs, so convert a file path to a glob.
        is_file = HadoopPath(self.spark, self.path).is_file()
        pattern = f"{self.path[:-1]}[{self.path[-1]}]" if is_file else self.path
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        # By default, Spark skips files more than a week older than the newest file.
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.parquet(pattern)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        folder: str,
    ) -> None:
        """Call ``batch_fn`` with each micro-batch and its ID; a restart may replay a batch."""
        self._run(stream_df.writeStream.foreachBatch(batch_fn), folder)

    def append_batches(
        self,
        stream_df: DataFrame,
        transform: Transform,
        schema: str,
        folder: str,
        table: str = _TABLE,
    ) -> DataFrame:
        """Append each transformed micro-batch to a table exactly once, and return the table."""

        def append_batch(batch: DataFrame, revision: PendingVersion) -> None:
            revision.append(table, transform(batch))

        return self._version_per_batch(stream_df, append_batch, folder).read(
            table, schema
        )

    def keep_current(
        self,
        to_partials: Transform,
        key_columns: Sequence[str],
        combine: Transform,
        folder: str,
        build_notices: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Incrementally maintain a table of per-key aggregates over the stream, and return it.

        Each micro-batch is pre-aggregated, and only the buckets containing its keys are read and
        rewritten. ``build_notices`` receives those keys' rows before and after the update and
        returns notices, which are appended in the same commit.
        """
        schema = combine(
            to_partials(create_small_df(self.spark, [], SCHEMAS[self.table]))
        ).schema
        table = BucketedTable(
            VersionedFolder(self.spark, folder), _TABLE, schema, key_columns
        )

        def merge_batch(batch: DataFrame, revision: PendingVersion) -> None:
            batch_aggregates = stage(combine(to_partials(batch))).frame
            affected_buckets = table.select(batch_aggregates)
            before = affected_buckets.rows()
            after = stage(combine(before.unionByName(batch_aggregates)))
            affected_buckets.replace(revision, after)
            if build_notices:
                batch_id = F.lit(revision.number).cast("bigint").alias("batch_id")
                revision.append(
                    NOTICES, build_notices(before, after.frame).select("*", batch_id)
                )

        self._version_per_batch(self.rows(), merge_batch, folder)
        return table.read()

    def _version_per_batch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, PendingVersion], None],
        folder: str,
    ) -> VersionedFolder:
        """Commit each micro-batch as the version matching its ID, skipping replayed batches."""
        versions = VersionedFolder(self.spark, folder)

        def commit_if_new(batch: DataFrame, batch_id: int) -> None:
            if versions.latest() < batch_id:
                with staging_scope(), versions.revise() as revision:
                    batch_fn(batch, revision)
            else:
                # Consume the replayed batch so that stateful operators still update their state.
                batch.write.save(format="noop", mode="overwrite")

        self.for_each_batch(stream_df, commit_if_new, folder)
        return versions

    def _run(self, writer: DataStreamWriter, folder: str) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
            **trigger
        )
        with _with_default_settings(self.spark, _STATE_STORE_SETTINGS):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
