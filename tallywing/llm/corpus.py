"""Shared helpers for corpus operators: null and duplicate id handling, joins and Arrow batching."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywing.functions.arrow import find_run_starts
from tallywing.plans.joins import NARROW_BROADCAST_BYTES, fits_broadcast, lookup_join
from tallywing.plans.staging import StagedTable, staging_scope

ColumnBatch = dict[str, Any]

_MAX_BATCH_BYTES = 2 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum ``content_col`` for each id.

    If the ids are already unique, only the id column is shuffled.
    """
    valid_df = df.where(F.col(key).isNotNull()).withColumn(key, F.col(key).cast("long"))
    if valid_df.select(F.count(key) == F.count_distinct(key)).first()[0]:
        return valid_df
    row_struct = F.struct(*valid_df.columns)
    max_row = F.max_by(row_struct, F.struct(content_col, F.to_json(row_struct)))
    return valid_df.groupBy(key).agg(max_row.alias("chosen")).select("chosen.*")


def keeps_other_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator so that columns other than ``doc_id`` and ``text`` pass through it.

    They get temporary aliases to avoid name collisions inside the operator. A passthrough column
    with the same name as an output column is replaced by that output.
    """

    @wraps(operator)
    def wrapper(docs: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        aliases = [
            name if name in ("doc_id", "text") else f"other_{index}"
            for index, name in enumerate(docs.columns)
        ]
        original_names = {
            new: old
            for new, old in zip(aliases, docs.columns)
            if new.startswith("other_")
        }
        result = operator(docs.toDF(*aliases), *args, **kwargs)
        output_cols = set(result.columns) - original_names.keys()
        selected_cols = [
            name
            for name in result.columns
            if original_names.get(name, "").lower() not in output_cols
        ]
        return result.select(
            *(
                F.col(name).alias(original_names.get(name, name))
                for name in selected_cols
            )
        )

    return wrapper


def join_lookup(
    df: DataFrame, table: StagedTable, how: str = "inner", on: str = "doc_id"
) -> DataFrame:
    """Join on a non-skewed key, broadcasting ``table`` to avoid a shuffle if it is small enough."""
    return df.join(
        F.broadcast(table.frame) if is_broadcastable(table) else table.frame, on, how
    )


def is_broadcastable(table: StagedTable) -> bool:
    """Return whether ``join_lookup`` would broadcast the table."""
    return fits_broadcast(table, NARROW_BROADCAST_BYTES)


def join_skewed(
    df: DataFrame, table: StagedTable, on: str, how: str = "inner"
) -> DataFrame:
    """Join on a potentially skewed key, broadcasting if possible and salting otherwise."""
    return lookup_join(df, table, [on], how, default_limit=NARROW_BROADCAST_BYTES)


def join_salted(df: DataFrame, table: StagedTable, on: str) -> DataFrame:
    """Like ``join_skewed``, for tables that scale with word count and aren't worth broadcasting."""
    return lookup_join(df, table, [on], default_limit=0)


@contextmanager
def working_steps(spark: SparkSession) -> Iterator[Callable[..., StagedTable]]:
    """Open a staging scope that deletes each step's shuffle files as soon as it is staged."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with staging_scope() as stage_result:
            yield stage_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches; it must yield columns keyed by name.

    Unless the session configures another size, batches are capped at ``_MAX_BATCH_BYTES``, because
    the arrays derived from a text are many times larger than the text itself.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, str(_MAX_BATCH_BYTES))
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], arrow_schema
            )
        # Release memory: the Python worker outlives the task and may sit idle alongside others.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, output_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each batch and return ``passthrough_cols`` plus the computed columns."""
    output_schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *StructType.fromDDL(schema)]
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (
            {name: batch[name] for name in passthrough_cols} | func(batch)
            for batch in batches
        )

    return map_partitions(df, process_partition, output_schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups sorted by key. Callers must bound group size.

    Unlike ``applyInArrow``, this avoids the overhead of one call per group for many small groups.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            last_group_start = find_run_starts(batch[key].to_numpy())[-1]
            if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
                yield from func(
                    pa.concat_batches([*pending, batch.slice(0, last_group_start)])
                )
                pending = []
            pending.append(batch.slice(last_group_start))
        if pending:
            yield from func(pa.concat_batches(pending))

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, treating nulls as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
