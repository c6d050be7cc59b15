"""Equi-joins between a large, possibly skewed DataFrame and a staged table of known size."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.plans.staging import StagedTable, stage

BROADCAST_SETTING = "spark.tallywing.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
# Narrow rows need a lower limit because their hash table is several times the raw data size.
NARROW_BROADCAST_BYTES = 16 * 2**20

# Several splits of a hot key may land in the same task, so each split targets a fraction of the
# average rows per task, subject to the bounds below.
_SPLITS_PER_TASK = 8
_MIN_ROWS_PER_SPLIT = 1_000
_MAX_ROWS_PER_SPLIT = 2_000_000
_MAX_HOT_KEYS = 500_000
_SAMPLE_FRACTION = 0.01


def fits_broadcast(
    table: StagedTable, default_limit: int = DEFAULT_BROADCAST_BYTES
) -> bool:
    """Return whether the table fits the session's broadcast limit (``default_limit`` if unset)."""
    limit = table.frame.sparkSession.conf.get(BROADCAST_SETTING, str(default_limit))
    return table.byte_count <= int(limit)


def lookup_join(
    df: DataFrame,
    table: StagedTable,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    default_limit: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``df`` to ``table`` with an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    Rows match when the join keys in ``on`` are equal and the optional ``condition`` holds.
    A table within the broadcast limit is broadcast, so ``df`` is not shuffled. A larger table
    uses a sort-merge join with the hot keys of ``df`` salted. Detecting hot keys requires a Spark
    action, so streams must be joined one micro-batch at a time.
    """
    if fits_broadcast(table, default_limit):
        return _join(df, F.broadcast(table.frame), on, how, condition)
    df, lookup_df = _salt_hot_keys(df, table.frame, on)
    return _join(df, lookup_df.hint("merge"), [*on, "_salt"], how, condition).drop(
        "_salt"
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, list(on), how)
    aliases = {name: f"_other_{name}" for name in on}
    keys_equal = (F.col(name) == F.col(aliases[name]) for name in on)
    joined_df = left.join(
        right.withColumnsRenamed(aliases), reduce(and_, [*keys_equal, condition]), how
    )
    return joined_df.drop(*aliases.values())


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``left`` and replicate matching ``right`` rows for each ``_salt`` value.

    The salt is derived from the input partition ID. Unlike a hash it spreads identical rows, and
    unlike a random number it is deterministic across task retries.
    """
    hot_keys = F.broadcast(_find_hot_keys(left, on))
    left, right = (
        side.withColumn("_key", F.xxhash64(*on))
        .join(hot_keys, "_key", "left")
        .drop("_key")
        for side in (left, right)
    )
    num_splits = F.coalesce("_pieces", F.lit(1))
    left = left.withColumn("_salt", F.spark_partition_id() % num_splits)
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_splits - 1)))
    return left.drop("_pieces"), right.drop("_pieces")


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hashes and split counts of up to ``_MAX_HOT_KEYS`` hot keys, found by sampling."""
    sample_df = df.select(F.xxhash64(*on).alias("_key")).sample(
        _SAMPLE_FRACTION, seed=1
    )
    key_counts = stage(sample_df.groupBy("_key").count(), total=F.sum("count"))
    row_count = (key_counts.figures["total"] or 0) / _SAMPLE_FRACTION
    task_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled_rows_per_split = (
        target_rows_per_split(row_count, task_count) * _SAMPLE_FRACTION
    )
    num_splits = F.ceil(F.col("count") / sampled_rows_per_split).cast("int")
    return key_counts.frame.select("_key", num_splits.alias("_pieces")).where(
        F.col("_pieces") > 1
    )


def target_rows_per_split(row_count: float, task_count: int) -> float:
    """Return the target number of rows per split of a hot key in a shuffle join."""
    split_size = min(row_count / (task_count * _SPLITS_PER_TASK), _MAX_ROWS_PER_SPLIT)
    return max(split_size, _MIN_ROWS_PER_SPLIT, row_count / _MAX_HOT_KEYS)
