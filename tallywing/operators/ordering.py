"""Ordering and ranking that avoid moving a whole table or large group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage

# Shifts and masks that spread the bits of a 32-bit integer over the even positions of a 64-bit one.
_BIT_INTERLEAVE_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def with_z_order(points: DataFrame) -> DataFrame:
    """Add ``z_order``, a Morton code that interleaves the bits of ``x, y`` for spatial locality."""

    def build_axis_columns(template: str) -> dict[str, Column]:
        return {
            f"_{axis}": F.expr(template.format(axis=axis, bits=f"_{axis}"))
            for axis in "xy"
        }

    quantize_sql = "floor((least(greatest({axis}, -256), 255) + 256) * (1 << 21))"
    encoded = points.withColumns(build_axis_columns(quantize_sql))
    for shift, mask in _BIT_INTERLEAVE_STEPS:
        encoded = encoded.withColumns(
            build_axis_columns(f"({{bits}} | {{bits}} << {shift}) & {mask}")
        )
    return encoded.withColumn("z_order", F.expr("_x | _y << 1")).drop("_x", "_y")


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the rows with the first ``k`` distinct ``order_by`` values per group, ranked from 1.

    Spark plans this rank filter as a partial ``WindowGroupLimit``: each task keeps only its local
    top ``k`` per group before the shuffle, so a skewed group never lands whole in one partition.
    """
    ranked = df.withColumn(
        rank_col, F.dense_rank().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= k)


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number, globally or ``within`` each group.

    Rows must be unique on ``order_by``. They are range-partitioned and numbered per partition, so
    groups can be of any size. Only the cumulative sum of partition sizes is computed sequentially.
    """
    repartitioned = df.repartitionByRange(*within, *order_by)
    staged_df = stage(repartitioned.withColumn("_part", F.spark_partition_id())).frame
    partition_keys = [*within, "_part"]
    running_total = F.sum("_rows").over(Window.partitionBy(*within).orderBy("_part"))
    sizes = staged_df.groupBy(*partition_keys).agg(F.count("*").alias("_rows"))
    offsets = stage(
        sizes.select(*partition_keys, (running_total - F.col("_rows")).alias("_before"))
    )
    locally_numbered = staged_df.withColumn(
        "_own",
        F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by)),
    )
    numbered = lookup_join(locally_numbered, offsets, partition_keys).withColumn(
        output_col, F.expr("_before + _own - 1")
    )
    return numbered.select(*df.columns, output_col)
