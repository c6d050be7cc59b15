"""Find frequent keys using mergeable Misra-Gries summaries (Agarwal et al., PODS 2012)."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.arrow import chunk_batches
from tallywing.plans.staging import stage


def find_heavy_hitters(
    df: DataFrame, key_cols: Sequence[str], support: float, error: float
) -> DataFrame:
    """Return all keys with a frequency of at least ``support``, and none below ``support - error``.

    ``row_estimate`` undercounts a key's rows by less than ``error * total_rows``; ``total_rows`` is
    exact. The input is scanned once, and each task keeps and shuffles only ``1 / error`` counters,
    regardless of key cardinality.
    """
    key_cols, max_counters = list(key_cols), math.ceil(1 / error)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, row_count = [], 0
        for chunk in chunk_batches(batches):
            row_count += sum(batch.num_rows for batch in chunk)
            merged = pa.Table.from_batches([*summary, *chunk]).group_by(
                key_cols, use_threads=False
            )
            merged = merged.aggregate([("kept", "sum")])
            counts = merged["kept_sum"].to_numpy()
            top_idx = np.argsort(-counts)[: max_counters + 1]
            decrement = counts[top_idx[-1]] if len(top_idx) > max_counters else 0
            reduced = (
                merged.select(key_cols)
                .take(top_idx)
                .append_column("kept", [counts[top_idx] - decrement])
            )
            summary = reduced.cast(chunk[0].schema).combine_chunks().to_batches()
        for batch in summary:
            # Store the partition's row count on the first row only, so it is summed once.
            yield batch.append_column(
                "seen", pa.array([row_count] + [0] * (batch.num_rows - 1))
            )

    unit_counts = df.select(*key_cols, F.lit(1).cast("bigint").alias("kept"))
    summaries = unit_counts.mapInArrow(
        summarise_partition, f"{unit_counts.schema.toDDL()}, seen bigint"
    )
    merged = stage(
        summaries.groupBy(*key_cols).agg(
            F.sum("kept").alias("kept"), F.sum("seen").alias("seen")
        ),
        total=F.sum("seen"),
    )
    total = merged.figures["total"] or 0
    return merged.frame.where(F.col("kept") >= (support - error) * total).select(
        *key_cols,
        F.col("kept").alias("row_estimate"),
        F.lit(total).cast("bigint").alias("total_rows"),
    )
