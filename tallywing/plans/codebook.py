"""Dictionary encoding of frequently repeated strings to reduce sort and shuffle size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.plans.joins import NARROW_BROADCAST_BYTES, fits_broadcast, lookup_join
from tallywing.plans.staging import StagedTable, stage


@dataclass(frozen=True)
class DictionaryEncoding:
    """Maps each distinct non-null string in a column to an integer code. Order is not preserved.

    If the dictionary is too large to broadcast, encoding and decoding are no-ops, because the join
    would require the shuffle that the encoding is meant to save.
    """

    column: str
    entries: StagedTable

    @classmethod
    def of(cls, df: DataFrame, column: str) -> DictionaryEncoding:
        """Build a dictionary of the column's distinct values, scanning only that column."""
        values_df = df.select(F.col(column).alias("_text")).dropna().distinct()
        return cls(
            column,
            stage(values_df.withColumn("_code", F.monotonically_increasing_id())),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the column's strings with their codes. Every value must be in the dictionary."""
        return self._translate(df, "_text", "_code")

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace the column's codes with the original strings."""
        return self._translate(df, "_code", "_text")

    def _translate(self, df: DataFrame, source: str, target: str) -> DataFrame:
        if not fits_broadcast(self.entries, NARROW_BROADCAST_BYTES):
            return df
        joined_df = lookup_join(
            df.withColumnRenamed(self.column, source), self.entries, [source]
        )
        return joined_df.withColumnRenamed(target, self.column).select(*df.columns)
