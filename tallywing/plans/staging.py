"""Materialization of intermediate results in the shared working folder.

Staging truncates a plan's lineage in a way that survives executor loss, lets several branches
reuse one computation, and collects size statistics for downstream planning decisions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from tallywing.sources.folders import OwnedFolder
from tallywing.sources.tables import write_table

_WORD_BYTES = 8
_staging_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "staging_scope", default=None
)


@dataclass(frozen=True)
class StagedTable:
    """A staged table with its estimated in-memory size and any requested metrics (``figures``)."""

    frame: DataFrame
    row_count: int
    column_bytes: dict[str, int]
    figures: dict[str, Any]

    @property
    def byte_count(self) -> int:
        """The uncompressed size of all rows, in bytes."""
        return sum(self.column_bytes.values())

    def select(self, *columns: str) -> StagedTable:
        """Select the given columns and keep only their size statistics."""
        sizes = {column: self.column_bytes[column] for column in columns}
        return replace(self, frame=self.frame.select(*columns), column_bytes=sizes)

    def where(self, condition: Column) -> StagedTable:
        """Filter rows, keeping the unfiltered statistics as upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def with_numbers(self, columns: dict[str, Column]) -> StagedTable:
        """Add numeric columns, which are not materialized and are recomputed on every read."""
        return self.repeated(self.frame.withColumns(columns), self.row_count)

    def repeated(self, frame: DataFrame, max_rows: float) -> StagedTable:
        """Wrap a derived DataFrame, estimating its size from this table's statistics.

        ``frame`` holds at most ``max_rows`` rows copied from this table and may add numeric columns.
        """
        row_count = math.ceil(max_rows)
        sizes = {
            field.name: row_count
            * (_fixed_bytes(field.dataType) or self._mean_bytes(field.name))
            for field in frame.schema
        }
        return replace(self, frame=frame, row_count=row_count, column_bytes=sizes)

    def _mean_bytes(self, column: str) -> int:
        return math.ceil(self.column_bytes[column] / max(1, self.row_count))


def stage(frame: DataFrame, **figures: Column) -> StagedTable:
    """Materialize the DataFrame to a scratch table and collect the aggregates in ``figures``."""
    return _stage_in_scope(_staging_scope.get(), frame, **figures)


def _stage_in_scope(
    scope: list[OwnedFolder] | None, frame: DataFrame, **figures: Column
) -> StagedTable:
    folder = OwnedFolder.scratch(frame.sparkSession)
    if scope is not None:
        scope.append(folder)
    return _to_staged_table(
        *write_table(frame, str(folder), **_size_aggregates(frame), **figures)
    )


def measure_table(stored_df: DataFrame) -> StagedTable:
    """Compute the row count and estimated in-memory size of an already written table."""
    size_aggs = (agg.alias(name) for name, agg in _size_aggregates(stored_df).items())
    metrics = stored_df.agg(F.count("*").alias("_rows"), *size_aggs).first().asDict()
    return _to_staged_table(stored_df, metrics.pop("_rows"), metrics)


@contextmanager
def staging_scope() -> Iterator[Callable[..., StagedTable]]:
    """Delete the tables staged inside the block on exit, so loops do not accumulate scratch data.

    Yields a variant of ``stage`` bound to the parent scope, for results that must outlive the block.
    """
    stage_in_parent = partial(_stage_in_scope, _staging_scope.get())
    folders: list[OwnedFolder] = []
    token = _staging_scope.set(folders)
    try:
        yield stage_in_parent
    finally:
        _staging_scope.reset(token)
        for folder in folders:
            folder.discard()


def _size_aggregates(frame: DataFrame) -> dict[str, Column]:
    variable_width_fields = (
        field for field in frame.schema if _fixed_bytes(field.dataType) is None
    )
    return {
        f"_bytes_{field.name}": _total_bytes(field) for field in variable_width_fields
    }


def _to_staged_table(
    stored_df: DataFrame, row_count: int, metrics: dict[str, Any]
) -> StagedTable:
    widths = {field.name: _fixed_bytes(field.dataType) for field in stored_df.schema}
    column_bytes = {
        name: row_count * width if width else metrics.pop(f"_bytes_{name}") or 0
        for name, width in widths.items()
    }
    return StagedTable(stored_df, row_count, column_bytes, metrics)


def _fixed_bytes(data_type: DataType) -> int | None:
    """Return the size in bytes of a fixed-width type, or None for a variable-width type."""
    if isinstance(data_type, StructType):
        sizes = [_fixed_bytes(field.dataType) for field in data_type]
        return None if None in sizes else 2 * _WORD_BYTES + sum(sizes)
    is_variable_width = isinstance(
        data_type, (StringType, BinaryType, ArrayType, VectorUDT)
    )
    return None if is_variable_width else _WORD_BYTES


def _total_bytes(field: StructField) -> Column:
    """Return an aggregate estimating a column's in-memory size, which compressed files understate."""
    if isinstance(field.dataType, VectorUDT):
        num_values = F.array_size(F.unwrap_udt(field.name)["values"])
        return F.sum((num_values + 4) * (2 * _WORD_BYTES))
    return F.expr(f"sum({_value_bytes_sql(f'`{field.name}`', field.dataType)})")


def _value_bytes_sql(expr: str, data_type: DataType) -> str:
    if (fixed_size := _fixed_bytes(data_type)) is not None:
        return str(fixed_size)
    if isinstance(data_type, StructType):
        size_sql = " + ".join(
            _value_bytes_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
        )
    elif not isinstance(data_type, ArrayType):
        size_sql = f"octet_length({expr})"
    elif (element_size := _fixed_bytes(data_type.elementType)) is not None:
        size_sql = f"array_size({expr}) * {element_size}"
    else:
        element_size = _value_bytes_sql("item", data_type.elementType)
        size_sql = f"aggregate({expr}, 0, (total, item) -> total + {element_size})"
    return f"{2 * _WORD_BYTES} + coalesce({size_sql}, 0)"
