"""Point-in-range joins on dates and coordinates, run as equi-joins on a multi-level grid index.

Ranges vary from a few streets to the whole world, so no single resolution suits them all. Each
range is indexed in the finest grid in which it covers few cells, and each point probes one cell in
every populated grid. A range belongs to exactly one grid, so the join produces no duplicate pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import StagedTable, stage

# Cell size of each grid, finest first. The last grid has at most two cells per axis.
_CELL_SIZES = {
    "degrees": (2.0**-11, 2.0**-7, 2.0**-3, 2.0, 256.0, 256.0),
    "days": (512.0, 256.0, 128.0, 128.0, 32.0, 2.0**22),
}
_GRID_COUNT = len(_CELL_SIZES["days"])
# Values are clamped to these limits so that a cell index fits in 20 bits.
_AXIS_LIMITS = {"degrees": 255, "days": 2**21}
_CELLS_PER_AXIS = 2**20
_MAX_CELLS_PER_RANGE = 64


@dataclass(frozen=True)
class Axis:
    """An index dimension: a point column and the range columns holding its inclusive bounds."""

    value: str
    low: str
    high: str
    unit: str

    def cell(self, column: str, grid: int | str) -> str:
        """Return SQL for the index of the cell containing ``column`` on this axis."""
        value_sql = f"unix_date({column})" if self.unit == "days" else column
        sizes_sql = ", ".join(f"{size}D" for size in _CELL_SIZES[self.unit])
        limit = _AXIS_LIMITS[self.unit]
        return f"floor(least(greatest({value_sql}, -{limit}), {limit}) / array({sizes_sql})[{grid}])"

    def span(self, grid: int | str) -> tuple[str, str]:
        """Return SQL for the first and last cell index of a range."""
        return self.cell(self.low, grid), self.cell(self.high, grid)


DATE_AXES = (Axis("observation_date", "start_date", "end_date", "days"),)
BOX_AXES = (
    Axis("x", "x_min", "x_max", "degrees"),
    Axis("y", "y_min", "y_max", "degrees"),
)


@dataclass(frozen=True)
class RangeIndex:
    """A grid index with one row per range and covered cell, up to 64 cells per range."""

    cells: StagedTable
    axes: Sequence[Axis]

    @classmethod
    def build(
        cls, ranges: DataFrame, axes: Sequence[Axis] = DATE_AXES + BOX_AXES
    ) -> RangeIndex:
        """Index ranges along the given axes, dropping those with null or reversed bounds."""
        spans = (axis.span("grid") for axis in axes)
        cell_count = " * ".join(f"({last} - {first} + 1)" for first, last in spans)
        eligible_grids = f"filter(sequence(0, {_GRID_COUNT - 1}), grid -> {cell_count} <= {_MAX_CELLS_PER_RANGE})"
        valid_ranges = ranges.where(
            " AND ".join(f"{axis.low} <= {axis.high}" for axis in axes)
        )
        indexed = valid_ranges.selectExpr("*", f"{eligible_grids}[0] AS _grid")
        for axis in axes:
            first, last = axis.span("_grid")
            cell_indices = F.expr(f"sequence({first}, {last})")
            indexed = indexed.withColumn(f"_cell_{axis.value}", F.explode(cell_indices))
        cell_key = _cell_key_sql("_grid", (f"_cell_{axis.value}" for axis in axes))
        cells = indexed.selectExpr(*ranges.columns, "_grid", f"{cell_key} AS _cell")
        staged = stage(cells, grids=F.collect_set("_grid"))
        return cls(staged.select(*ranges.columns, "_cell"), axes)

    def join(self, points: DataFrame) -> DataFrame:
        """Join each point to every range that contains it, keeping the columns of both."""
        cell_keys = (
            _cell_key_sql(grid, (axis.cell(axis.value, grid) for axis in self.axes))
            for grid in sorted(self.cells.figures["grids"]) or [0]
        )
        probes = points.selectExpr(
            "*", f"explode(array({', '.join(cell_keys)})) AS _cell"
        )
        predicates = (
            f"{axis.value} BETWEEN {axis.low} AND {axis.high}" for axis in self.axes
        )
        return (
            lookup_join(probes, self.cells, ["_cell"])
            .where(" AND ".join(predicates))
            .drop("_cell")
        )


def _cell_key_sql(grid: int | str, cells: Iterable[str]) -> str:
    """Return SQL that packs the grid and per-axis cell indices into a single long join key."""
    return reduce(
        lambda key, cell: f"({key}) * {_CELLS_PER_AXIS}L + {cell}", cells, str(grid)
    )
