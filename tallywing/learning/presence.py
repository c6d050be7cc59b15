"""An additive logistic model that predicts species presence from location and season.

The log-odds of presence are a sum of effects: the month, progressively finer grid cells, and each
region's season. Each effect is one Newton step on the residuals of the previous effects, shrunk
toward zero where visits are sparse. Well-sampled cells are therefore driven by their own data,
while unvisited cells fall back on the coarser effects.

Training needs only counts per finest cell and month. Every effect except the month is local to a
region of 16 by 16 cells, so regions are fitted in parallel, each from at most 3,072 counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.ecology.visits import VISIT_KEY, filter_visit_observations
from tallywing.functions.counts import is_species
from tallywing.parameters import DEFAULT_SPECIES
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import StagedTable, stage
from tallywing.sources.tables import read_observations

FORECAST_START_DATE = date(2018, 1, 1)

_CELLS_PER_DEGREE = 8
_CELLS_PER_REGION_SIDE = 16
# Slot dimensions within a region: (cell x, cell y, month), with December as month 0.
_SLOT_SHAPE = (_CELLS_PER_REGION_SIDE, _CELLS_PER_REGION_SIDE, 12)
# Resolution of each regional effect, in fitting order: (side length in cells, span in months).
_EFFECT_RESOLUTIONS = ((16, 12), (8, 12), (4, 12), (16, 3), (1, 12))
_SHRINKAGE = 10.0


@dataclass(frozen=True)
class PresenceModel:
    """A fitted model: monthly log-odds plus per-slot ``effects`` for each visited ``region``."""

    by_month: list[float]
    regions: StagedTable

    @classmethod
    def fit(cls, visits: DataFrame) -> PresenceModel:
        """Fit the model on visits with columns ``x, y, observation_date, is_present``."""

        def sum_by_month(col_name: str) -> Column:
            sum_exprs = (
                f"coalesce(sum(if(slot % 12 = {n}, {col_name}, 0)), 0)"
                for n in range(12)
            )
            return F.expr(f"array({', '.join(sum_exprs)})")

        by_slot = visits.withColumns(_build_region_slot_columns()).groupBy(
            "region", "slot"
        )
        counts = stage(
            by_slot.agg(
                F.count("*").alias("visits"), F.count_if("is_present").alias("present")
            ),
            visits=sum_by_month("visits"),
            present=sum_by_month("present"),
        )
        n_visits, n_present = (
            np.array(counts.figures[name]) for name in ("visits", "present")
        )
        intercept = np.log(
            (n_present.sum() + 1) / (n_visits.sum() - n_present.sum() + 1)
        )
        monthly_log_odds = intercept + _newton_step(
            intercept, n_visits, n_present, np.arange(12)
        )

        def fit_region(region_counts: pa.Table) -> pa.Table:
            effects = _fit_region_effects(region_counts, monthly_log_odds)
            return pa.table(
                {"region": region_counts["region"][:1], "effects": [effects]}
            )

        by_region = counts.frame.groupBy("region")
        effects_df = by_region.applyInArrow(
            fit_region, "region bigint, effects array<double>"
        )
        return cls(monthly_log_odds.tolist(), stage(effects_df))

    def predict(self, visits: DataFrame) -> DataFrame:
        """Add the ``probability`` of presence to rows with ``x, y, observation_date``."""
        joined_df = lookup_join(
            visits.withColumns(_build_region_slot_columns()),
            self.regions,
            ["region"],
            "left",
        )
        month_log_odds = F.get(F.lit(self.by_month), F.col("slot") % 12)
        log_odds = month_log_odds + F.coalesce(F.get("effects", "slot"), F.lit(0.0))
        return joined_df.select(
            *visits.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
        )


def _build_region_slot_columns() -> dict[str, Column]:
    cell_x, cell_y = (f"floor(({axis} + 180) * {_CELLS_PER_DEGREE})" for axis in "xy")
    cell_index = f"{cell_x} % {_CELLS_PER_REGION_SIDE} * {_CELLS_PER_REGION_SIDE} + {cell_y} % {_CELLS_PER_REGION_SIDE}"
    return {
        "region": F.expr(
            f"shiftleft({cell_x} DIV {_CELLS_PER_REGION_SIDE}, 16) + {cell_y} DIV {_CELLS_PER_REGION_SIDE}"
        ),
        "slot": F.expr(f"int({cell_index}) * 12 + month(observation_date) % 12"),
    }


def _fit_region_effects(counts: pa.Table, monthly_log_odds: np.ndarray) -> np.ndarray:
    """Return the summed effects for every slot in a region, including unvisited slots."""
    cell_x, cell_y, month = np.indices(_SLOT_SHAPE).reshape(3, -1)
    n_visits, n_present = (
        np.bincount(counts["slot"], counts[name], len(month))
        for name in ("visits", "present")
    )
    effects = np.zeros(len(month))
    for side, month_span in _EFFECT_RESOLUTIONS:
        group_ids = np.ravel_multi_index(
            (cell_x // side, cell_y // side, month // month_span), _SLOT_SHAPE
        )
        effects += _newton_step(
            monthly_log_odds[month] + effects, n_visits, n_present, group_ids
        )
    return effects


def _newton_step(
    log_odds: np.ndarray,
    n_visits: np.ndarray,
    n_present: np.ndarray,
    group_ids: np.ndarray,
) -> np.ndarray:
    """Compute a regularized log-odds update per group and return it for each input element."""
    probability = 1 / (1 + np.exp(-log_odds))
    residual = np.bincount(group_ids, n_present - n_visits * probability)
    variance = np.bincount(group_ids, n_visits * probability * (1 - probability))
    return (residual / (variance + _SHRINKAGE))[group_ids]


def forecast_presence(
    observations: DataFrame, species: str, cutoff_date: date
) -> DataFrame:
    """Train on visits before ``cutoff_date`` and predict presence for visits on or after it."""
    is_present = (F.count_if(is_species(species)) > 0).alias("is_present")
    visits = filter_visit_observations(observations).groupBy(*VISIT_KEY).agg(is_present)
    is_training = F.col("observation_date") < cutoff_date
    return PresenceModel.fit(visits.where(is_training)).predict(
        visits.where(~is_training)
    )


def species_presence_model(
    spark: SparkSession, data_dir: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Predict whether a species is present on later visits, using only location and date."""
    return forecast_presence(
        read_observations(spark, data_dir), species, FORECAST_START_DATE
    )
