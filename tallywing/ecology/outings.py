"""Aggregate raw observations into outings (checklists) to measure survey effort.

An outing that did not report a species is evidence of its absence, which individual observations
cannot provide.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.counts import species_bird_count, is_species
from tallywing.functions.geometry import is_valid_point
from tallywing.functions.text import parse_iso_day
from tallywing.ingest.quality import get_latest_versions
from tallywing.operators.polygon_index import PolygonIndex
from tallywing.parameters import DEFAULT_SPECIES
from tallywing.plans.concurrency import run_concurrently
from tallywing.plans.staging import stage, staging_scope
from tallywing.sources.folders import resolve_output_folder
from tallywing.sources.layers import read_current_layer
from tallywing.sources.tables import read_table, write_table

CHECKLIST_KEY = "checklist_id"


def outings(raw_observations: DataFrame, areas: DataFrame, species: str) -> DataFrame:
    """Return one row per outing, aggregated from the latest version of each observation.

    Conflicting observers, dates or points resolve to the most frequent valid value, with ties broken
    by the smallest value. A point on a boundary is assigned the lowest matching ZIP code.
    """
    latest = get_latest_versions(raw_observations, CHECKLIST_KEY, "observer_id").dropna(
        subset=CHECKLIST_KEY
    )
    observations, index = run_concurrently(
        raw_observations.sparkSession,
        lambda: stage(latest).frame,
        lambda: PolygonIndex.build(areas),
    )
    checklists = observations.groupBy(CHECKLIST_KEY).agg(
        F.count_distinct("common_name").alias("name_count"),
        (F.count_if(is_species(species)) > 0).alias("is_present"),
        F.sum(species_bird_count(species)).alias("species_birds"),
    )
    metric_cols = checklists.drop(CHECKLIST_KEY).columns
    attributes = {
        "observer_id": F.col("observer_id"),
        "observation_date": parse_iso_day(F.col("observation_date")),
        "point": F.when(is_valid_point(), F.struct("x", "y")),
    }
    for name, value in attributes.items():
        checklists = checklists.join(
            _get_mode_per_checklist(observations, name, value), CHECKLIST_KEY, "left"
        )
    base_cols = (CHECKLIST_KEY, "observer_id", "observation_date")
    geocoded = index.with_codes(
        stage(checklists.select(*base_cols, "point.*", *metric_cols)).frame
    )
    return geocoded.select(
        *base_cols, "x", "y", F.array_min("zipcodes").alias("zipcode"), *metric_cols
    )


def compute_effort_by_zip(outings_df: DataFrame) -> DataFrame:
    """Compute the outing count, distinct observers and species reporting rate per ZIP code."""
    geocoded = outings_df.dropna(subset="zipcode")
    return geocoded.groupBy("zipcode").agg(
        F.count("*").alias("outings"),
        F.count_distinct("observer_id").alias("observers"),
        F.avg(F.col("is_present").cast("int")).alias("reporting_rate"),
    )


def _get_mode_per_checklist(
    observations: DataFrame, name: str, value: Column
) -> DataFrame:
    value_counts = (
        observations.where(value.isNotNull())
        .groupBy(CHECKLIST_KEY, value.alias(name))
        .count()
    )
    return value_counts.groupBy(CHECKLIST_KEY).agg(
        F.min(F.struct(-F.col("count"), name))[name].alias(name)
    )


def outing_detections(
    spark: SparkSession,
    data_dir: str,
    species: str = DEFAULT_SPECIES,
    output: str | None = None,
) -> DataFrame:
    """Write one species' presence or absence per outing, and the survey effort per ZIP code."""
    output_dir = resolve_output_folder(spark, output, "outings")
    raw_observations = read_table(spark, data_dir, "raw_observations")
    with staging_scope():
        outings_df = outings(
            raw_observations, read_current_layer(spark, data_dir), species
        )
        written_df = write_table(outings_df, f"{output_dir}/outings").frame
    write_table(compute_effort_by_zip(written_df), f"{output_dir}/effort")
    return written_df
