"""``zipcode-ratio``: a shapefile of one species' share of the birds in each ZIP area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.parameters import DEFAULT_SPECIES
from tallywing.plans.concurrency import run_concurrently
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage
from tallywing.reports.shares import compute_species_share
from tallywing.results import JobResult, timed
from tallywing.sources.folders import resolve_output_folder
from tallywing.sources.layers import CODE_ATTRIBUTE, read_published_layer
from tallywing.sources.shapefile import read_shapefiles
from tallywing.sources.shapefile_writer import write_shapefile
from tallywing.sources.stores import read_store
from tallywing.sources.tables import table_path


@timed
def zipcode_ratio(
    spark: SparkSession,
    store: str,
    species: str,
    layer: str,
    output: str,
    code_attribute: str = CODE_ATTRIBUTE,
    parts: int = 1,
) -> JobResult:
    """Write a shapefile of one species' share of the bird count in each area with observations."""
    observations = read_store(spark, store)
    shares, areas, input_count = run_concurrently(
        spark,
        lambda: stage(
            compute_species_share(observations, species),
            species_birds=F.sum("species_birds"),
        ),
        lambda: stage(read_published_layer(spark, layer, code_attribute)),
        observations.count,
    )
    joined_df = lookup_join(areas.frame, shares, ["zipcode"]).select(
        "zipcode", "rings", "ratio"
    )
    output_count = write_shapefile(joined_df, output, parts)
    written_df = read_shapefiles(
        spark, output, {"zipcode": "string", "ratio": "double"}
    )
    details = {
        "species": species,
        "species_birds": shares.figures["species_birds"] or 0,
    }
    return JobResult(
        written_df.select(*joined_df.columns), input_count, output_count, details
    )


def zip_species_ratio_layer(
    spark: SparkSession,
    data_dir: str,
    species: str = DEFAULT_SPECIES,
    output: str | None = None,
) -> DataFrame:
    """Write one species' share per ZIP area as a shapefile, and return the file's contents."""
    store = table_path(data_dir, "observations")
    layer = table_path(data_dir, "zip_archives")
    output_dir = resolve_output_folder(spark, output, "share-layer")
    return zipcode_ratio(spark, store, species, layer, output_dir).rows
