"""Detect stored observations whose category is inconsistent with their names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.learning.classifier import (
    LEAST_REGULARIZED_PARAMS,
    CategoryModel,
    ExampleSplits,
    preview_training_data,
)
from tallywing.learning.features import NAMES, join_on_names, filter_eligible
from tallywing.plans.staging import stage
from tallywing.results import JobResult, timed
from tallywing.sources.folders import resolve_output_folder
from tallywing.sources.tables import IDENTIFIER, read_observations, write_table


@timed
def audit_categories(observations: DataFrame, folder: str) -> JobResult:
    """Train on all eligible rows, save the ``model``, and write mismatched rows to ``suspects``.

    Scoring uses the saved model, reloaded as any other application would load it. The result has
    one row per distinct combination of names and category. Nothing is written if there are no
    eligible rows.
    """
    details = {"training_rows": preview_training_data(observations)}
    examples = ExampleSplits(observations, F.lit("all"))
    examples_df = examples.frame.select(*NAMES, "category", "row_count")
    if not examples.row_count():
        placeholder_exprs = "category AS predicted_category", "1D AS stored_probability"
        return JobResult(
            examples_df.selectExpr("*", *placeholder_exprs, "false AS is_suspect"),
            0,
            0,
            details,
        )

    examples.fit(LEAST_REGULARIZED_PARAMS, "all").save(f"{folder}/model")
    model = CategoryModel.load(f"{folder}/model")
    is_suspect = F.col("category") != F.col("predicted_category")
    scored_df = stage(
        model.pipeline.transform(examples_df).select(
            *examples_df.columns,
            "predicted_category",
            model.probability_of(F.col("category")).alias("stored_probability"),
            is_suspect.alias("is_suspect"),
        )
    ).frame
    eligible_df = filter_eligible(observations).select(IDENTIFIER, *NAMES, "category")
    mismatched_df = scored_df.where("is_suspect").select(*NAMES, "predicted_category")
    suspects_df = join_on_names(eligible_df, mismatched_df).where(is_suspect)
    write_result = write_table(suspects_df, f"{folder}/suspects")
    return JobResult(scored_df, examples.row_count(), write_result.row_count, details)


def audit_stored_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a model that takes raw names, and flag categories that differ from its predictions."""
    output_dir = resolve_output_folder(spark, output, "category-audit")
    return audit_categories(read_observations(spark, data_dir), output_dir).rows
