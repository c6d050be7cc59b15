"""``predict-category``: tune, train and evaluate the classifier of names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.learning.classifier import Experiment, preview_training_data
from tallywing.learning.features import NAMES, join_on_names
from tallywing.plans.concurrency import run_concurrently
from tallywing.results import JobResult, timed
from tallywing.sources.stores import read_store
from tallywing.sources.tables import table_path

_MAX_DISPLAYED_EXAMPLES = 10


@timed
def classify_names(
    spark: SparkSession, store: str, output: str | None = None
) -> JobResult:
    """Tune and train a name-to-category classifier, and evaluate it on a 20% test split.

    The result contains every row in the four target categories. If ``output`` is given, the trained
    model is saved there.
    """
    observations = read_store(spark, store)
    experiment, input_count, preview = run_concurrently(
        spark,
        lambda: Experiment(observations),
        observations.count,
        lambda: preview_training_data(observations),
    )
    result_df = experiment.rows.withColumn("held_out", F.col("part") == "test").drop(
        "part"
    )
    if experiment.examples.row_count("fit", "validation"):
        experiment_result = experiment.run()
        if output:
            experiment_result.model.save(output)
        predictions_df = experiment_result.scored.select(*NAMES, "predicted_category")
        result_df = join_on_names(result_df, predictions_df).withColumn(
            "predicted_category", F.when(F.col("held_out"), F.col("predicted_category"))
        )
        examples_df = experiment_result.scored.select(
            *NAMES, "category", "predicted_category"
        )
        examples = [row.asDict() for row in examples_df.take(_MAX_DISPLAYED_EXAMPLES)]
        details = experiment_result.summary() | {"examples": examples}
    else:
        result_df = result_df.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
        details = {"not_trained": "the store has no rows to learn from"}
    details["training_rows"] = preview
    return JobResult(result_df, input_count, experiment.examples.row_count(), details)


def predict_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the category classifier and predict categories for the held-out observations."""
    return classify_names(spark, table_path(data_dir, "observations"), output).rows
