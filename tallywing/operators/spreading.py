"""Imputation of null node values by breadth-first propagation from neighbouring nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.plans.staging import stage

_STEPS_PER_STAGE = 4


def propagate_means(nodes: DataFrame) -> DataFrame:
    """Fill null values in ``node, neighbours, value`` rows and record the ``step`` that filled each.

    Existing values have step 0. In each step, a null node takes the mean of its non-null
    neighbours. Nodes that are unreachable from any non-null node stay null.
    """
    state = nodes.withColumn("step", F.when(F.col("value").isNotNull(), 0))
    step = 0
    while True:
        for _ in range(_STEPS_PER_STAGE):
            step += 1
            state = _propagate_step(state, step)
        staged = stage(
            state, last=F.max("step"), blank=F.count_if(F.col("step").isNull())
        )
        state = staged.frame
        if staged.figures["last"] != step or not staged.figures["blank"]:
            return state.drop("neighbours")


def _propagate_step(state: DataFrame, step: int) -> DataFrame:
    """Run one round of message passing in a single shuffle.

    Every node sends its state to itself, and nodes filled in the previous step also send it to
    their neighbours. Nodes filled earlier need not, because their neighbours are already filled.
    """
    recipients = F.when(F.col("step") == step - 1, F.col("neighbours")).otherwise(
        F.array()
    )
    messages = state.withColumn(
        "target", F.explode(F.array_append(recipients, F.col("node")))
    )

    def get_current(column: str) -> Column:
        return F.first(
            F.when(F.col("target") == F.col("node"), F.col(column)), ignorenulls=True
        )

    return messages.groupBy(F.col("target").alias("node")).agg(
        get_current("neighbours").alias("neighbours"),
        F.coalesce(get_current("value"), F.avg("value")).alias("value"),
        F.coalesce(get_current("step"), F.when(F.count("value") > 0, step)).alias(
            "step"
        ),
    )
