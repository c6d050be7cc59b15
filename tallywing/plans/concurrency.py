"""Helpers that increase parallelism for steps with small inputs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_LAYER_TASKS = 256


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run each step in its own thread, with the caller's job group, tags and staging scope."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        wrapped_steps = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
        return [future.result() for future in futures]


def repartition_areas(areas: DataFrame) -> DataFrame:
    """Repartition a layer for parallelism, as it is often one file that only one task can read."""
    parallelism = areas.sparkSession.sparkContext.defaultParallelism
    return areas.repartition(min(parallelism, _MAX_LAYER_TASKS))
