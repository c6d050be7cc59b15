"""Run a single job by name, or the five core jobs as a resumable pipeline."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallywing.ingest.boundaries import prepare_layer
from tallywing.ingest.exports import ingest_exports
from tallywing.ingest.incremental import load_new_exports
from tallywing.jobs.classify import classify_names
from tallywing.jobs.prepare import prepare_data
from tallywing.jobs.range_report import report_range
from tallywing.jobs.share_layer import zipcode_ratio
from tallywing.jobs.species_counts import time_analysis
from tallywing.parameters import (
    DEFAULT_BOX,
    DEFAULT_DATES,
    DEFAULT_SPECIES,
    ArgumentError,
    BoundingBox,
    DateRange,
    validate_output_path,
)
from tallywing.results import JobResult
from tallywing.sources.folders import HadoopPath
from tallywing.sources.layers import CODE_ATTRIBUTE
from tallywing.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Maps each parameter to its CLI argument names and the function that parses their values.
PARAMETERS: dict[str, tuple[tuple[str, ...], Callable[..., Any]]] = {
    "exports": (("CSV_PATH",), str),
    "landing": (("CSV_FOLDER",), str),
    "store": (("STORE",), str),
    "species": (("SPECIES",), str),
    "dates": (("START", "END"), DateRange.parse),
    "box": (("X_MIN", "Y_MIN", "X_MAX", "Y_MAX"), BoundingBox.parse),
}
_INPUTS = ("exports", "landing", "store", "layer")


@dataclass(frozen=True)
class Job:
    """A job definition: entry point, positional parameters, required paths and options."""

    run: Callable[..., JobResult]
    positional: tuple[str, ...]
    required: tuple[str, ...] = ("output",)
    optional: tuple[str, ...] = ()

    def words(self) -> list[str]:
        """Return the names of the positional CLI arguments, in order."""
        return [
            arg_name for name in self.positional for arg_name in PARAMETERS[name][0]
        ]


_WITH_LAYER = ("layer", "output")
CORE_JOBS = {
    "prepare-data": Job(prepare_data, ("exports",), _WITH_LAYER, ("code_attribute",)),
    "zipcode-ratio": Job(
        zipcode_ratio, ("store", "species"), _WITH_LAYER, ("code_attribute", "parts")
    ),
    "time-analysis": Job(time_analysis, ("store", "dates"), optional=("parts",)),
    "range-report": Job(report_range, ("store", "dates", "box"), optional=("parts",)),
    "predict-category": Job(classify_names, ("store",), (), ("output",)),
}
JOBS = CORE_JOBS | {
    "prepare-layer": Job(prepare_layer, (), _WITH_LAYER, ("code_attribute",)),
    "load-new": Job(load_new_exports, ("landing",), _WITH_LAYER, ("code_attribute",)),
    "ingest-exports": Job(ingest_exports, ("exports",)),
}


def parse_job(name: str, arguments: Sequence[str], **options: Any) -> dict[str, Any]:
    """Validate a job's name and raw arguments without running it; return the parsed parameters."""
    if name not in JOBS:
        raise ArgumentError(f"unknown job {name!r}; the jobs are {', '.join(JOBS)}")
    job = JOBS[name]
    if len(arguments) != len(job.words()):
        raise ArgumentError(f"{name} takes the arguments {' '.join(job.words())}")
    if missing := [path for path in job.required if not options.get(path)]:
        raise ArgumentError(f"{name} needs a path for {' and '.join(missing)}")
    option_names = job.required + job.optional
    parameters = {
        option: options[option]
        for option in option_names
        if options.get(option) is not None
    }
    if parameters.get("parts", 1) < 1:
        raise ArgumentError("an output has at least one part")
    remaining_args = iter(arguments)
    for parameter in job.positional:
        arg_names, parse = PARAMETERS[parameter]
        parameters[parameter] = parse(*[next(remaining_args) for _ in arg_names])
    validate_output_path(parameters.get("output"), *map(parameters.get, _INPUTS))
    return parameters


def run_job(
    spark: SparkSession, name: str, *arguments: str, **options: Any
) -> JobResult:
    """Run one job, as in ``run_job(spark, "time-analysis", store, start, end, output=folder)``."""
    parameters = parse_job(name, arguments, **options)
    return JOBS[name].run(spark, **parameters)


def run_chain(
    spark: SparkSession,
    exports: str,
    layer: str,
    output: str,
    species: str = DEFAULT_SPECIES,
    dates: DateRange = DEFAULT_DATES,
    box: BoundingBox = DEFAULT_BOX,
    code_attribute: str = CODE_ATTRIBUTE,
) -> DataFrame:
    """Run the five core jobs in order, writing to subdirectories of ``output``.

    Downstream jobs read the store written by the first job. Completed jobs are checkpointed in
    ``progress.json``. An interrupted run resumes from the first job that is incomplete or whose
    parameters have changed, provided that the input files are unchanged. Any other run starts from
    the first job.
    """
    config = {"exports": exports, "layer": layer, "code_attribute": code_attribute}
    config |= {
        "store": f"{output}/prepare-data",
        "species": species,
        "dates": dates,
        "box": box,
    }
    for name in CORE_JOBS:
        validate_output_path(f"{output}/{name}", exports, layer)
    progress_path = HadoopPath(spark, f"{output}/progress.json")
    completed_jobs = _read_progress(progress_path)
    fingerprint = _compute_fingerprint(spark, exports, layer)
    if len(completed_jobs) == len(CORE_JOBS):
        completed_jobs = []
    for index, (name, job) in enumerate(CORE_JOBS.items()):
        parameter_names = job.positional + job.required + job.optional
        parameters = {key: config[key] for key in parameter_names if key in config}
        parameters |= {"output": f"{output}/{name}"} if "output" in job.required else {}
        entry = {
            "job_name": name,
            "parameters": repr(parameters),
            "inputs": fingerprint,
        }
        if (
            index < len(completed_jobs)
            and entry.items() <= completed_jobs[index].items()
        ):
            log.info("%s: finished before the stop", name)
            continue
        del completed_jobs[index:]
        _write_progress(progress_path, completed_jobs)
        completed_jobs.append(entry | job.run(spark, **parameters).summary())
        _write_progress(progress_path, completed_jobs)
    schema = "job_name string, rows_in bigint, rows_out bigint, seconds double"
    return create_small_df(spark, completed_jobs, schema)


def _compute_fingerprint(spark: SparkSession, *paths: str) -> list[int]:
    """Return the file count under ``paths`` and a hash of the file paths, sizes and mtimes."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    fingerprint_df = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return list(fingerprint_df.first())


def _read_progress(progress_path: HadoopPath) -> list[dict[str, Any]]:
    try:
        return json.loads(progress_path.read_text()) if progress_path.exists() else []
    except json.JSONDecodeError:
        log.warning("%s was cut off; starting from the first job", progress_path)
        return []


def _write_progress(
    progress_path: HadoopPath, completed_jobs: list[dict[str, Any]]
) -> None:
    progress_path.write_text(json.dumps(completed_jobs, indent=2, default=str))
