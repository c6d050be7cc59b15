"""Command-line interface for individual jobs, the core job pipeline and named queries."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from typing import Any

from pyspark.errors import AnalysisException

from tallywing.catalog import QUERIES
from tallywing.jobs.runner import JOBS, PARAMETERS, parse_job, run_chain
from tallywing.parameters import ArgumentError, validate_output_path
from tallywing.session import build_session
from tallywing.sources.tables import SCHEMAS, table_path, write_table
from tallywing.sources.versions import VersionedFolder

_FLAG_SPECS = {
    "layer": {
        "help": "boundary shapefiles (zipped or not), their decoded or their prepared form"
    },
    "output": {"help": "the folder to write to"},
    "code_attribute": {
        "help": "the layer's attribute with the ZIP code; by default ZCTA5CE10"
    },
    "parts": {"type": int, "help": "write so many files in parallel instead of one"},
    "max_zoom": {"type": int, "help": "the deepest zoom level of image tiles"},
    "outlines_from": {
        "type": int,
        "help": "the first zoom level at which tiles show outlines",
    },
}
_QUERY_FLAGS = ("output", "max_zoom", "outlines_from")
_CHAIN_OPTIONS = ("species", "dates", "box")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Arguments are validated before Spark starts."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallywing").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except ArgumentError as error:
        print(f"tallywing: {error}", file=sys.stderr)
        return 2
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        print(
            f"tallywing: {error.getMessageParameters()['path']} does not exist",
            file=sys.stderr,
        )
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallywing",
        description="Spark jobs over bird sightings. Dates are MM/dd/yyyy.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=_get_docstring_summary(job.run))
        subparser.set_defaults(run=_run_job)
        for arg_name in job.words():
            subparser.add_argument(arg_name)
        _add_flags(subparser, job.required, job.optional)

    chain_parser = subparsers.add_parser(
        "run-all", help="Run the five core jobs, resuming after a stop."
    )
    chain_parser.set_defaults(run=_run_chain)
    chain_parser.add_argument("CSV_PATH")
    _add_flags(chain_parser, ("layer", "output"), ("code_attribute",))

    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of Parquet tables."
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument("NAME")
    query_parser.add_argument("DATA_DIR")
    _add_flags(query_parser, (), _QUERY_FLAGS)
    query_parser.add_argument(
        "--save", help="write the result rows here as Parquet instead of a preview"
    )

    for subparser in (chain_parser, query_parser):
        for option in _CHAIN_OPTIONS:
            arg_names, _ = PARAMETERS[option]
            subparser.add_argument(
                f"--{option}", nargs=len(arg_names), metavar=arg_names
            )
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        run=_list_queries
    )

    superseded_parser = subparsers.add_parser(
        "superseded", help="List a folder's data that may be removed."
    )
    superseded_parser.set_defaults(run=_list_superseded)
    superseded_parser.add_argument("FOLDER")
    superseded_parser.add_argument(
        "--keep", type=int, default=10, help="how many versions stay readable"
    )
    return parser


def _add_flags(
    parser: argparse.ArgumentParser, required: Sequence[str], optional: Sequence[str]
) -> None:
    for flag in (*required, *optional):
        option_string = "--" + flag.replace("_", "-")
        parser.add_argument(
            option_string, required=flag in required, **_FLAG_SPECS[flag]
        )


def _run_job(arguments: argparse.Namespace) -> None:
    job, arg_values = JOBS[arguments.command], vars(arguments)
    flags = _get_flag_values(arguments, *job.required, *job.optional)
    parameters = parse_job(
        arguments.command, [arg_values[name] for name in job.words()], **flags
    )
    print(
        json.dumps(
            job.run(build_session(), **parameters).summary(), indent=2, default=str
        )
    )


def _run_chain(arguments: argparse.Namespace) -> None:
    options = _parse_options(arguments) | _get_flag_values(arguments, "code_attribute")
    paths = arguments.CSV_PATH, arguments.layer, arguments.output
    run_chain(build_session(), *paths, **options).show()


def _run_query(arguments: argparse.Namespace) -> None:
    if arguments.NAME not in QUERIES:
        raise ArgumentError(
            f"unknown query {arguments.NAME!r}; 'tallywing list' names them all"
        )
    query = QUERIES[arguments.NAME]
    options = _parse_options(arguments) | _get_flag_values(arguments, *_QUERY_FLAGS)
    if unsupported := sorted(
        options.keys() - inspect.signature(query).parameters.keys()
    ):
        raise ArgumentError(f"{arguments.NAME} takes no --{', --'.join(unsupported)}")
    for output_dir in (arguments.output, arguments.save):
        validate_output_path(
            output_dir, *(table_path(arguments.DATA_DIR, table) for table in SCHEMAS)
        )
    validate_output_path(arguments.save, arguments.output)
    result = query(build_session(), arguments.DATA_DIR, **options)
    if arguments.save:
        print(
            f"saved {write_table(result, arguments.save).row_count} rows to {arguments.save}"
        )
    else:
        result.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(QUERIES.items()):
        print(f"{name}: {_get_docstring_summary(query)}")


def _list_superseded(arguments: argparse.Namespace) -> None:
    for path in VersionedFolder(build_session(), arguments.FOLDER).superseded(
        arguments.keep
    ):
        print(path)


def _get_flag_values(arguments: argparse.Namespace, *flags: str) -> dict[str, Any]:
    return {
        flag: value for flag in flags if (value := getattr(arguments, flag)) is not None
    }


def _parse_options(arguments: argparse.Namespace) -> dict[str, Any]:
    raw_options = {option: getattr(arguments, option) for option in _CHAIN_OPTIONS}
    return {
        option: PARAMETERS[option][1](*values)
        for option, values in raw_options.items()
        if values
    }


def _get_docstring_summary(function: Any) -> str:
    return inspect.getdoc(function).splitlines()[0]
