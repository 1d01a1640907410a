"""Command-line interface with one subcommand per job and arguments derived from the job's parameters."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from codestrata.plans import (
    auditing,
    dataset,
    detecting,
    features,
    filtering,
    generating,
    history,
    issues,
    loading,
    maintenance,
    modelling,
    populating,
    quality,
    refreshing,
    restoring,
    revisions,
    snapshots,
)
from codestrata.runtime import build_session
from codestrata.streaming import jobs as streams
from codestrata.streaming.runner import Pace

_INGESTION_MODULES = (
    maintenance,
    loading,
    populating,
    restoring,
    refreshing,
    detecting,
    generating,
    streams,
    auditing,
)
_ANALYSIS_MODULES = (
    history,
    revisions,
    issues,
    snapshots,
    quality,
    features,
    dataset,
    filtering,
    modelling,
)
_JOB_MODULES = (*_INGESTION_MODULES, *_ANALYSIS_MODULES)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function of a job module whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser whose subcommands and help text come from the jobs' signatures and docstrings.

    Keyword-only parameters are used to pass data between jobs, so they are not exposed as CLI arguments.
    """
    parser = argparse.ArgumentParser(
        prog="codestrata", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to print without --output (default: 20)",
        )
    return parser


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    types = get_args(parameter.annotation) or (parameter.annotation,)
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name)
    elif Pace in types:
        subparser.add_argument(
            "--files-per-batch", type=int, help="most files in one micro-batch"
        )
        subparser.add_argument(
            "--poll-interval", help="keep watching for files, such as every '1 minute'"
        )
    elif bool in types:
        subparser.add_argument(flag, action="store_true")
    elif DataFrame in types:
        subparser.add_argument(flag, nargs="+", metavar="NAME")
    elif get_origin(parameter.annotation) is Sequence:
        subparser.add_argument(
            flag, nargs="+", type=types[0], default=parameter.default
        )
    elif dict in types:
        subparser.add_argument(flag, type=json.loads, metavar="JSON")
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        subparser.add_argument(
            flag, type=types[0], default=parameter.default, help=help_text
        )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job and print its result or write it to Parquet."""
    parser = build_parser(modules)
    arguments = vars(parser.parse_args(argv))
    job_name, output_path, num_rows = (
        arguments.pop(key) for key in ("job", "output", "show")
    )
    if "files_per_batch" in arguments:
        arguments["pace"] = Pace(
            arguments.pop("files_per_batch"), arguments.pop("poll_interval")
        )
    try:
        result_df = discover_jobs(modules)[job_name](
            build_session(f"codestrata {job_name}"), **arguments
        )
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"codestrata {job_name}: {error}\n")
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=80)
