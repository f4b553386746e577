"""Command-line interface: ``run`` a batch job, ``watch`` directories with a streaming job, or ``list`` all jobs."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from floodsift.errors import UnusableInput
from floodsift.plans import (
    alerts,
    dashboard,
    dataset,
    flows,
    model_selection,
    monitoring,
    rates,
    raw_exports,
    raw_training,
    requests,
    scoring,
    streams,
    threats,
    training,
)
from floodsift.session import build_session
from floodsift.streaming import watch


def get_public_functions(
    modules: Sequence[ModuleType], return_type: object
) -> dict[str, Callable]:
    """Return the public functions defined in the modules with the given return type, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation == return_type
    }


JOBS = get_public_functions(
    [flows, monitoring, rates, requests, alerts, dashboard, threats]
    + [raw_exports, dataset, scoring, training, model_selection, raw_training, streams],
    DataFrame,
)
WATCHERS = get_public_functions([watch], watch.Queries)


def requires_only_data_dir(job: Callable) -> bool:
    """Return whether ``spark`` and ``data_dir`` are the job's only required parameters."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    """Add a subcommand built from a function's signature.

    Required parameters become positional arguments and the rest become options. Values are strings or JSON.
    """
    parser = subparsers.add_parser(name, description=inspect.getdoc(function))
    parser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        arg_type = str if parameter.annotation in (str, str | None) else json.loads
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        else:
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def _build_parser(
    jobs: dict[str, Callable], watchers: dict[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="floodsift", description="Network flow analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit supplies it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    modes = parser.add_subparsers(dest="mode", required=True)
    modes.add_parser("list", help="describe every job")
    job_parsers = modes.add_parser("run", help="run a job to its end").add_subparsers(
        metavar="job", required=True
    )
    for name, function in jobs.items():
        job = _add_command(job_parsers, name, function)
        job.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing its start",
        )
    watch_mode = modes.add_parser("watch", help="process files as they arrive")
    watcher_parsers = watch_mode.add_subparsers(metavar="job", required=True)
    for name, function in watchers.items():
        watcher = _add_command(watcher_parsers, name, function)
        watcher.add_argument(
            "--once",
            action="store_true",
            help="stop when the files present have been processed",
        )
    return parser


def _list_jobs(**jobs_by_mode: dict[str, Callable]) -> None:
    for mode, functions in jobs_by_mode.items():
        for name, function in functions.items():
            print(f"{mode:5} {name:30} {inspect.getdoc(function).splitlines()[0]}")


def _execute(spark: SparkSession, arguments: argparse.Namespace) -> None:
    parameter_names = list(inspect.signature(arguments.function).parameters)[1:]
    result = arguments.function(
        spark, **{name: getattr(arguments, name) for name in parameter_names}
    )
    if arguments.mode == "watch":
        watch.await_queries(spark, result, arguments.once)
    elif arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=40)


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable] = JOBS,
    watchers: dict[str, Callable] = WATCHERS,
) -> int:
    """Run the CLI and return its exit code."""
    arguments = _build_parser(jobs, watchers).parse_args(argv)
    if arguments.mode == "list":
        _list_jobs(run=jobs, watch=watchers)
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("floodsift").setLevel(logging.INFO)
    spark = build_session(
        master=arguments.master,
        settings=dict(pair.split("=", 1) for pair in arguments.conf),
    )
    try:
        _execute(spark, arguments)
    except (UnusableInput, FileExistsError) as error:
        print(f"floodsift: {error}", file=sys.stderr)
        return 1
    return 0
