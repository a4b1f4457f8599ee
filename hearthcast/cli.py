"""The command line: ``hearthcast <job> --data-dir ... --output-dir ...``.

Every job's options are its function's parameters.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from hearthcast.plans import (
    estimates,
    evaluation,
    features,
    homes,
    lookups,
    population,
    profiles,
    quick_model,
    requests,
    rules,
    savings,
    scoring,
    study,
    training,
    traits,
    weather,
)
from hearthcast.session import build_session
from hearthcast.sources.built import BUILT_DIR_SETTING
from hearthcast.streaming import requests as request_streams
from hearthcast.streaming import weather as weather_streams

JOB_MODULES = (
    lookups,
    weather,
    traits,
    rules,
    requests,
    population,
    homes,
    profiles,
    savings,
    features,
    quick_model,
    study,
    training,
    evaluation,
    scoring,
    estimates,
    weather_streams,
    request_streams,
)

# Required on the CLI, because the Python API default is a temporary directory removed when the application exits.
OUTPUT_DIR_PARAM = "output_dir"


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: public functions in ``JOB_MODULES`` that take a SparkSession followed by an input directory."""

    def is_job(function: Callable) -> bool:
        parameters = list(inspect.signature(function).parameters)
        return (
            parameters[:1] == ["spark"]
            and parameters[1].endswith("_dir")
            and parameters[1] != OUTPUT_DIR_PARAM
        )

    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and is_job(function)
    }


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(target).parameters.values()
        if parameter.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for param in _get_cli_parameters(target):
        flag = "--" + param.name.replace("_", "-")
        arg_type = (*get_args(param.annotation), param.annotation)[0]
        if is_dataclass(arg_type):
            _add_options(parser, arg_type)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif param.default is param.empty or param.name == OUTPUT_DIR_PARAM:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            parser.add_argument(
                flag, type=arg_type, default=param.default, help="default: %(default)s"
            )


def _build_arguments(target: Callable, args: argparse.Namespace) -> dict[str, object]:
    def resolve_value(param: inspect.Parameter) -> object:
        arg_type = param.annotation
        return (
            arg_type(**_build_arguments(arg_type, args))
            if is_dataclass(arg_type)
            else getattr(args, param.name)
        )

    return {param.name: resolve_value(param) for param in _get_cli_parameters(target)}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthcast", description="Home energy analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(command, job)
        command.add_argument(
            "--result",
            help="write the job's rows to this new Parquet folder instead of showing some",
        )
        command.add_argument(
            "--built-dir",
            help="read climates and rates from this output folder of the build jobs",
        )
        command.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = spark or build_session(f"hearthcast {args.job.__name__}")
    if args.built_dir:
        spark.conf.set(BUILT_DIR_SETTING, args.built_dir)
    result_df = args.job(spark, **_build_arguments(args.job, args))
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()
