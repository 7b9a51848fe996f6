"""Run any job from the command line: ``python -m metricloom JOB DATA [options]``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import types
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from metricloom import plans, streaming
from metricloom.session import build_session
from metricloom.sources.delimited import write_delimited
from metricloom.sources.sinks import overwrite_table
from metricloom.sources.tables import Data

Jobs = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: types.ModuleType) -> Jobs:
    """Return a module's public ``(spark, data) -> DataFrame`` functions, except ``read_*``, keyed by name."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_job_candidate = (
            function.__module__ == module.__name__
            and not name.startswith(("_", "read_"))
        )
        spec = inspect.getfullargspec(function)
        if (
            is_job_candidate
            and spec.args == ["spark", "data"]
            and spec.annotations["return"] is DataFrame
        ):
            jobs[name] = function
    return jobs


def find_jobs() -> Jobs:
    """Discover all batch and streaming jobs and return them keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _get_option_parser(annotation: object) -> Callable[[str], object]:
    """Return ``str`` if the option accepts strings, otherwise a JSON parser for values such as 3, true or '[0, 1]'."""
    accepted_types = (
        annotation.__args__
        if isinstance(annotation, types.UnionType)
        else (annotation,)
    )
    return str if str in accepted_types else json.loads


def _parse_data(text: str) -> Data:
    return json.loads(text) if text.startswith("{") else text


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="metricloom", description="Product analytics and experiments on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as 'local[*]'; spark-submit sets it by itself",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument(
            "data",
            type=_parse_data,
            help="the tables' folder, or a JSON object of their locations",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the result there instead of showing it",
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="how to store it",
        )
        for option in _get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            option_parser = _get_option_parser(option.annotation)
            subparser.add_argument(
                flag,
                type=option_parser,
                default=option.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the selected job and show or save its result. ``jobs`` defaults to all discovered jobs."""
    jobs = jobs or find_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("metricloom").setLevel(logging.INFO)
    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result_df = job(
        build_session(f"metricloom {args.job}", args.master), args.data, **options
    )
    if not args.save:
        result_df.show(50, truncate=80)
    elif args.format == "csv":
        write_delimited(result_df, args.save, f"{args.job}.csv")
    else:
        overwrite_table(result_df, args.save, f"{args.job}.parquet")
