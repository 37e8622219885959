"""Run any job from the command line: `python -m fitmill <job> --input <folder> --output <folder>`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from fitmill import filesystem
from fitmill.plans import (
    artists,
    autos,
    census,
    movies,
    own_tables,
    passengers,
    plays,
    quality,
    ratings,
    rides,
    wine,
)
from fitmill.session import build_session
from fitmill.sources.outputs import Outputs
from fitmill.streaming import feedback, monitoring, scoring, tastes
from fitmill.workflows.specifications import specified_job

Job = Callable[..., DataFrame]

BATCH_MODULES = (
    wine,
    census,
    autos,
    passengers,
    rides,
    ratings,
    plays,
    quality,
    movies,
    artists,
    own_tables,
)
STREAMING_MODULES = (feedback, scoring, monitoring, tastes)
JOBS: dict[str, Job] = {
    name: getattr(module, name)
    for module in (*BATCH_MODULES, *STREAMING_MODULES)
    for name in module.__all__
} | {"specified_job": specified_job}
MAX_DISPLAY_WIDTH = 60


def _get_keyword_params(job: Job) -> list[inspect.Parameter]:
    """Return the job's keyword-only parameters, which are exposed as CLI flags."""
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def build_parser(
    jobs: Mapping[str, Job] = JOBS, program: str = "fitmill"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=job)
        subparser.add_argument("--input", required=True, help="the data folder")
        subparser.add_argument(
            "--output",
            required=True,
            help="a new folder, or the one from which a stream resumes",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=10,
            help="rows to print of each table (default: 10)",
        )
        for param in _get_keyword_params(job):
            required = param.default is param.empty
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                type=next(iter(get_args(param.annotation)), param.annotation),
                nargs="+" if get_origin(param.annotation) is Sequence else None,
                required=required,
                default=param.default,
                help=None if required else f"default: {param.default}",
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, ensure its result is written, and preview each output table."""
    job = args.function
    outputs = Outputs(spark, args.output)
    options = {
        param.name: getattr(args, param.name) for param in _get_keyword_params(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.input, outputs.folder, **options)
    else:
        result = outputs.write("result", job(spark, args.input, **options))
    if args.show:
        for name, df in (
            {"result": result} | _read_output_tables(spark, outputs)
        ).items():
            print(name)
            df.show(args.show, MAX_DISPLAY_WIDTH)


def _read_output_tables(spark: SparkSession, outputs: Outputs) -> dict[str, DataFrame]:
    return {
        name: spark.read.parquet(outputs.path(name))
        for name in filesystem.children(spark, outputs.folder)
        if any(
            file.endswith(".parquet")
            for file in filesystem.children(spark, outputs.path(name))
        )
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "fitmill",
) -> None:
    """Parse command-line arguments, configure logging and run the selected job."""
    args = build_parser(jobs, program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    run(build_session(f"{program} {args.job}"), args)
