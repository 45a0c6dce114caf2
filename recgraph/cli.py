"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from recgraph import plans, streaming
from recgraph.config import ALIGNMENTS, Study
from recgraph.folders import Folder
from recgraph.scratch import scratch_scope
from recgraph.session import build_session
from recgraph.sources.tables import store

Job = Callable[..., DataFrame]

STUDY_OPTIONS = {
    "start": "first day of recommendations",
    "end": "last day of recommendations",
    "window_days": "days for which a share keeps a user in a channel's audience",
    "offset_days": "days by which the audience windows are moved",
    "align": f"which window a recommendation sees under an offset: {' or '.join(ALIGNMENTS)}",
    "anchor": "channel against which the others are labelled",
    "host": "host of the video site",
    "video_parameter": "query parameter that names a video",
}

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public function taking ``(spark, data_dir, ...)``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_parameter_names(function)[:2] == ["spark", "data_dir"]
    }


def build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "recgraph", description="Run one job on the raw tables."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in sorted(offered.items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            help="folder of the raw tables, catalog:<database> or landed:<folder>",
        )
        subparser.add_argument(
            "--output",
            required=_get_default(job, "output") is inspect.Parameter.empty,
            help="folder to store the results in; without it, their first rows are printed",
        )
        if "study" in _get_parameter_names(job):
            for option, help_text in STUDY_OPTIONS.items():
                default = getattr(_get_default(job, "study"), option)
                _add_option(subparser, Study, option, default, f"{help_text}; ")
        for option in _get_job_options(job):
            _add_option(subparser, job, option, _get_default(job, option))
    return parser


def parse(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> argparse.Namespace:
    """Parse the arguments and validate the study config before a Spark session is started."""
    parser = build_parser(offered or discover_jobs())
    args = parser.parse_args(argv)
    if "study" in _get_parameter_names(args.job):
        try:
            args.study = Study(**{name: getattr(args, name) for name in STUDY_OPTIONS})
        except ValueError as error:
            parser.error(str(error))
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job. With ``--output``, write its result by job name unless it saves it."""
    job = args.job
    parameters = _get_parameter_names(args.job)
    with scratch_scope(spark):
        result = job(spark, **{name: getattr(args, name) for name in parameters[1:]})
        if args.output and "output" not in parameters:
            result = store(result, Folder(spark, args.output) / job.__name__)
        result.show(truncate=False)


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run a job from ``offered``, which defaults to ``discover_jobs()``."""
    args = parse(argv, offered)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("recgraph").setLevel(logging.INFO)
    with build_session(settings={"spark.app.name": args.job.__name__}) as spark:
        run(spark, args)


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


def _get_job_options(job: Job) -> list[str]:
    return [
        name
        for name in _get_parameter_names(job)[2:]
        if name not in ("study", "output")
    ]


def _get_default(job: Job, name: str) -> object:
    parameter = inspect.signature(job).parameters.get(name)
    return parameter.default if parameter else None


def _add_option(
    parser: argparse.ArgumentParser,
    target: Callable,
    name: str,
    default: object,
    help_prefix: str = "",
) -> None:
    annotation = typing.get_type_hints(target)[name]
    value_type, *_ = typing.get_args(annotation) or (annotation,)
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_PARSERS.get(value_type, value_type),
        nargs="+" if typing.get_origin(annotation) is Sequence else None,
        default=default,
        help=f"{help_prefix}default: %(default)s",
    )
