"""Command-line interface: ``starsift JOB DATA_DIR [options]``, with options derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from starsift.plans import (
    context,
    features,
    holdout,
    ingest,
    neighbors,
    reports,
    sampling,
    scoring,
    streams,
    text,
    training,
    upkeep,
)
from starsift.session import get_session

Job = Callable[..., DataFrame]

AREAS = (
    ingest,
    text,
    context,
    sampling,
    features,
    neighbors,
    training,
    holdout,
    scoring,
    reports,
    streams,
    upkeep,
)


def jobs(areas: Sequence[ModuleType] = AREAS) -> dict[str, Job]:
    """Discover public functions in the ``areas`` modules whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in areas
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if value_type is bool
        else {"type": value_type}
    )
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs.update(default=parameter.default, help="default: %(default)s")
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser(areas: Sequence[ModuleType] = AREAS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="starsift", description="Sentiment analytics for product reviews."
    )
    subcommands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs(areas).items():
        job_doc = inspect.getdoc(job)
        module_doc = inspect.getdoc(inspect.getmodule(job))
        subcommand = subcommands.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc, epilog=module_doc
        )
        subcommand.set_defaults(job=job)
        subcommand.add_argument("data_dir", help="the folder of input tables")
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[2:]:
            _add_option(subcommand, parameter)
        subcommand.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subcommand.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="or else print so many rows",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = AREAS
) -> None:
    """Run one job. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    options = vars(build_parser(areas).parse_args(argv))
    job, output_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)

    result_df = job(get_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)
