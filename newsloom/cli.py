"""Run one job from the command line, locally or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from newsloom.plans import (
    crawl_reports,
    crawls,
    extraction,
    matrices,
    models,
    store,
    streams,
    words,
)
from newsloom.session import build_session

_JOB_MODULES = (
    crawls,
    crawl_reports,
    extraction,
    store,
    words,
    models,
    matrices,
    streams,
)
# Job parameters of these types become CLI options. Others, such as profiles and selectors, must be set from Python.
_CONVERTERS = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="newsloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of input tables")
        subparser.add_argument(
            "--result",
            help="write the result here as Parquet instead of showing its first rows",
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this many local threads"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if converter := _CONVERTERS.get(
                parameter.annotation.removesuffix(" | None")
            ):
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    type=converter,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command line, run the job, and write or show its result."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    result_path = options.pop("result")
    spark = build_session(options.pop("local_cores"))
    result = job(spark, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)
