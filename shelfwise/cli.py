"""Run any job from the command line: ``python -m shelfwise <job> <data_dir> [options]``.

Subcommands, options and help text are generated from the jobs' signatures and docstrings.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from shelfwise import plans, streaming
from shelfwise.session import build_session
from shelfwise.sources.outputs import Workspace

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Collect the jobs from every module in the job packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(package.__path__):
            jobs |= get_module_jobs(
                import_module(f"{package.__name__}.{module_info.name}")
            )
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions whose first parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_public = function.__module__ == module.__name__ and not name.startswith("_")
        if is_public and list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            jobs[name] = function
    return jobs


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="shelfwise", description="Run a shelfwise job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder or URI of the input")
        subparser.add_argument("--out-dir", help="folder or URI for the output")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                value_type = next(
                    iter(get_args(parameter.annotation)), parameter.annotation
                )
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=value_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run one job. If it writes no files itself, ``--out-dir`` saves its result as Parquet."""
    jobs = jobs or discover_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    n_preview_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    spark = build_session(f"shelfwise {name}")

    writes_files = "out_dir" in inspect.signature(jobs[name]).parameters
    result_dir = None if writes_files else options.pop("out_dir")
    result = jobs[name](spark, **options)
    if result_dir is not None:
        result = Workspace(spark, result_dir).store(name, result)
    if n_preview_rows > 0:
        result.show(n_preview_rows, truncate=40)
