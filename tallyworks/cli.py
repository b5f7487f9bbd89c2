"""Command-line interface: `python -m tallyworks <job> <data_dir> [options]`.

Each job in the catalog is a subcommand, with its parameters exposed as options.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from types import ModuleType

from tallyworks.catalog import JOB_MODULES, Job, discover_jobs
from tallyworks.session import build_session


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job and either print its result or write it as Parquet."""
    args = vars(build_parser(modules).parse_args(argv))
    job, output_path, num_rows = (args.pop(name) for name in ("job", "save_to", "show"))
    result = job(build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job in `modules`."""
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Run one Spark job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save-to", help="write the returned rows to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise print this many rows"
        )
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option for each parameter after `data_dir`, inferring its type from the default."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        default = parameter.default
        kwargs = {"default": default, "help": "default: %(default)s"}
        if parameter.name == "output_dir":
            kwargs = {"required": True, "help": "the folder for the job's tables"}
        elif isinstance(default, bool):
            kwargs["action"] = argparse.BooleanOptionalAction
        elif isinstance(default, tuple):
            kwargs["nargs"] = "+"
        else:
            kwargs["type"] = (
                date.fromisoformat if isinstance(default, date) else type(default)
            )
        subparser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
