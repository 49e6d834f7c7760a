"""Run one job from the command line: ``python -m pathcredit JOB DATA_DIR``."""

import argparse
import importlib
import inspect
import json
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pathcredit import plans
from pathcredit.session import build_session
from pathcredit.sources.warehouse import Warehouse


def find_jobs() -> dict[str, Callable]:
    """Discover public functions in ``plans`` whose first parameters are ``spark, data_dir``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_job = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                is_job
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                jobs[name] = function
    return jobs


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pathcredit", description="Run one attribution job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder that holds the input tables")
        command.add_argument(
            "--output", help="new folder for the result; otherwise it is shown"
        )
        command.add_argument("--cores", help="run on this many local cores")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if parameter.name == "warehouse":
                command.add_argument(option, help="folder that keeps the stored tables")
                command.add_argument(
                    "--database", default="attribution", help="their database"
                )
                command.add_argument(
                    "--reset", action="store_true", help="recreate the database"
                )
            elif default is False:
                command.add_argument(option, action="store_true")
            elif default is None:
                command.add_argument(
                    option, type=typing.get_args(parameter.annotation)[0]
                )
            elif isinstance(default, Mapping):
                command.add_argument(
                    option, type=json.loads, default=default, help="a JSON object"
                )
            elif isinstance(default, datetime):
                command.add_argument(
                    option, type=_instant, default=default, help="an ISO time"
                )
            elif isinstance(default, int | float | str):
                help_text = f"default: {default}"
                command.add_argument(
                    option, type=type(default), default=default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job, and show or write its result."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.cores)
    job_params = inspect.signature(args.job).parameters
    options = {name: value for name, value in vars(args).items() if name in job_params}
    if options.get("warehouse"):
        options["warehouse"] = Warehouse(
            spark, args.warehouse, args.database, args.reset
        )
    result_df = args.job(spark, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=60)
