"""Command line:

``python -m ledgerflow <job> --input <folder>... [--output <folder>] [options]``
"""

import argparse
import datetime
import inspect
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.catalog import JOBS
from ledgerflow.session import build_session, discarding_intermediates
from ledgerflow.sources.store import TableStore

_ARG_PARSERS = {int: int, str: str, datetime.date: datetime.date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    """One command per job, with an option for each of its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="ledgerflow", description="Run one job on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        text = inspect.getdoc(job)
        summary = text.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=text)
        command.add_argument(
            "--input",
            required=True,
            nargs="+",
            action="extend",
            help="input folders or table stores; each table is read from the first that has it",
        )
        command.add_argument(
            "--output", required=_accepts_out_dir(job), help="folder of the table store"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "data_dir", "out_dir"):
                _add_option(command, parameter)
    return parser


def _accepts_out_dir(job: Callable[..., DataFrame]) -> bool:
    return "out_dir" in inspect.signature(job).parameters


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        command.add_argument(flag, action="store_true")
        return
    kind, *optional = typing.get_args(parameter.annotation) or [parameter.annotation]

    def read(text: str) -> object:
        return None if optional and text == "all" else _ARG_PARSERS[kind](text)

    read.__name__ = kind.__name__
    default = "all" if parameter.default is None else parameter.default
    hint = f"{kind.__name__}{' or all' if optional else ''} (default: {default})"
    command.add_argument(flag, type=read, default=parameter.default, help=hint)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. A report is stored under its own name if there is an output folder."""
    options = vars(build_parser().parse_args(argv))
    name, data_dir, out_dir, show = map(options.pop, ("job", "input", "output", "show"))
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with discarding_intermediates(spark):
            result = _run_job(spark, name, data_dir, out_dir, options)
            if show:
                result.show(show, truncate=60)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"ledgerflow: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(
    spark: SparkSession,
    name: str,
    data_dir: list[str],
    out_dir: str | None,
    options: dict,
) -> DataFrame:
    job = JOBS[name]
    if _accepts_out_dir(job):
        return job(spark, data_dir, out_dir=out_dir, **options)
    result = job(spark, data_dir, **options)
    return TableStore(spark, out_dir).publish(name, result) if out_dir else result
