"""The command line: list the jobs, run one, or query the tables with SQL."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from almoner.catalog import JOBS
from almoner.functions.ordering import asc, desc
from almoner.plans.reading_order import sort_report
from almoner.session import build_session
from almoner.sources.tables import read_tables
from almoner.sql_metrics import register_sql
from almoner.streaming.job import TriggerConfig

DATE_OPTIONS = ("as_of", "date_from", "date_to")
# Options that stay strings even if the value looks numeric.
TEXT_OPTIONS = (
    "search",
    "name",
    "skills",
    "availability",
    "category",
    "payment_method",
    "status",
)


def job_option(text: str) -> tuple[str, object]:
    """Read `name=value`. Numbers, lists and null are JSON; `order_by=-amount,status` sorts."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    if value == "null":
        return name, None
    if name in TEXT_OPTIONS:
        return name, value
    if name in DATE_OPTIONS:
        return name, dt.date.fromisoformat(value)
    if name == "order_by":
        return name, [
            desc(k[1:]) if k.startswith("-") else asc(k) for k in value.split(",")
        ]
    try:
        return name, json.loads(value, parse_float=Decimal)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="almoner", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job", help="a name from `almoner list`")
    run.add_argument(
        "--output", help="the job's output folder; give it again to resume"
    )
    run.add_argument(
        "--set", type=job_option, action="append", default=[], metavar="NAME=VALUE"
    )
    run.add_argument(
        "--every", help='keep a stream running, with a batch every, say, "1 minute"'
    )
    run.add_argument(
        "--files-per-batch", type=int, help="limit the size of a stream's batches"
    )
    sql = subparsers.add_parser("sql", help="query the tables and the per-id metrics")
    sql.add_argument("statement")
    for command in (run, sql):
        command.add_argument(
            "--data",
            action="append",
            required=True,
            help="a data folder; later ones take priority",
        )
        command.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _job_options(args: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments and validate them against its signature."""
    if args.job not in JOBS:
        raise ValueError(f"there is no job {args.job!r}; see `almoner list`")
    options = dict(args.set)
    if args.output:
        options["output_dir"] = args.output
    if args.every or args.files_per_batch:
        options["pace"] = TriggerConfig(args.files_per_batch, args.every)
    try:
        inspect.signature(JOBS[args.job]).bind_partial(**options)
    except TypeError as error:
        raise ValueError(f"{args.job} {error}") from error
    return options


def _run_job(args: argparse.Namespace) -> DataFrame:
    if args.command == "sql":
        spark = build_session(args.master)
        register_sql(spark, read_tables(spark, args.data))
        return spark.sql(args.statement)
    options = _job_options(args)
    result = JOBS[args.job](build_session(args.master), args.data, **options)
    return sort_report(args.job, result)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("almoner").setLevel(logging.INFO)
    try:
        result = _run_job(args)
    except (FileNotFoundError, ValueError) as error:
        parser.error(str(error))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
