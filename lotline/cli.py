"""The command line. Exit status 0 means done, 1 failed or refused, and 2 wrong usage."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from lotline import commands
from lotline.errors import LotlineError
from lotline.registry import discover_dataset_jobs
from lotline.session import build_session

log = logging.getLogger("lotline")

Parser = argparse.ArgumentParser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return its exit status."""
    arguments = build_parser().parse_args(argv)
    if arguments.command is None:
        for name, job in discover_dataset_jobs().items():
            print(f"{name:30} {_get_docstring_summary(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(spark or build_session(), arguments)
    except (LotlineError, PySparkException, Py4JJavaError) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> Parser:
    parser = Parser(
        prog="lotline", description="Load, check and analyse real-estate feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *options: Callable[[Parser], None]) -> Parser:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for add_options in options:
            add_options(subparser)
        return subparser

    load = add(commands.load, _feed, _warehouse, _run_time, _catalog)
    load.add_argument(
        "--strict", action="store_true", help="refuse a feed with an oversize cell"
    )

    deliveries = add(commands.load_deliveries, _warehouse, _run_time, _catalog)
    deliveries.add_argument(
        "folder", help="a folder of CSV files, each with its own header"
    )

    configured = add(commands.load_fields, _feed, _warehouse, _run_time)
    configured.add_argument(
        "--fields", help="a field configuration; default: the built-in one"
    )

    database = add(commands.load_database, _feed, _database, _run_time)
    database.add_argument(
        "--staging", help="a warehouse that keeps the files and the quarantine"
    )

    add(commands.extract, _database, _warehouse, _catalog)
    add(commands.upsert, _feed, _warehouse, _run_time, _catalog)
    add(commands.append_prices, _feed, _warehouse, _run_time, _catalog)

    delete = add(commands.delete, _warehouse, _catalog)
    delete.add_argument("--where", required=True, help="a SQL condition on properties")

    reset = add(commands.reset, _warehouse)
    reset.add_argument("--catalog", required=True, metavar="DATABASE")

    verify = add(commands.verify, _tables)
    verify.add_argument(
        "--reports", required=True, help="the folder to write the reports to"
    )

    sql = add(commands.sql, _tables, _output)
    sql.add_argument("text", help="SQL, with :name where a parameter goes")
    sql.add_argument(
        "--param", type=_parameter, action="append", default=[], metavar="NAME=VALUE"
    )

    show = add(commands.show, _warehouse, _output)
    show.add_argument("table", help="for example quarantine, or the name of a report")

    obsolete = add(commands.obsolete, _warehouse)
    obsolete.add_argument(
        "--keep", type=_positive, default=2, help="how many releases to keep"
    )

    export = add(commands.export, _tables)
    export.add_argument("folder", help="a folder that does not exist yet")

    stream = add(commands.stream, _warehouse, _catalog)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder where Parquet files arrive"
    )
    stream.add_argument(
        "--properties", help="another warehouse to read properties from at start"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; default: catch up and stop"
    )
    stream.add_argument("--files-per-batch", type=_positive, default=1_000)

    run = add(commands.run, _output)
    run.add_argument(
        "job", choices=discover_dataset_jobs(), metavar="JOB", help="see `lotline jobs`"
    )
    run.add_argument("dataset", help="a dataset folder")

    subparsers.add_parser("jobs", help="List the jobs that `run` knows.").set_defaults(
        command=None
    )
    return parser


def _feed(parser: Parser) -> None:
    parser.add_argument(
        "paths", nargs="+", help="CSV files or folders; the first found is read"
    )


def _warehouse(parser: Parser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )


def _tables(parser: Parser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--warehouse", help="read the tables of this warehouse")
    source.add_argument(
        "--dataset", help="read the stored tables of this dataset folder"
    )


def _run_time(parser: Parser) -> None:
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now().astimezone(),
        help="stamps the rows, UTC unless it says otherwise; repeat it to resume a stopped load",
    )


def _catalog(parser: Parser) -> None:
    parser.add_argument(
        "--catalog", metavar="DATABASE", help="show the tables there from now on"
    )


def _database(parser: Parser) -> None:
    parser.add_argument(
        "--url", required=True, help="a JDBC URL of MySQL, PostgreSQL or Derby"
    )
    parser.add_argument(
        "--user", help=f"the password comes from ${commands.PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--connections", type=_positive, default=8, help="the most per table"
    )


def _output(parser: Parser) -> None:
    parser.add_argument("--output", help="write all rows to this new Parquet folder")


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _parameter(text: str) -> tuple[str, object]:
    """NAME=VALUE, where a value that reads as JSON, such as 3 or "007", has that type."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value, parse_float=Decimal)
    except json.JSONDecodeError:
        return name, value


def _get_docstring_summary(function: Callable) -> str:
    return (function.__doc__ or "").partition("\n")[0]
