"""The command line. Its exit status tells a scheduler whether the work succeeded."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from daybook import catalog, commands
from daybook.datasets import ACCEPTED_CURRENCIES, DATASETS
from daybook.session import build_session
from daybook.sinks.warehouse import FILE_FORMATS, MixedConventions


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "until", None) and args.until < args.date:
        parser.error("--until lies before --date")
    if args.command == "query":
        try:
            args.options = catalog.parse_options(args.name, args.set)
        except ValueError as error:
            parser.error(str(error))
    if args.command == "list":
        for name in catalog.QUERIES:
            print(f"{name}: {catalog.get_query_description(name)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    try:
        return 0 if args.work(build_session(args.master), args) else 1
    except MixedConventions as error:
        parser.error(str(error))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="daybook", description="Daily loads of clicks and payments."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )

    def command(work: Callable, *shared: Callable[[ArgumentParser], None]) -> Callable:
        """Add a subcommand with shared options, and return the function that adds its own."""
        name = work.__name__.replace("_", "-")
        own = subcommands.add_parser(name, help=work.__doc__, description=work.__doc__)
        own.set_defaults(work=work)
        for add_options in shared:
            add_options(own)
        return own.add_argument

    option = command(commands.run, _written, _inbox, _times, _days, _rates, _rules)
    option(
        "--no-validation",
        action="store_true",
        help="load in sequence, and refuse nothing",
    )

    option = command(
        commands.load, _dataset, _input, _times, _written, _day, _rates, _rules
    )
    option(
        "--invalid",
        choices=("refuse", "quarantine", "load"),
        default="refuse",
        help="if transactions break a rule: refuse the day, set those rows aside, or load all",
    )

    option = command(commands.resume, _written, _inbox, _times, _rates, _rules)
    option(
        "--no-validation",
        action="store_true",
        help="refuse nothing, not even refused days",
    )
    command(commands.archive_rates, _warehouse, _rates)
    command(commands.merge, _dataset, _written, _inbox, _times, _days, _rates)
    option = command(commands.compact, _warehouse)
    option("--file-mb", type=int, default=128, help="the size of file to aim at")

    option = command(commands.stream, _written, _rates)
    option("job", choices=catalog.STREAMING_JOBS)
    option(
        "--landing",
        required=True,
        help="where Parquet files arrive, in a folder per dataset",
    )
    option("--every", help="keep running, with a batch this often, such as '5 minutes'")
    option(
        "--files-per-batch", type=int, help="take no more files than this in one batch"
    )

    command(commands.profile, _dataset, _input)
    command(commands.explore, _input)
    command(commands.status, _warehouse, _days)
    command(commands.export, _dataset, _warehouse, _days, _target)

    option = command(commands.import_logs, _warehouse)
    option(
        "--run-log", help="a CSV file of dataset, rows in, rows out, status and time"
    )
    option("--alerts", help="a text file of lines 'YYYY-MM-DD HH:MM:SS | message'")
    command(commands.export_logs, _warehouse, _target)

    command(commands.keep_raw, _inbox, _tables, _days)
    option = command(commands.query, _tables)
    option(
        "name", choices=catalog.QUERIES, metavar="NAME", help="see the command 'list'"
    )
    option(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a query's parameter",
    )
    option("--warehouse", help="keep the tables that the query writes under this root")
    option("--to", help="save the whole result to this new Parquet folder")
    option("--rows", type=int, default=20, help="how many rows to show otherwise")
    subcommands.add_parser("list", help="List the ready-made queries.")
    return parser


def _dataset(parser: ArgumentParser) -> None:
    parser.add_argument("dataset", choices=DATASETS)


def _input(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="a CSV file with a header, or a folder"
    )


def _inbox(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inbox", required=True, help="holds <dataset>/ingest_date=YYYY-MM-DD/"
    )


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the root of all outputs and logs"
    )


def _written(parser: ArgumentParser) -> None:
    _warehouse(parser)
    option = parser.add_argument_group(
        "a new warehouse's conventions, which it keeps"
    ).add_argument
    option(
        "--text-ids",
        dest="id_type",
        action="store_const",
        const="string",
        help="ids are text",
    )
    option(
        "--format",
        choices=FILE_FORMATS,
        help="that of the loaded days (default: parquet)",
    )


def _times(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--guess-times", action="store_true", help="read more formats than ISO"
    )


def _tables(parser: ArgumentParser) -> None:
    parser.add_argument("--tables", required=True, help="the folder of raw tables")


def _target(parser: ArgumentParser) -> None:
    parser.add_argument("--to", required=True, help="the folder to write to")


def _day(parser: ArgumentParser) -> None:
    today = datetime.now(UTC).date()
    parser.add_argument(
        "--date", type=date.fromisoformat, default=today, help="default: today"
    )


def _days(parser: ArgumentParser) -> None:
    _day(parser)
    parser.add_argument(
        "--until", type=date.fromisoformat, help="the last day of a range"
    )


def _rates(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "exchange rates (default: the warehouse's own archive)"
    )
    source = group.add_mutually_exclusive_group()
    source.add_argument(
        "--responses", help="a Parquet table of the rate service's responses"
    )
    source.add_argument(
        "--rate-archive", help="a folder of documents YYYY-MM-DD/*.json"
    )


def _rules(parser: ArgumentParser) -> None:
    choice = parser.add_argument_group("validation").add_mutually_exclusive_group()
    choice.add_argument(
        "--currencies",
        nargs="+",
        default=ACCEPTED_CURRENCIES,
        help="the accepted currency codes",
    )
    choice.add_argument(
        "--lenient",
        action="store_true",
        help="require only key fields and three-letter codes",
    )
