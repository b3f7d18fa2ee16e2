"""The ``perkmill`` command: one subcommand per job, and ``query`` for the named queries."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import get_type_hints

from pyspark.sql import SparkSession

from perkmill.cashback.books import CashbackBooks
from perkmill.cashback.programme import Programme
from perkmill.cashback.rule_impact import compute_rule_impact
from perkmill.catalog import discover_queries
from perkmill.config import GeoSettings
from perkmill.ledger.directory import ReferenceIndex
from perkmill.ledger.exchange import pull_ledger, push_loads
from perkmill.ledger.store import LedgerTable
from perkmill.marks.feed import LOOKBACK_DAYS
from perkmill.marks.loader import PayoutLoader
from perkmill.referrals.queries import referral_sync
from perkmill.referrals.statements import RewardHistoryView
from perkmill.session import STREAM_SETTINGS, build_session, changed_settings
from perkmill.sources.database import Database
from perkmill.sources.files import LANDING_FORMATS, read_landing_files
from perkmill.sources.folders import HadoopFolder
from perkmill.sources.inputs import read_with_schema, read_input
from perkmill.sources.loads import list_superseded_folders
from perkmill.sources.lookups import Lookups
from perkmill.streaming.catalog import STREAM_JOBS
from perkmill.streaming.ordered import OrderedStreamJob
from perkmill.venues.enrichment import enrich_venue_files
from perkmill.venues.intake import VenueIngestion


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        summaries = {
            name: inspect.getdoc(f).splitlines()[0]
            for name, f in discover_queries().items()
        }
        print("\n".join(f"{name:28}{summary}" for name, summary in summaries.items()))
    else:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"perkmill {args.command}"),
            args,
        )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    query = discover_queries()[args.name]
    date_params = {
        name: hint
        for name, hint in get_type_hints(query).items()
        if hint in (date, datetime)
    }
    overrides = dict(setting.partition("=")[::2] for setting in args.set)
    if not overrides.keys() <= date_params.keys():
        raise SystemExit(
            f"{args.name} takes these dates: {', '.join(date_params) or 'none'}"
        )
    result_df = query(
        spark,
        args.data,
        **{k: date_params[k].fromisoformat(v) for k, v in overrides.items()},
    )
    if args.explain:
        result_df.explain("formatted")
    elif args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _book(spark: SparkSession, args: Namespace) -> None:
    """Process new cashback requests into the journal, ledger, rejects and responses tables."""
    bonuses_df = (
        read_with_schema(spark, args.bonuses, "partner_bonuses")
        if args.bonuses
        else None
    )
    programme = replace(Programme.read(spark, args.data), bonus=bonuses_df)
    ledger_df = read_input(spark, args.data, "cashback_ledger")
    books = CashbackBooks(
        spark, args.books, programme, _read_json_file(args.comments), ledger_df
    )
    handler = {None: books.process, "postings": books.post, "refunds": books.reverse}[
        args.only
    ]
    handler(read_with_schema(spark, args.requests, "cashback_requests"))


def _find_originals(spark: SparkSession, args: Namespace) -> None:
    """Look up the original ledger purchases that refunds of the given references would reverse."""
    ledger = LedgerTable(spark, f"{args.books}/ledger")
    reference_index = ReferenceIndex(ledger, f"{args.books}/references")
    reference_index.originals(spark.read.parquet(args.references)).write.parquet(
        args.output
    )


def _back_test(spark: SparkSession, args: Namespace) -> None:
    """Backtest proposed rates and limits against historical cashback requests."""
    requests_df = read_with_schema(spark, args.requests, "cashback_requests")
    ledger_df = read_input(spark, args.data, "cashback_ledger")
    proposed_rules = Lookups(read_with_schema(spark, args.rules, "lookup_entries"))
    impact_df = compute_rule_impact(
        requests_df, ledger_df, Programme.read(spark, args.data), proposed_rules
    )
    impact_df.write.parquet(args.output)


def _load_marks(spark: SparkSession, args: Namespace) -> None:
    """Load grade reward payouts from landed feed pages."""
    loader = PayoutLoader(spark, args.payouts, args.errors)
    pages_df = read_landing_files(spark.read, args.pages, "mark_pages", args.format)
    if args.take == "range":
        report = loader.load_range(pages_df, args.run_time, args.look_back_days)
    elif args.take == "students":
        if not (args.students and args.since):
            raise SystemExit("taking students needs --students and --since")
        students_df = spark.read.parquet(args.students)
        report = loader.load_students(pages_df, students_df, args.since, args.run_time)
    elif args.take == "cursor":
        report = loader.load_after_cursor(pages_df, args.run_time)
    else:
        report = loader.load_all(pages_df, args.run_time)
    print(f"run {report.run_no} skipped {report.unreadable_pages} unreadable pages")


def _sync_referrals(spark: SparkSession, args: Namespace) -> None:
    """Merge partner referral rewards into the reward table."""
    if args.view is None:
        referral_sync(spark, args.data, args.run_time, args.target)
        return
    view = RewardHistoryView(spark, args.data, args.target, args.view)
    view.publish()
    view.merge(args.run_time)


def _load_venues(spark: SparkSession, args: Namespace) -> None:
    """Load a venue CSV export into a table, writing malformed records to a rejects table."""
    settings = GeoSettings(csv_line_breaks=args.line_breaks)
    counts = VenueIngestion(spark, args.venues, args.rejects, settings).load(
        args.export, args.name
    )
    print(f"loaded {counts.loaded} records and rejected {counts.rejected}")


def _enrich_venues(spark: SparkSession, args: Namespace) -> None:
    """Enrich venues from CSV files with weather data and write them partitioned by geohash."""
    lookups = Lookups(read_with_schema(spark, args.lookups, "lookup_entries"))
    settings = GeoSettings(
        folder_length=args.folder_length, csv_line_breaks=args.line_breaks
    )
    enrich_venue_files(
        spark, args.venues, args.weather, lookups, args.output, args.save_mode, settings
    )


def _sync_ledger(spark: SparkSession, args: Namespace) -> None:
    """Pull the ledger from a database into a new ledger table, or push its new rows back."""
    database = Database(
        spark, args.url, _read_json_file(args.options), args.connections
    )
    ledger = LedgerTable(spark, args.ledger)
    if args.direction == "pull":
        ledger.start_with(pull_ledger(database, args.table))
    else:
        push_loads(ledger, database, args.table)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job: continuously with --interval, otherwise until it has caught up."""
    options = {} if args.delay is None else {"delay": timedelta(seconds=args.delay)}
    if options and args.name != "call-order":
        raise SystemExit("only call-order takes --delay")
    is_ordered = issubclass(STREAM_JOBS[args.name], OrderedStreamJob)
    if (args.hold_back or args.flush or args.reconcile) and not is_ordered:
        raise SystemExit(
            f"{args.name} takes its rows in any order and keeps no list of its files"
        )
    job = STREAM_JOBS[args.name].from_data(
        spark, args.inbox, args.folder, args.data, **options
    )
    job.file_format = args.format or job.file_format
    if args.hold_back:
        job.hold_back = timedelta(seconds=args.hold_back)
    missing_conf = {
        key: value
        for key, value in STREAM_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    with changed_settings(spark, missing_conf):
        job.start(
            args.interval, files_per_batch=args.files_per_batch
        ).awaitTermination()
        if args.flush:
            job.flush()
    if args.reconcile:
        for file, landed_count, processed_count in job.unprocessed_files().collect():
            print(f"{file}: {processed_count} of {landed_count} rows processed")


def _list_superseded_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a stored table no longer references and that can be deleted."""
    for path in list_superseded_folders(HadoopFolder(spark, args.table)):
        print(path)


def _read_json_file(path: Path | None) -> dict[str, str] | None:
    return json.loads(path.read_text(encoding="utf-8")) if path else None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="perkmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def add_command(
        name: str, handler: Callable, /, **required_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    data_help = "folder of input tables, each named <table>.parquet"
    run_time_kwargs = {
        "type": datetime.fromisoformat,
        "default": datetime.now(timezone.utc),
        "help": "time of the run, in UTC unless it has an offset (default: now)",
    }
    single_lines_kwargs = {
        "action": "store_const",
        "const": False,
        "dest": "line_breaks",
        "help": "no field holds a line break, so large files are split without being inspected",
    }

    query_parser = add_command("query", _run_query, data=data_help)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see: perkmill list"
    )
    query_parser.add_argument("--set", action="append", default=[], metavar="KEY=DATE")
    query_parser.add_argument(
        "--output", help="new folder for the result (default: print a few rows)"
    )
    query_parser.add_argument(
        "--explain", action="store_true", help="print the plan instead"
    )

    book_parser = add_command(
        "book",
        _book,
        data=data_help,
        requests="Parquet files of calls",
        books="output folder",
    )
    book_parser.add_argument(
        "--only", choices=["postings", "refunds"], help="book these and answer nobody"
    )
    book_parser.add_argument(
        "--bonuses", help="Parquet files of request_id and bonus_amount"
    )
    book_parser.add_argument(
        "--comments", type=Path, help="JSON file that maps statuses to texts"
    )

    add_command(
        "find-originals",
        _find_originals,
        books="folder of the books",
        references="Parquet files with an apt_trn_id column",
        output="new folder for the result",
    )

    add_command(
        "back-test",
        _back_test,
        data=data_help,
        requests="Parquet files of calls",
        rules="Parquet files of the proposed lookup entries",
        output="new folder for the result",
    )

    marks_parser = add_command(
        "load-marks",
        _load_marks,
        pages="landed pages",
        payouts="payout table",
        errors="error table",
    )
    marks_parser.add_argument("take", choices=["all", "cursor", "range", "students"])
    marks_parser.add_argument("--format", choices=LANDING_FORMATS, default="parquet")
    marks_parser.add_argument("--run-time", **run_time_kwargs)
    marks_parser.add_argument("--look-back-days", type=int, default=LOOKBACK_DAYS)
    marks_parser.add_argument("--students", help="Parquet files with an iin column")
    marks_parser.add_argument("--since", type=date.fromisoformat)

    referrals_parser = add_command(
        "sync-referrals", _sync_referrals, data=data_help, target="reward table"
    )
    referrals_parser.add_argument("--run-time", **run_time_kwargs)
    referrals_parser.add_argument(
        "--view", help="also publish the reward history as this catalog view"
    )

    venues_parser = add_command(
        "load-venues",
        _load_venues,
        export="CSV files with a header",
        name="name of this load; a name used before adds nothing",
        venues="venue table",
        rejects="table of malformed records",
    )
    venues_parser.add_argument("--single-lines", **single_lines_kwargs)

    enrich_parser = add_command(
        "enrich-venues",
        _enrich_venues,
        venues="CSV files with a header",
        weather="Parquet files",
        lookups="Parquet files of lookup entries",
        output="output folder",
    )
    enrich_parser.add_argument(
        "--save-mode", choices=["errorifexists", "overwrite"], default="errorifexists"
    )
    enrich_parser.add_argument(
        "--folder-length", type=int, help="split by this much of the geohash only"
    )
    enrich_parser.add_argument("--single-lines", **single_lines_kwargs)

    exchange_parser = add_command(
        "exchange-ledger",
        _sync_ledger,
        ledger="ledger table",
        url="JDBC URL",
        table="SQL table",
    )
    exchange_parser.add_argument("direction", choices=["pull", "push"])
    exchange_parser.add_argument(
        "--options", type=Path, help="JSON file of JDBC options and credentials"
    )
    exchange_parser.add_argument("--connections", type=int, default=8)

    stream_parser = add_command(
        "stream",
        _run_stream,
        data=data_help,
        inbox="where files land",
        folder="checkpoint and output tables",
    )
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--interval", help="time between batches, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--format", choices=LANDING_FORMATS, help="of the landed files"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )
    stream_parser.add_argument(
        "--delay", type=float, help="seconds that a call may be out of order"
    )
    stream_parser.add_argument(
        "--hold-back", type=float, help="seconds of newest rows to keep waiting"
    )
    stream_parser.add_argument(
        "--flush", action="store_true", help="then handle the rows held back"
    )
    stream_parser.add_argument(
        "--reconcile", action="store_true", help="then list unprocessed files"
    )

    add_command(
        "superseded", _list_superseded_folders, table="folder of a stored table"
    )
    return parser
