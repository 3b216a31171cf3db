"""Command-line interface for the jobs. Paths may be any URI that Spark can read and write."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tierlake.errors import LakeError
from tierlake.functions.dates import Period
from tierlake.functions.pricing import LIST_PRICES, Prices
from tierlake.operators.merge import MergeRule
from tierlake.plans import history, maintenance
from tierlake.plans.erasure import erase_users
from tierlake.plans.gate import release_gate
from tierlake.plans.lake import run_lake
from tierlake.plans.quarantine import RepairRules, quarantine_lines, replay_quarantine
from tierlake.plans.revenue import refresh_daily_series, refresh_report
from tierlake.plans.upsert import merge_into, table_changes
from tierlake.plans.validation import (
    ValidationResult,
    reconcile_layers,
    validate_layers,
)
from tierlake.queries.catalog import QUERIES
from tierlake.schema import CORRUPT_RECORD, EVENT_COLUMNS, HISTORY_SCHEMA
from tierlake.session import build_session
from tierlake.sources.landing import (
    export_events,
    parse_valid_events,
    read_numbered_lines,
)
from tierlake.sources.layers import Lake
from tierlake.sources.literals import create_literal_df
from tierlake.sources.table import Table, read_table
from tierlake.streaming import feed, subscribers
from tierlake.streaming.ingest import ingest, learn_schema, stream_lines

Handler = Callable[[SparkSession, Namespace], None]
# An argument's name and its keyword arguments for `ArgumentParser.add_argument`.
Argument = tuple[str, dict]

_COMMANDS: dict[str, tuple[Handler, list[Argument]]] = {}
_MEGABYTE = 1024**2

# Streaming jobs that take only an event stream and a target table path.
_EVENT_STREAMS = {
    "latest": subscribers.upsert_latest_events,
    "history": subscribers.maintain_history,
    "spells": subscribers.sessionize_activity,
    "distinct": feed.append_distinct_events,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 on a `LakeError`, such as a failed strict check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tierlake").setLevel(logging.INFO)
    try:
        args.handler(build_session(args.local), args)
    except LakeError as error:
        print(f"tierlake: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tierlake", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument, kwargs in arguments:
            subparser.add_argument(argument, **kwargs)
    return parser


def _argument(name: str, **kwargs: object) -> Argument:
    return name, kwargs


def _command(name: str, *arguments: Argument | str) -> Callable[[Handler], Handler]:
    """Register a subcommand with its docstring as help. Plain strings are positional arguments."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, [
            _argument(a) if isinstance(a, str) else a for a in arguments
        ]
        return handler

    return register


_REPORT_DATE = _argument(
    "--report-date", type=date.fromisoformat, help="default: today"
)
_PRICE = _argument(
    "--price",
    nargs=2,
    action="append",
    metavar=("TIER", "AMOUNT"),
    help="in place of the list prices; repeat it for each paid tier",
)
_STRICT = _argument("--strict", action="store_true", help="fail on any fault")
_EVOLVE = _argument(
    "--evolve", action="store_true", help="add new fields as they appear"
)
_BATCH_FILES = _argument(
    "--batch-files", type=int, help="commit after this many files at most"
)
_OUTPUT = _argument(
    "--output", help="write all rows to this new folder, as ordinary Parquet"
)
_FILE_MB = _argument(
    "--file-mb",
    type=int,
    default=maintenance.TARGET_FILE_BYTES // _MEGABYTE,
    help="target size",
)


@_command(
    "run",
    "root",
    _REPORT_DATE,
    _PRICE,
    _EVOLVE,
    _argument("--audit", help="a table of all runs"),
    _argument("--gate", action="store_true", help="end with the strict release gate"),
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, history, report and validate on the layers under a root directory."""
    job_args = Lake.under(args.root), args.report_date, _parse_prices(args), args.audit
    _show_validation(run_lake(spark, *job_args, evolve=args.evolve, gate=args.gate))


@_command("gate", "root", _PRICE, _STRICT)
def _run_quality_gate(spark: SparkSession, args: Namespace) -> None:
    """Check that each layer under the root matches the output expected from its upstream layer."""
    report = release_gate(
        spark, Lake.under(args.root), _parse_prices(args), strict=args.strict
    )
    report.show(truncate=False)


@_command("erase", "root", "users", _REPORT_DATE, _PRICE)
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the users in an ID table from all layers and list old directories to be deleted."""
    users = read_table(spark, args.users)
    for folder in erase_users(
        spark, Lake.under(args.root), users, args.report_date, _parse_prices(args)
    ):
        print(folder)


@_command(
    "ingest",
    "landing",
    "bronze",
    _argument("--infer-schema", action="store_true", help="infer it on the first run"),
    _EVOLVE,
    _argument("--record-arrival", action="store_true", help="add the column landed_at"),
    _BATCH_FILES,
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append unprocessed landing files to bronze."""
    if args.infer_schema and not Table(spark, args.bronze).exists:
        learn_schema(spark, args.landing, args.bronze).show(truncate=False)
    ingest(
        spark,
        args.landing,
        args.bronze,
        evolve=args.evolve,
        record_arrival=args.record_arrival,
        max_files_per_batch=args.batch_files,
    )


@_command("quarantine", "landing", "accepted", "refused")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split landing lines into valid events and rejected lines with their location and reason."""
    quarantine_lines(
        spark, read_numbered_lines(spark, args.landing), args.accepted, args.refused
    )


@_command(
    "replay",
    "accepted",
    "refused",
    _argument(
        "--take", nargs=2, action="append", default=[], metavar=("FIELD", "OTHER_NAME")
    ),
    _argument("--date-format", action="append", default=[], help="such as dd/MM/yyyy"),
)
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Reparse rejected lines with field aliases or date formats and move valid ones to accepted."""
    aliases = {
        field: [alias for f, alias in args.take if f == field] for field, _ in args.take
    }
    replay_quarantine(
        spark, args.accepted, args.refused, RepairRules(aliases, args.date_format)
    )


@_command("adopt", "parquet", "table")
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Create a table from existing Parquet data without copying or modifying it."""
    Table(spark, args.table).adopt(args.parquet)


@_command("export", "table", "landing")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a table's events as JSON Lines that ingest can read, skipping corrupt records."""
    events = read_table(spark, args.table)
    if CORRUPT_RECORD in events.columns:
        events = events.filter(events[CORRUPT_RECORD].isNull())
    export_events(events.select(*EVENT_COLUMNS), args.landing)


@_command("history", "bronze", "silver")
def _history(spark: SparkSession, args: Namespace) -> None:
    """Create silver, or merge each user's latest event into it, including any extra columns."""
    history.refresh_history(spark, args.bronze, args.silver)


@_command("backfill", "bronze", "runs", "silver")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver to match the result of a table of past runs. Requires landed_at in bronze."""
    history.backfill_history(
        spark, args.bronze, read_table(spark, args.runs), args.silver
    )


@_command("splice", "bronze", "silver")
def _splice(spark: SparkSession, args: Namespace) -> None:
    """Correct silver using all events, inserting late-arriving ones in event-time order."""
    history.splice_late_events(spark, args.bronze, args.silver)


@_command("repair", "silver", "quarantine")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Fix duplicates, gaps, overlaps and extra active rows in silver."""
    history.repair_history(spark, args.silver, args.quarantine)


@_command(
    "merge",
    "target",
    "source",
    _argument(
        "--on", required=True, metavar="SQL", help="such as target.id = source.id"
    ),
    _argument(
        "--set", nargs=2, action="append", metavar=("COLUMN", "SQL"), help="an update"
    ),
    _argument("--update-if", default="true", metavar="SQL"),
    _argument("--insert-if", default="true", metavar="SQL"),
)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert source into target: update matched rows and insert unmatched ones."""
    assignments = dict(args.set or [])
    rule = MergeRule(
        args.on, assignments, update_if=args.update_if, insert_if=args.insert_if
    )
    merge_into(spark, args.target, read_table(spark, args.source), rule)


@_command("report", "silver", "gold", _REPORT_DATE, _PRICE)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Overwrite gold with MRR by tier."""
    refresh_report(spark, args.silver, args.gold, args.report_date, _parse_prices(args))


@_command(
    "series",
    "silver",
    "series",
    _argument("first_day", type=date.fromisoformat),
    _argument("last_day", type=date.fromisoformat),
    _PRICE,
)
def _series(spark: SparkSession, args: Namespace) -> None:
    """Refresh daily MRR by tier for a date range, preserving existing rows outside it."""
    period = Period(args.first_day, args.last_day)
    refresh_daily_series(spark, args.silver, args.series, period, _parse_prices(args))


@_command("validate", "bronze", "silver", "gold", _STRICT)
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Show each layer's status and row count, and a preview of gold."""
    layers = args.bronze, args.silver, args.gold
    _show_validation(validate_layers(spark, *layers, strict=args.strict))


@_command("reconcile", "bronze", "silver", "gold", _PRICE, _STRICT)
def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Validate schemas and reconcile users and MRR across the layers."""
    layers = args.bronze, args.silver, args.gold
    for report in reconcile_layers(
        spark, *layers, _parse_prices(args), strict=args.strict
    ).values():
        report.show(1_000, truncate=False)


@_command(
    "stream",
    _argument("job", choices=[*_EVENT_STREAMS, "report", "alerts", "daily", "quality"]),
    "landing",
    "table",
    _argument(
        "--history", metavar="SILVER", help="for alerts: the tiers known at the start"
    ),
    _argument(
        "--set-aside", metavar="TABLE", help="for daily; default: <table>-set-aside"
    ),
    _PRICE,
    _BATCH_FILES,
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job to update its table from unprocessed landing files."""
    lines = stream_lines(spark, args.landing, args.batch_files)
    events = parse_valid_events(lines)
    if args.job == "quality":
        feed.monitor_line_quality(lines, args.table)
    elif args.job == "daily":
        set_aside_path = args.set_aside or f"{args.table.rstrip('/')}-set-aside"
        feed.count_daily_events(events, args.table, set_aside_path)
    elif args.job == "report":
        subscribers.maintain_mrr_report(events, args.table, _parse_prices(args))
    elif args.job == "alerts":
        empty_history = create_literal_df(spark, [], HISTORY_SCHEMA)
        initial_history = (
            read_table(spark, args.history) if args.history else empty_history
        )
        subscribers.alert_tier_changes(
            events, initial_history, args.table, _parse_prices(args)
        )
    else:
        _EVENT_STREAMS[args.job](events, args.table)


@_command("compact", "table", _FILE_MB)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files."""
    print(maintenance.compact(spark, args.table, args.file_mb * _MEGABYTE))


@_command("cluster", "table", _argument("columns", nargs="+"), _FILE_MB)
def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table sorted by one column or Z-ordered by several."""
    print(
        maintenance.cluster(spark, args.table, args.columns, args.file_mb * _MEGABYTE)
    )


@_command("recluster", "table", "column", _FILE_MB)
def _recluster(spark: SparkSession, args: Namespace) -> None:
    """Recluster only a table's new, small or poorly clustered files."""
    print(
        maintenance.recluster(spark, args.table, args.column, args.file_mb * _MEGABYTE)
    )


@_command("unused", "table", _argument("--keep-versions", type=int, default=2))
def _list_unused(spark: SparkSession, args: Namespace) -> None:
    """List directories not referenced by a table's latest versions. Nothing is deleted."""
    for folder in Table(spark, args.table).unused_folders(args.keep_versions):
        print(folder)


@_command("show", "table", _argument("--version", type=int), _OUTPUT)
def _show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a table, optionally at an earlier version."""
    _write_or_show(read_table(spark, args.table, args.version), args.output)


@_command("diff", "table", _argument("--since-version", type=int), _OUTPUT)
def _diff(spark: SparkSession, args: Namespace) -> None:
    """Print rows that changed since an earlier table version (default: the previous one)."""
    _write_or_show(table_changes(spark, args.table, args.since_version), args.output)


@_command(
    "query",
    _argument("name", choices=sorted(QUERIES), metavar="name"),
    "data_dir",
    _OUTPUT,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a stored dataset."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args.output)


def _parse_prices(args: Namespace) -> Prices:
    return (
        {tier: Decimal(amount) for tier, amount in args.price}
        if args.price
        else LIST_PRICES
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _show_validation(validation: ValidationResult) -> None:
    validation.report.show(truncate=False)
    for row in validation.preview:
        print(", ".join(f"{name}={value}" for name, value in row.asDict().items()))
