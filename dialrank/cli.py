"""Rank sales reps, build their KPIs and publish the dashboard data."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialrank.allocation.trials import (
    evaluate_trials,
    read_assignment,
    write_assignment,
)
from dialrank.catalog import discover_queries
from dialrank.config import LIVE_SEGMENTS, OPEN_ENDED, Period
from dialrank.kpi.lasting_view import create_kpi_view
from dialrank.kpi.view import build_kpi_view
from dialrank.plans.daily_table import DailyTotalsTable
from dialrank.plans.keyed_bundle import KeyedBundle
from dialrank.plans.rank_table import RankTable
from dialrank.plans.refresh import BUNDLES, STAGES, open_bundle, refresh_dashboard
from dialrank.plans.store import WarehouseStore
from dialrank.plans.transfer import ingest_export
from dialrank.plans.validation import validate_warehouse
from dialrank.session import session_builder
from dialrank.sources.batch_log import COMPACT_EVERY
from dialrank.sources.exports import FORMATS, export_kpi, read_kpi_export, write_dataset
from dialrank.sources.files import Location
from dialrank.sources.scratch import temporary_scratch
from dialrank.sources.warehouse import Warehouse
from dialrank.streaming.alerts import AllocationAlerts
from dialrank.streaming.calls import (
    IDS_PER_PARTITION,
    LatestCalls,
    WeeklyCallVolume,
    create_small_state_session,
)
from dialrank.streaming.closeout import WindowCloseout
from dialrank.streaming.extract import LiveMonthlyExtract
from dialrank.streaming.feeds import await_all, read_file_stream
from dialrank.streaming.milestones import ConfidenceMilestones
from dialrank.streaming.ranks import LiveRanks
from dialrank.streaming.totals import LiveDailyTotals

_STREAMS = {
    "calls": LatestCalls,
    "weekly-volume": WeeklyCallVolume,
    "ranks": LiveRanks,
    "closeout": WindowCloseout,
    "daily-totals": LiveDailyTotals,
    "alerts": AllocationAlerts,
    "milestones": ConfidenceMilestones,
    "extract": LiveMonthlyExtract,
}

_ARGUMENTS = {
    "name": {"help": "the query to run; see the command list"},
    "job": {"choices": _STREAMS, "help": "what to keep current"},
    "inputs": {"help": "the folder that holds <table>.parquet for each input"},
    "export": {"help": "an export of the KPI sheet"},
    "landing": {"help": "the folder in which <table>/ receives new Parquet files"},
    "state": {"help": "the folder that the stream writes to"},
    "target": {"help": "where to write"},
    "quarantine": {"help": "where to write the rows that are set aside"},
    "store": {"help": "the folder of the co-located tables"},
    "statement": {"help": "a query in Spark SQL"},
    "assignment": {"help": "a stored table of trials' arms"},
    "edition": {"help": "a monthly extract under keyed pseudonyms"},
    "--database": {"default": "sales", "help": "the name of the store in the catalog"},
    "--buckets": {
        "type": int,
        "help": "buckets per table; by default one per 5 million facts",
    },
    "--seed": {
        "type": int,
        "required": True,
        "help": "the same seed draws the same arms",
    },
    "--segments": {
        "nargs": "+",
        "default": LIVE_SEGMENTS,
        "help": "the segments on trial",
    },
    "--key-file": {
        "required": True,
        "help": "a file that holds the key of the pseudonyms",
    },
    "--new-key-file": {
        "required": True,
        "help": "a file that holds the key to change to",
    },
    "--inputs": {
        "help": "the folder of the dimensions and the roster, where the job needs them"
    },
    "--ranks": {"help": "a stored rank table"},
    "--output": {"help": "write the result here instead of showing its first rows"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the day of the run; today by default",
    },
    "--first-sunday": {
        "type": date.fromisoformat,
        "help": "the first Sunday that has ranks",
    },
    "--kpi-start": {"type": date.fromisoformat, "help": "the first day that has KPIs"},
    "--loaded-since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "first new load",
    },
    "--loaded-before": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "end of batch",
    },
    "--batch": {
        "required": True,
        "help": "a name for this batch; each name is applied only once",
    },
    "--column": {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "HEADER"),
        "help": "the header that the file uses for one of the sheet's columns",
    },
    "--format": {"choices": FORMATS, "default": "parquet"},
    "--bundle": {"choices": BUNDLES, "default": "summary"},
    "--stop-after": {"choices": STAGES, "default": STAGES[-1]},
    "--interval": {
        "help": "keep running, such as '5 minutes'; by default catch up and stop"
    },
    "--max-files": {
        "type": int,
        "help": "the most files of one feed to take into a batch",
    },
    "--compact-every": {
        "type": int,
        "default": COMPACT_EVERY,
        "help": "batches per compaction",
    },
    "--ids-per-slice": {
        "type": int,
        "default": IDS_PER_PARTITION,
        "help": "about a day's call ids",
    },
}
_PERIOD_OPTIONS = ("--run-date", "--first-sunday", "--kpi-start")
_LOAD_OPTIONS = ("--loaded-since", "--loaded-before", "--batch")
_OUTPUT_OPTIONS = ("--output", "--format")


def _period(args: Namespace, default: Period | None = None) -> Period:
    dates = {
        name: getattr(args, name, None)
        for name in ("run_date", "first_sunday", "kpi_start")
    }
    return replace(
        default or Period(), **{name: day for name, day in dates.items() if day}
    )


def _require_option(args: Namespace, option: str) -> str:
    if getattr(args, option) is None:
        raise SystemExit(f"this job needs --{option}")
    return getattr(args, option)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.from_parquet(spark, _require_option(args, "inputs"))


def _attach_store(spark: SparkSession, args: Namespace) -> WarehouseStore:
    """Return the store, registering its tables and KPI view unless already in the metastore."""
    warehouse_store = WarehouseStore(spark, args.database, args.store)
    if not spark.catalog.databaseExists(args.database):
        warehouse_store.attach()
        create_kpi_view(spark, args.database, kpi_start=_period(args).kpi_start)
    return warehouse_store


def _read_key(spark: SparkSession, path: str) -> str:
    """Read a secret key from a file, since command-line arguments are visible to other users."""
    return Location(spark, path).read_text().strip()


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_dataset(df, args.output, args.format)
    else:
        df.show(50, truncate=False)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    query_fn = discover_queries().get(args.name)
    if query_fn is None:
        raise SystemExit(f"there is no query called {args.name}; see the command list")
    accepts_period = "period" in inspect.signature(query_fn).parameters
    kwargs = {"period": _period(args)} if accepts_period else {}
    _write_or_show(query_fn(spark, args.inputs, **kwargs), args)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the warehouse and copy invalid rows to quarantine."""
    warehouse = Warehouse.from_parquet(spark, args.inputs, strict=True)
    validate_warehouse(spark, warehouse, args.quarantine).show(truncate=False)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the rank table with a full backfill of weekly snapshots."""
    RankTable(spark, args.target).backfill(_warehouse(spark, args), _period(args))


def resume(spark: SparkSession, args: Namespace) -> None:
    """Backfill the rank table in batches, skipping completed weekly snapshots."""
    RankTable(spark, args.target).resume(_warehouse(spark, args), _period(args))


def append(spark: SparkSession, args: Namespace) -> None:
    """Append the latest weekly snapshot to the rank table."""
    RankTable(spark, args.target).append(
        _warehouse(spark, args), args.run_date or date.today()
    )


def restate(spark: SparkSession, args: Namespace) -> None:
    """Recompute the weekly rank snapshots affected by late-arriving facts."""
    table = RankTable(spark, args.target)
    changes = table.restate(
        _warehouse(spark, args), _period(args), args.loaded_since, args.batch
    )
    changes.groupBy("change_kind").count().show()


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the facts loaded in a time range into the daily totals table."""
    facts = _warehouse(spark, args).loaded(
        since=args.loaded_since, before=args.loaded_before
    )
    table = DailyTotalsTable(spark, args.target)
    changes = table.merge_facts(facts, args.batch, _period(args, OPEN_ENDED))
    changes.groupBy("change_kind").count().show()


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the daily KPI view in date order."""
    ranks = RankTable(spark, args.ranks).read() if args.ranks else None
    with temporary_scratch():
        view = build_kpi_view(_warehouse(spark, args), _period(args), ranks)
        export_kpi(view, args.target, args.format)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV export into a typed table."""
    column_mapping = dict(args.column or [])
    df = ingest_export(
        spark, args.export, args.target, args.quarantine, columns=column_mapping
    )
    df.groupBy("reject_reason").count().show()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the summary or a monthly extract from a KPI export."""
    kpi = read_kpi_export(spark, args.export, args.format)
    open_bundle(spark, args.target, args.bundle).publish(kpi)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run or resume all pipeline stages from the warehouse to the dashboard."""
    refresh_dashboard(
        spark, args.inputs, _period(args), args.target, args.bundle, args.stop_after
    )


def store(spark: SparkSession, args: Namespace) -> None:
    """Write the warehouse and its ranks as bucketed tables, and create the kpi_daily view."""
    source = Warehouse.from_parquet(spark, args.inputs, strict=True)
    period = _period(args)
    warehouse_store = WarehouseStore(spark, args.database, args.store)
    warehouse_store.replace(source, period, args.buckets)
    warehouse_store.replace_dimensions(source)
    create_kpi_view(spark, args.database, kpi_start=period.kpi_start)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load new facts into the store, refresh dimensions and roster, and append the latest ranks."""
    source = Warehouse.from_parquet(spark, args.inputs, strict=True)
    warehouse_store = _attach_store(spark, args)
    warehouse_store.add_facts(
        source.loaded(args.loaded_since, args.loaded_before), args.batch
    )
    warehouse_store.replace_dimensions(source)
    warehouse_store.replace_roster(source)
    warehouse_store.append_ranks(args.run_date or date.today())


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the store's tables or the kpi_daily view."""
    _attach_store(spark, args)
    session = spark.newSession()
    session.catalog.setCurrentDatabase(args.database)
    _write_or_show(session.sql(args.statement), args)


def assign(spark: SparkSession, args: Namespace) -> None:
    """Randomize and save the arm assignments for each two-week trial."""
    write_assignment(
        read_kpi_export(spark, args.export), args.target, args.seed, args.segments
    )


def decide(spark: SparkSession, args: Namespace) -> None:
    """Report the treatment effect and p-value of each completed trial."""
    assignments = read_assignment(spark, args.assignment)
    _write_or_show(
        evaluate_trials(read_kpi_export(spark, args.export), assignments), args
    )


def pseudonymise(spark: SparkSession, args: Namespace) -> None:
    """Publish the monthly extract, pseudonymised with a secret key."""
    kpi = read_kpi_export(spark, args.export, args.format)
    KeyedBundle(spark, args.target, _read_key(spark, args.key_file)).publish(kpi)


def rotate(spark: SparkSession, args: Namespace) -> None:
    """Republish a pseudonymised extract with a new key."""
    bundle = KeyedBundle(spark, args.edition, _read_key(spark, args.key_file))
    bundle.rotate(args.target, _read_key(spark, args.new_key_file))


def reveal(spark: SparkSession, args: Namespace) -> None:
    """Map each token in a pseudonymised extract back to its rep."""
    _write_or_show(
        KeyedBundle(spark, args.edition, _read_key(spark, args.key_file)).audit(), args
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates its output as files arrive."""
    session = (
        create_small_state_session(spark) if args.job == "weekly-volume" else spark
    )
    await_all(*_start_stream(session, args))


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write a streaming job's current output as a single static dataset."""
    write_dataset(
        _STREAMS[args.job](spark, args.state).read(), args.target, args.format
    )


def _start_stream(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    def read_stream(table: str) -> DataFrame:
        return read_file_stream(spark, args.landing, table, args.max_files)

    def with_streams(tables: Sequence[str]) -> Warehouse:
        return _warehouse(spark, args).with_tables(
            {table: read_stream(table) for table in tables}
        )

    target = args.target
    period = _period(args, OPEN_ENDED)
    interval = args.interval
    make_job = partial(
        _STREAMS[args.job], spark, target, compact_every=args.compact_every
    )
    match args.job:
        case "calls":
            job = make_job(ids_per_slice=args.ids_per_slice)
            return [job.start(read_stream("fact_calls"), interval)]
        case "weekly-volume":
            semesters = _warehouse(spark, args)["dim_semester"]
            return WeeklyCallVolume(spark, target).start(
                read_stream("fact_calls"), semesters, interval
            )
        case "ranks":
            return [
                make_job().start(with_streams(LiveRanks.FEEDS), _period(args), interval)
            ]
        case "closeout":
            job = WindowCloseout(spark, target)
            return [job.start(with_streams(job.FEEDS), period, interval)]
        case "daily-totals":
            return [
                make_job().start(with_streams(LiveDailyTotals.FEEDS), period, interval)
            ]
        case "alerts":
            ranks = RankTable(spark, _require_option(args, "ranks"))
            return [
                make_job().start(
                    with_streams(AllocationAlerts.FEEDS), ranks, period, interval
                )
            ]
        case "milestones":
            return [make_job().start(read_stream("kpi_export"), interval)]
        case _:
            return [
                LiveMonthlyExtract(spark, target).start(
                    read_stream("kpi_export"), interval
                )
            ]


_COMMANDS: dict[Callable[[SparkSession, Namespace], None], Sequence[str]] = {
    query: ("name", "inputs", *_OUTPUT_OPTIONS, *_PERIOD_OPTIONS),
    validate: ("inputs", "quarantine"),
    backfill: ("inputs", "target", *_PERIOD_OPTIONS),
    resume: ("inputs", "target", *_PERIOD_OPTIONS),
    append: ("inputs", "target", "--run-date"),
    restate: ("inputs", "target", "--loaded-since", "--batch", *_PERIOD_OPTIONS),
    merge: ("inputs", "target", *_LOAD_OPTIONS, "--kpi-start"),
    export: ("inputs", "target", "--ranks", "--format", *_PERIOD_OPTIONS),
    ingest: ("export", "target", "quarantine", "--column"),
    publish: ("export", "target", "--bundle", "--format"),
    refresh: ("inputs", "target", "--bundle", "--stop-after", *_PERIOD_OPTIONS),
    store: ("inputs", "store", "--database", "--buckets", *_PERIOD_OPTIONS),
    load: ("inputs", "store", "--database", *_LOAD_OPTIONS, "--run-date"),
    sql: ("store", "statement", "--database", "--kpi-start", *_OUTPUT_OPTIONS),
    assign: ("export", "target", "--seed", "--segments"),
    decide: ("export", "assignment", *_OUTPUT_OPTIONS),
    pseudonymise: ("export", "target", "--key-file", "--format"),
    rotate: ("edition", "target", "--key-file", "--new-key-file"),
    reveal: ("edition", "--key-file", *_OUTPUT_OPTIONS),
    stream: (
        "job",
        "landing",
        "target",
        "--inputs",
        "--ranks",
        "--interval",
        "--max-files",
        "--compact-every",
        "--ids-per-slice",
        *_PERIOD_OPTIONS,
    ),
    snapshot: ("job", "state", "target", "--format"),
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="dialrank", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for func, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32} {func.__doc__}" for name, func in discover_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dialrank").setLevel(logging.INFO)
    args.run(session_builder().getOrCreate(), args)
