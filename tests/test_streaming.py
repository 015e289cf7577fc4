"""Streaming results must match batch results regardless of arrival order and after a crash."""

from __future__ import annotations

from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dialrank.config import DEFAULT_PERIOD, Period
from dialrank.plans.monthly_bundle import MonthlyBundle
from dialrank.plans.rank_table import RankTable
from dialrank.reports.monthly import BY_LANGUAGE, BY_SEGMENT
from dialrank.sources.batch_log import BatchLog
from dialrank.sources.ledger import Ledger
from dialrank.sources.schemas import INPUTS, SchemaError
from dialrank.sources.warehouse import Warehouse
from dialrank.streaming.alerts import AllocationAlerts
from dialrank.streaming.calls import LatestCalls, WeeklyCallVolume
from dialrank.streaming.closeout import WindowCloseout
from dialrank.streaming.extract import LiveMonthlyExtract
from dialrank.streaming.feeds import await_all, read_file_stream, read_file_streams
from dialrank.streaming.milestones import ConfidenceMilestones
from dialrank.streaming.ranks import LiveRanks
from dialrank.streaming.totals import LiveDailyTotals
from tests import support
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql_definition,
    parse_date,
    facts,
    kpi_row,
    values,
    warehouse,
)


class LandingZone:
    """A directory where tests write Parquet files for streaming sources to read."""

    def __init__(self, spark, folder: Path) -> None:
        self._spark = spark
        self._folder = folder
        self._file_no = count()

    def drop(self, table, rows, without=()) -> None:
        (self._folder / table).mkdir(parents=True, exist_ok=True)
        file = self._folder / table / f"{next(self._file_no)}.parquet"
        pq.write_table(
            support.make_arrow_table(INPUTS[table], rows).drop_columns(without), file
        )

    def feed(self, table):
        return read_file_stream(
            self._spark, str(self._folder), table, max_files_per_batch=1
        )

    def feeding(self, static_warehouse: Warehouse, tables) -> Warehouse:
        return static_warehouse.with_tables(
            read_file_streams(self._spark, str(self._folder), tables, 1)
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"


@pytest.fixture
def odd(spark, odd_folder):
    return Warehouse.from_parquet(spark, odd_folder)


@pytest.fixture
def rough_delivery(landing, monkeypatch):
    """Deliver the edge-case tables in two shuffled parts, split at a different point per feed.

    The first run crashes after writing to a table but before committing the write to the ledger.
    """
    original_record = Ledger.record

    def fail_before_commit(ledger, step, **details):
        if step in ("0", "0.applied"):
            raise ConnectionError("stopped for the test")
        original_record(ledger, step, **details)

    def run_with_crash_and_restart(table_names, start_query):
        tables = make_edge_case_tables()
        split_points = {
            name: len(tables[name]) // (2 + i) for i, name in enumerate(table_names)
        }
        for name, split_point in split_points.items():
            landing.drop(name, tables[name][:split_point])
        expect_crash = pytest.raises(
            StreamingQueryException, match="stopped for the test"
        )
        with monkeypatch.context() as patch, expect_crash:
            patch.setattr(Ledger, "record", fail_before_commit)
            await_all(start_query())
        for name, split_point in split_points.items():
            landing.drop(name, tables[name][split_point:])
        await_all(start_query())

    return run_with_crash_and_restart


def read_second_batch(spark, log_dir):
    return spark.read.parquet(str(log_dir / "recent" / "slot-1"))


def test_late_call_does_not_rewrite_existing_files(spark, landing, target):
    job = LatestCalls(spark, str(target))
    calls = facts(1, "2024-01-02", 3)
    landing.drop("fact_calls", calls)
    await_all(job.start(landing.feed("fact_calls")))
    job.compact()
    files_before = set(target.rglob("part-*"))
    landing.drop(
        "fact_calls",
        [calls[0] | {"call_counter": 9, "loaded_at": datetime(2024, 5, 1)}],
    )
    await_all(job.start(landing.feed("fact_calls")))
    assert (
        files_before < set(target.rglob("part-*"))
        and read_second_batch(spark, target).count() == 1
    )
    assert values(job.read(), "call_counter", "n_deliveries") == [
        (1, 1),
        (1, 1),
        (9, 2),
    ]


def test_file_with_missing_column_fails_the_stream(spark, landing, target):
    job = LatestCalls(spark, str(target))
    landing.drop("fact_calls", facts(1, "2024-01-02", call_counter=None))
    await_all(job.start(landing.feed("fact_calls")))
    landing.drop("fact_calls", facts(2, "2024-01-02"), without=["call_counter"])
    with pytest.raises(
        SchemaError, match="column call_counter is missing in .*1.parquet"
    ):
        await_all(job.start(landing.feed("fact_calls")))
    assert values(job.read(), "rep_id") == [(1,)]


def test_late_fact_reranks_only_affected_groups(spark, landing, target):
    job = LiveRanks(spark, str(target))
    period = Period(parse_date("2024-01-17"))
    initial_calls = facts(1, "2024-01-02") + facts(
        2, "2024-01-02", language_id=support.SPANISH
    )
    for calls in (initial_calls, facts(3, "2024-01-09")):
        for feed in job.FEEDS:
            landing.drop(feed, calls if feed == "fact_calls" else [])
        await_all(job.start(landing.feeding(warehouse(spark), job.FEEDS), period))
    written_groups = values(
        read_second_batch(spark, target / "ranks"), "snapshot_date", "language_id"
    )
    assert set(written_groups) == {(parse_date("2024-01-14"), support.ENGLISH)}
    assert values(job.read(), "rep_id", "rank_calls") == [
        (1, 1),
        (1, 2),
        (2, 2),
        (2, 2),
        (3, 3),
    ]


def test_alerts_wait_for_ranks_and_reflect_restatements(
    spark, landing, target, tmp_path
):
    job = AllocationAlerts(spark, str(target))
    rank_table = RankTable(spark, str(tmp_path / "ranks"))
    initial_calls = facts(1, "2024-01-07", 5)
    landing.drop("fact_orders", [])

    def run_job():
        await_all(job.start(landing.feeding(warehouse(spark), job.FEEDS), rank_table))
        return values(job.read(), "rank_calls", "calls")

    landing.drop("fact_calls", initial_calls)
    assert run_job() == []
    rank_table.append(
        warehouse(spark, fact_calls=initial_calls), parse_date("2024-01-07")
    )
    landing.drop("fact_calls", facts(1, "2024-01-08"))
    assert run_job() == [(2, 6)]
    rank_table.append(
        warehouse(spark, fact_calls=initial_calls + facts(2, "2024-01-06", 5)),
        parse_date("2024-01-07"),
    )
    assert run_job() == [(1, 6)]


def test_live_extract_preserves_months_of_existing_bundle(spark, landing, target):
    published_df = support.make_kpi_df(
        spark, *(kpi_row(1, f"2024-0{n}-05", calls=n) for n in (1, 2))
    )
    MonthlyBundle(spark, str(target), BY_LANGUAGE).publish(published_df)
    landing.drop(
        "kpi_export", [kpi_row(1, "2024-03-05", calls=3), kpi_row(2, "2024-02-09")]
    )
    with pytest.raises(StreamingQueryException, match="holds another extract"):
        mismatched_job = LiveMonthlyExtract(spark, str(target), BY_SEGMENT)
        await_all(mismatched_job.start(landing.feed("kpi_export")))
    await_all(LiveMonthlyExtract(spark, str(target)).start(landing.feed("kpi_export")))
    meta = spark.read.json(str(target / "meta")).first()
    assert (meta.Months, meta.TotalRows) == (["2024-01", "2024-02", "2024-03"], 4)
    assert (meta.DateMin, meta.DateMax) == ("2024-01-05", "2024-03-05")


def test_latest_calls(spark, landing, target, rough_delivery, odd_folder):
    job = LatestCalls(spark, str(target), n_slices=3, compact_every=1)
    rough_delivery(["fact_calls"], lambda: job.start(landing.feed("fact_calls")))
    assert_matches_sql_definition(job.read(), odd_folder, "latest_calls")
    with pytest.raises(ValueError, match="was built with"):
        LatestCalls(spark, str(target), n_slices=4).start(landing.feed("fact_calls"))


def test_live_ranks(spark, landing, target, rough_delivery, odd, odd_folder):
    job = LiveRanks(spark, str(target), compact_every=1)
    rough_delivery(
        job.FEEDS, lambda: job.start(landing.feeding(odd, job.FEEDS), DEFAULT_PERIOD)
    )
    assert_matches_sql_definition(job.read(), odd_folder, "live_ranks")


def test_facts_after_last_snapshot_are_counted_when_run_date_advances(
    spark, landing, target
):
    job = LiveRanks(spark, str(target))
    runs = {
        "2024-01-10": facts(1, "2024-01-02") + facts(1, "2024-01-09"),
        "2024-01-17": [],
    }
    for run_date, calls in runs.items():
        for feed in job.FEEDS:
            landing.drop(feed, calls if feed == "fact_calls" else [])
        await_all(
            job.start(
                landing.feeding(warehouse(spark), job.FEEDS),
                Period(parse_date(run_date)),
            )
        )
    expected = [(parse_date("2024-01-07"), 1), (parse_date("2024-01-14"), 2)]
    assert values(job.read(), "snapshot_date", "n_calls") == expected


def test_live_daily_totals(spark, landing, target, rough_delivery, odd, odd_folder):
    job = LiveDailyTotals(spark, str(target), compact_every=1)
    rough_delivery(
        job.FEEDS, lambda: job.start(landing.feeding(odd, job.FEEDS), DEFAULT_PERIOD)
    )
    assert_matches_sql_definition(job.read(), odd_folder, "daily_activity_totals")


def test_allocation_alerts(
    spark, landing, target, rough_delivery, odd, odd_folder, tmp_path
):
    job = AllocationAlerts(spark, str(target))
    rank_table = RankTable(spark, str(tmp_path / "ranks"))
    rank_table.backfill(odd, DEFAULT_PERIOD)
    rough_delivery(
        job.FEEDS,
        lambda: job.start(landing.feeding(odd, job.FEEDS), rank_table, DEFAULT_PERIOD),
    )
    assert_matches_sql_definition(job.read(), odd_folder, "allocation_alerts")


def test_confidence_milestones(spark, landing, target, rough_delivery, odd_folder):
    job = ConfidenceMilestones(spark, str(target), compact_every=1)
    rough_delivery(["kpi_export"], lambda: job.start(landing.feed("kpi_export")))
    assert_matches_sql_definition(job.read(), odd_folder, "confidence_milestones")


def test_live_monthly_extract_and_metadata(
    spark, landing, target, rough_delivery, odd_folder
):
    job = LiveMonthlyExtract(spark, str(target))
    rough_delivery(["kpi_export"], lambda: job.start(landing.feed("kpi_export")))
    assert_matches_sql_definition(job.read(), odd_folder, "monthly_records_by_language")

    reference_rows = support.get_reference_rows(odd_folder, "monthly_bundle_meta")
    expected_by_variant = {row["variant"]: row for row in reference_rows}
    fields = ["date_min", "date_max", "months", "segments", "languages", "total_rows"]
    meta_df = spark.read.json(str(target / "meta")).selectExpr(
        "date(DateMin)", "date(DateMax)", "Months", "Schools", "Languages", "TotalRows"
    )
    assert values(meta_df) == [
        tuple(expected_by_variant["by_language"][field] for field in fields)
    ]


def test_batch_republishes_only_affected_months(spark, landing, target):
    job = LiveMonthlyExtract(spark, str(target))
    landing.drop("kpi_export", [kpi_row(1, f"2024-0{n}-05", calls=n) for n in (1, 2)])
    query = job.start(landing.feed("kpi_export"), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        files_before = support.list_data_files(target / "facts")
        landing.drop("kpi_export", [kpi_row(1, "2024-01-31", calls=10)])
        landing.drop("kpi_export", [kpi_row(1, "2024-02-06", calls=99, segment=None)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert support.get_rewritten_partitions(files_before, target / "facts") == [
        "2024-01"
    ]
    assert values(job.read(), "m", "c") == [("2024-01", 11), ("2024-02", 2)]


def test_late_row_updates_milestone_for_affected_rep_only(spark, landing, target):
    job = ConfidenceMilestones(spark, str(target), n_buckets=1)
    medium_thresholds = {"calls": 200, "contacted": 30}
    for rows in ([(1, "2024-05-01"), (2, "2024-05-01")], [(1, "2024-02-01")]):
        landing.drop(
            "kpi_export", [kpi_row(rep, day, **medium_thresholds) for rep, day in rows]
        )
        await_all(job.start(landing.feed("kpi_export")))
    expected = [(1, 400, parse_date("2024-02-01")), (2, 200, parse_date("2024-05-01"))]
    assert values(job.read(), "rep_id", "calls", "medium_date") == expected
    assert values(read_second_batch(spark, target / "milestones"), "rep_id") == [(1,)]


@pytest.mark.parametrize("logs_written", [1, 2])
def test_milestone_batch_replay_is_idempotent(
    spark, landing, target, monkeypatch, logs_written
):
    original_append = BatchLog.append
    append_counter = count(1)

    def append_then_fail(log, batch, df):
        result = original_append(log, batch, df)
        if next(append_counter) == logs_written:
            raise ConnectionError("stopped for the test")
        return result

    monkeypatch.setattr(BatchLog, "append", append_then_fail)
    job = ConfidenceMilestones(spark, str(target))
    landing.drop("kpi_export", [kpi_row(calls=7)])
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        await_all(job.start(landing.feed("kpi_export")))
    await_all(job.start(landing.feed("kpi_export")))
    assert values(job.read(), "calls") == [(7,)]


def test_milestones_accumulate_across_batches_and_apply_corrections(
    spark, landing, target
):
    job = ConfidenceMilestones(spark, str(target))
    batches = [
        [("2024-01-01", 200, 100), ("2024-02-01", 700, 0)],
        [("2024-03-01", 100, 0), ("2024-04-01", 50, 0)],
        [("2024-03-01", -50, 0)],
    ]
    results = []
    for batch in batches:
        landing.drop(
            "kpi_export", [kpi_row(1, d, calls=c, contacted=n) for d, c, n in batch]
        )
        await_all(job.start(landing.feed("kpi_export")))
        results += values(job.read(), "calls", "medium_date", "high_date")
    assert results == [
        (900, parse_date("2024-01-01"), None),
        (1050, parse_date("2024-01-01"), parse_date("2024-03-01")),
        (1000, parse_date("2024-01-01"), parse_date("2024-04-01")),
    ]


def test_weekly_volume_resumes_and_quarantines_late_calls(
    spark, landing, target, odd, odd_folder
):
    job = WeeklyCallVolume(spark, str(target))
    calls = make_edge_case_tables()["fact_calls"]
    for batch in (calls[:900], calls[900:]):
        landing.drop("fact_calls", batch)
        await_all(*job.start(landing.feed("fact_calls"), odd["dim_semester"]))
    assert_matches_sql_definition(job.read(), odd_folder, "weekly_call_volume")
    assert (
        job.late_calls().count() == sum(n for (n,) in values(job.read(), "n_late")) > 0
    )


def test_week_closes_at_midnight_14_days_after_start(spark, landing, target):
    on_time_calls = facts(1, "2024-03-09", loaded_at=datetime(2024, 3, 16, 23, 59, 59))
    late_calls = facts(2, "2024-03-03", loaded_at=datetime(2024, 3, 17))
    landing.drop("fact_calls", on_time_calls + late_calls)
    job = WeeklyCallVolume(spark, str(target))
    await_all(*job.start(landing.feed("fact_calls"), warehouse(spark)["dim_semester"]))
    assert values(job.read(), "week_start", "n_rows", "n_late") == [
        (parse_date("2024-03-03"), 1, 1)
    ]
    assert values(job.late_calls(), "rep_id") == [(2,)]


@pytest.fixture
def closeout(spark, landing, target):
    """Write rows to each feed, run the closeout job, and return its query progress reports."""

    def run_closeout(static_warehouse, **rows_by_feed):
        job = WindowCloseout(spark, str(target))
        for feed in job.FEEDS:
            landing.drop(feed, rows_by_feed.get(feed, []))
        query = job.start(landing.feeding(static_warehouse, job.FEEDS), DEFAULT_PERIOD)
        await_all(query)
        return query.recentProgress

    return run_closeout


def test_snapshot_window_closes_on_day_15_and_is_evicted_from_state(
    spark, closeout, target
):
    job = WindowCloseout(spark, str(target))
    static_warehouse = warehouse(spark)
    overrides = {"loaded_at": datetime(2024, 1, 21, 23)}
    calls = facts(1, "2024-01-07T23:00", 2, **overrides) + facts(
        1, "2024-01-21T23:00", **overrides
    )
    calls += facts(1, "2024-01-07T22:59:59", **overrides) + facts(
        1, "2025-01-01", 3, **overrides
    )
    closeout(
        static_warehouse,
        fact_calls=calls,
        fact_orders=facts(1, "2024-01-20", activity_ts=None),
    )
    expected_rejects = [("future", 3, 0), ("late", 1, 0), ("undated", 0, 1)]
    assert values(job.read(), "status", "n_calls", "n_reg") == expected_rejects

    # A lead that is excluded from the counts still advances the watermark.
    closeout(
        static_warehouse,
        fact_leads=facts(None, "2024-01-22", action_id=1, semester_key=None),
    )
    assert values(job.closed(), "snapshot_date", "n_calls") == [
        (parse_date("2024-01-07"), 2)
    ]

    files_before = support.list_data_files(target / "closed")
    late_orders = facts(9, "2023-10-30")
    progress = closeout(
        static_warehouse, fact_calls=facts(2, "2024-06-04"), fact_orders=late_orders
    )
    assert values(job.read().filter("n_reg > 0"), "status") == [
        ("overtaken",),
        ("undated",),
    ]
    assert "2024-01-07" not in support.get_rewritten_partitions(
        files_before, target / "closed"
    )
    windows = values(job.closed(), "snapshot_date", "n_calls")
    assert [n_calls for _, n_calls in windows] == [2, 2, *[3] * 9, 1, 1]
    assert progress[-1].stateOperators[0].numRowsTotal == 10


def test_closed_windows_match_batch_counts_after_crash_recovery(
    spark, closeout, target, odd, odd_folder, monkeypatch
):
    tables = make_edge_case_tables()
    original_record = Ledger.record

    def filter_by_load_time(predicate):
        feeds = WindowCloseout.FEEDS
        return {
            t: [row for row in tables[t] if predicate(row["loaded_at"])] for t in feeds
        }

    def fail_before_commit(ledger, step, **details):
        if step.isdigit():
            raise ConnectionError("stopped for the test")
        original_record(ledger, step, **details)

    expect_crash = pytest.raises(StreamingQueryException, match="stopped for the test")
    with monkeypatch.context() as patch, expect_crash:
        patch.setattr(Ledger, "record", fail_before_commit)
        closeout(
            odd,
            **filter_by_load_time(lambda loaded_at: loaded_at < datetime(2024, 3, 6)),
        )
    job = WindowCloseout(spark, str(target))
    assert support.list_data_files(target / "closed") and job.closed().isEmpty()
    closeout(
        odd, **filter_by_load_time(lambda loaded_at: loaded_at >= datetime(2024, 3, 6))
    )
    assert_matches_sql_definition(job.read(), odd_folder, "closed_windows")
