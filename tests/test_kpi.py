from __future__ import annotations

from datetime import datetime
from functools import partial

from dialrank.config import DEFAULT_PERIOD
from dialrank.kpi import queries
from dialrank.kpi.daily import compute_daily_totals
from dialrank.kpi.feed_health import compute_load_lag, find_roster_gaps
from dialrank.kpi.view import build_kpi_view, register_kpi_view
from dialrank.session import run_concurrently
from dialrank.sources.schemas import RANK_HISTORY
from tests import support
from tests.support import (
    parse_date,
    get_reference_rows,
    facts,
    make_df,
    values,
    warehouse,
)


def test_daily_totals_include_start_date_and_exclude_run_date(spark):
    timestamps = [
        "2023-12-31T23:59:59",
        "2024-01-01",
        "2024-06-25T23:59:59",
        "2024-06-26",
    ]
    inputs = warehouse(spark, fact_calls=[facts(1, ts)[0] for ts in timestamps])
    assert values(
        compute_daily_totals(inputs, DEFAULT_PERIOD), "activity_date", "rank_date"
    ) == [
        (parse_date("2024-01-01"), parse_date("2023-12-31")),
        (parse_date("2024-06-25"), parse_date("2024-06-23")),
    ]


def test_daily_totals_sum_counters_for_new_business_and_quality_contacts(spark):
    inputs = warehouse(
        spark,
        fact_calls=facts(1, "2024-03-12", 2, call_counter=50),
        fact_leads=facts(1, "2024-03-12", lead_counter=4, status_id=support.TYPE_ONLY)
        + facts(1, "2024-03-12", status_id=support.FLAG_ONLY),
        fact_orders=facts(1, "2024-03-12", stat_revenue=10)
        + facts(1, "2024-03-12", stat_revenue=99, order_type_id=support.RENEWAL),
    )
    columns = [
        "calls",
        "contacted",
        "orders",
        "stat_revenue",
        "actual_revenue",
        "acquisitions",
    ]
    assert values(compute_daily_totals(inputs, DEFAULT_PERIOD), *columns) == [
        (100, 4, 1, 10, 0, 0)
    ]


def test_daily_totals_drop_net_zero_days_and_keep_negative_days(spark):
    amounts = [("2024-03-12", 5), ("2024-03-12", -5), ("2024-03-13", -5)]
    inputs = warehouse(
        spark, fact_upsales=[facts(1, ts, upsales=amount)[0] for ts, amount in amounts]
    )
    totals_df = compute_daily_totals(inputs, DEFAULT_PERIOD, ["fact_upsales"])
    assert totals_df.columns[-2:] == ["rep_id", "upsales"]
    assert values(totals_df, "activity_date", "upsales") == [
        (parse_date("2024-03-13"), -5)
    ]


def test_view_requires_weekly_roster_and_does_not_forward_fill_ranks(spark):
    calls = facts(1, "2024-03-05") + facts(1, "2024-03-12") + facts(1, "2024-03-19")
    roster = [
        (1, parse_date("2024-03-03")),
        (1, parse_date("2024-03-10")),
        (1, parse_date("2024-03-10")),
    ]
    rank_row = {
        "rep_id": 1,
        "segment_key": support.CODING,
        "language_id": 1,
        "rank_calls": 4,
    }
    ranks_df = make_df(
        spark, RANK_HISTORY, [rank_row | {"snapshot_date": parse_date("2024-03-03")}]
    )
    view_df = build_kpi_view(
        warehouse(spark, fact_calls=calls, roster=roster), DEFAULT_PERIOD, ranks_df
    )
    expected = [(parse_date("2024-03-05"), 4), (parse_date("2024-03-12"), None)]
    assert values(view_df, "activity_date", "rank_calls") == expected


def test_two_ranks_in_unmapped_segments_duplicate_sql_view_row(spark):
    courses = support.MUSIC, support.CHESS
    calls = [facts(1, "2024-03-10", semester_key=course)[0] for course in courses]
    register_kpi_view(
        build_kpi_view(warehouse(spark, fact_calls=calls), DEFAULT_PERIOD), "doubled"
    )
    result_df = spark.sql("SELECT segment, rep_name, calls FROM doubled")
    assert values(result_df) == [(None, "rep 1", 2)] * 2


def test_concurrent_registrations_of_same_view_name_are_isolated(spark):
    views = [spark.range(1).toDF(f"caller_{n}") for n in range(40)]
    results = run_concurrently(
        spark, [partial(register_kpi_view, view, "shared") for view in views]
    )
    assert [view.columns for view in results] == [view.columns for view in views]


def test_single_market_conversion_matches_reference_in_rank_order(spark, odd_folder):
    result_df = queries.conversion_by_rank(
        spark, odd_folder, segment="Coding", language="English"
    )
    expected = {
        market["rank_calls"]: market["calls"]
        for market in get_reference_rows(odd_folder, "conversion_by_market_and_rank")
        if (market["segment"], market["language_name"]) == ("Coding", "English")
    }
    actual = {row.rank_calls: row.calls for row in result_df.collect()}
    assert actual == expected
    assert list(actual) == [None, -1, 1, 2, 3, 4]


def test_load_lag_counts_all_rows_and_reports_share_only_for_settled_weeks(spark):
    def make_calls(activity_ts, loaded_at, n=1):
        return facts(1, activity_ts, n, loaded_at=datetime.fromisoformat(loaded_at))

    calls = make_calls("2023-10-03", "2023-10-04", 3) + make_calls(
        "2023-10-07", "2023-10-15"
    )
    calls += make_calls("2024-06-18", "2024-06-19") + facts(
        1, "2024-03-01", activity_ts=None
    )
    calls += make_calls("1970-01-01", "2024-03-01") + make_calls(
        "2025-03-01", "2024-03-01"
    )
    lag_df = compute_load_lag(warehouse(spark, fact_calls=calls))
    assert values(lag_df, "status", "lag_weeks", "n_rows", "loaded_share") == [
        ("impossible_date", None, 2, None),
        ("no_date", None, 1, None),
        ("settled", 0, 3, 75),
        ("settled", 2, 1, 100),
        ("unsettled", 0, 1, None),
    ]


def test_roster_gaps_count_idle_reps_and_calls_by_unlisted_reps(spark):
    roster = [(rep, parse_date("2024-03-03")) for rep in (1, 1, 2)]
    calls = (
        facts(1, "2024-03-05", 3) + facts(3, "2024-03-09") + facts(None, "2024-03-05")
    )
    gaps_df = find_roster_gaps(
        warehouse(spark, fact_calls=calls, roster=roster), DEFAULT_PERIOD
    )
    assert values(gaps_df) == [(parse_date("2024-03-03"), 2, 2, 1, 1, 4, 1, 25)]
