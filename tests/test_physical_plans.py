"""Test the physical plan properties that the jobs need to scale on a large cluster."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dialrank.allocation import queries as allocation
from dialrank.config import Period
from dialrank.estimates.sketches import estimate_quartile_thresholds
from dialrank.kpi import queries as kpi
from dialrank.operators.joins import union_by_name
from dialrank.ranking import queries as ranking
from dialrank.ranking.counts import category_counts
from dialrank.ranking.history import rank_history
from dialrank.reports import queries as reports
from dialrank.sources.schemas import FACTS
from dialrank.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql_definition,
    parse_date,
    facts,
    make_df,
    get_query_plan,
    values,
)


def scanned_facts(*plans):
    return sorted(re.findall(r"fact_\w+(?=\.parquet)", "".join(plans)))


@pytest.mark.parametrize("run_date", ["2024-01-01", "2026-05-06"])
def test_fact_tables_are_scanned_once_regardless_of_snapshot_count(
    spark, odd_folder, stored_plans, run_date
):
    sundays = Period(run_date=parse_date(run_date)).sundays
    final_plan = get_query_plan(
        rank_history(Warehouse.from_parquet(spark, odd_folder), sundays)
    )
    assert scanned_facts(*stored_plans, final_plan) == [
        "fact_calls",
        "fact_leads",
        "fact_orders",
    ]


@pytest.mark.parametrize("query", [kpi.kpi_daily_view, allocation.allocation_buckets])
def test_ranks_and_view_share_one_scan_per_fact_table(
    spark, odd_folder, stored_plans, query
):
    final_plan = get_query_plan(query(spark, odd_folder))
    assert scanned_facts(*stored_plans, final_plan) == sorted(FACTS)


def test_idle_reps_do_not_change_results_or_execution_strategy(
    spark, odd_folder, stored_plans
):
    base_inputs = Warehouse.from_parquet(spark, odd_folder)
    idle_reps_df = spark.range(10**9, 10**9 + 300_000).toDF("rep_id")
    padded_inputs = base_inputs.with_tables(
        {"dim_rep": union_by_name([base_inputs["dim_rep"], idle_reps_df])}
    )

    def run_ranking(inputs):
        stored_plans.clear()
        sundays = [parse_date("2024-03-17")]
        ranks = rank_history(inputs, sundays)
        thresholds = estimate_quartile_thresholds(inputs, sundays)
        operators = [
            re.findall("Window|rangepartitioning", plan) for plan in stored_plans
        ]
        return values(ranks), values(thresholds), operators

    ranks, thresholds, operators = run_ranking(base_inputs)
    assert (
        ranks
        and thresholds
        and run_ranking(padded_inputs) == (ranks, thresholds, operators)
    )


def test_both_rankings_of_unsplit_groups_share_one_shuffle(spark, odd_folder):
    ranks_df = rank_history(
        Warehouse.from_parquet(spark, odd_folder), [parse_date("2024-03-17")]
    )
    assert get_query_plan(ranks_df, "simple").count("Exchange") == 1


def test_scan_uses_date_predicate_pushdown_and_column_pruning(spark, odd_folder):
    counts_df = category_counts(
        Warehouse.from_parquet(spark, odd_folder), [parse_date("2024-03-17")]
    )
    (scan,) = [
        node for node in get_query_plan(counts_df).split("\n\n") if "fact_calls" in node
    ]
    assert "GreaterThanOrEqual(activity_ts,2024-01-07T00:00)" in scan
    assert "LessThan(activity_ts,2024-03-18T00:00)" in scan
    assert not re.search("call_id|call_counter|loaded_at", scan)


def test_date_filters_prune_fact_partitions(spark, tmp_path):
    calls = (
        facts(1, "2024-01-06T23:00")
        + facts(2, "2024-01-07")
        + facts(3, "2024-03-17T23:00")
    )
    partition_cols = {
        "activity_date": F.to_date("activity_ts"),
        "load_date": F.to_date("loaded_at"),
    }
    table_path = tmp_path / "fact_calls.parquet"
    calls_df = make_df(spark, FACTS["fact_calls"], calls).withColumns(partition_cols)
    calls_df.write.partitionBy(*partition_cols).parquet(str(table_path))
    inputs = Warehouse.from_parquet(spark, str(tmp_path))
    assert inputs["fact_calls"].schema == FACTS["fact_calls"]

    # Corrupt the first day's partition so the read fails unless it is pruned.
    for file in (table_path / "activity_date=2024-01-06").rglob("part-*"):
        file.write_bytes(b"not parquet")
    by_activity_date = inputs.during(parse_date("2024-01-07"), parse_date("2024-03-17"))
    assert values(by_activity_date["fact_calls"], "rep_id") == [(2,), (3,)]
    by_load_time = inputs.loaded(
        since=parse_date("2024-01-08"), before=datetime(2024, 1, 8, 12)
    )
    assert values(by_load_time["fact_calls"], "rep_id") == [(2,)]


def test_exploded_snapshot_rows_are_aggregated_before_any_shuffle(spark, odd_folder):
    plan = get_query_plan(ranking.rank_window_counts(spark, odd_folder), "simple")
    assert "Exchange hashpartitioning" not in plan[: plan.index("Generate explode")]


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "query",
    [kpi.kpi_daily_view, kpi.fact_to_view_reconciliation, reports.rep_scorecard],
)
def test_no_broadcast_is_forced_or_needed(spark, odd_folder, stored_plans, query):
    result_df = query(spark, odd_folder)
    assert not re.search(
        "Broadcast|Cartesian|Python",
        "".join([*stored_plans, get_query_plan(result_df)]),
    )
    assert_matches_sql_definition(result_df, odd_folder, query.__name__)


def test_rep_scorecard_avoids_segment_wide_window(spark, odd_folder):
    assert "Window" not in get_query_plan(reports.rep_scorecard(spark, odd_folder))
