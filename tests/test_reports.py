from __future__ import annotations

import pytest

from dialrank.reports import monthly, scorecard
from dialrank.reports.quality import quality_profile, find_duplicate_keys
from dialrank.reports.reslice import DashboardFilters, build_summary_from_extract
from dialrank.reports.rows import pre_aggregate, report_rows
from dialrank.reports.summary import (
    build_rank_report,
    compute_rank_workload,
    compare_segments,
)
from dialrank.sources.exports import read_kpi_input
from tests.support import (
    assert_matches_sql_definition,
    parse_date,
    kpi_row,
    make_kpi_df,
    values,
)


def test_average_rank_includes_unranked_days_and_ignores_nulls(spark):
    kpi_df = make_kpi_df(spark, *(kpi_row(rank_calls=rank) for rank in (4, -1, None)))
    efficiency_df = scorecard.compute_rep_efficiency(report_rows(kpi_df))
    assert values(efficiency_df, "avg_rank_calls", "avg_rank_contacted") == [
        (1.5, None)
    ]


def test_baseline_excludes_unranked_rows_but_rep_metrics_include_them(spark):
    kpi_df = make_kpi_df(
        spark,
        kpi_row(1, calls=10, revenue=20, rank_calls=1),
        kpi_row(1, calls=10, revenue=40, rank_calls=-1),
        kpi_row(2, calls=5, revenue=5, segment="Unranked only"),
        kpi_row(3, calls=5, revenue=5, segment=None),
    )
    scorecard_df = scorecard.scorecard(report_rows(kpi_df))
    columns = [
        "rep_id",
        "revenue_per_call",
        "baseline_revenue_per_call",
        "revenue_lift",
    ]
    assert values(scorecard_df, *columns) == [(1, 3.0, 2.0, 50.0), (2, 1.0, None, None)]


def test_pre_aggregation_preserves_report_results(spark, odd_folder):
    aggregated_df = pre_aggregate(report_rows(read_kpi_input(spark, odd_folder)))
    assert_matches_sql_definition(
        build_rank_report(aggregated_df), odd_folder, "segment_rank_report"
    )
    scorecard_df = scorecard.scorecard(aggregated_df).select(
        scorecard.SCORECARD_COLUMNS
    )
    assert_matches_sql_definition(scorecard_df, odd_folder, "rep_scorecard")


def test_top_and_bottom_lists_break_ties_by_lowest_rep_id(spark):
    kpi_df = make_kpi_df(
        spark,
        kpi_row(1, calls=3000, contacted=100, revenue="0.30"),
        kpi_row(2, calls=1000, contacted=100, revenue="0.10"),
        kpi_row(3, calls=999, contacted=100, revenue=500),
    )
    top_and_bottom_df = scorecard.select_top_and_bottom_reps(
        scorecard.compute_rep_efficiency(report_rows(kpi_df))
    )
    expected = [("best", 1, 1), ("best", 2, 2), ("worst", 1, 1), ("worst", 2, 2)]
    assert values(top_and_bottom_df, "list_name", "place", "rep_id") == expected


def test_leaderboard_applies_filters(spark):
    kpi_df = make_kpi_df(
        spark,
        kpi_row(1, calls=10, orders=5),
        kpi_row(2, calls=50, orders=10),
        kpi_row(3, calls=50, orders=20),
        kpi_row(4, calls=50, orders=40, segment="Music"),
        kpi_row(5, calls=1000, contacted=100, orders=900),
    )
    efficiency_df = scorecard.compute_rep_efficiency(report_rows(kpi_df))
    leaderboard_df = scorecard.select_top_by_order_rate(
        efficiency_df, segments=["Coding"], min_calls=50, confidences=["Low"]
    )
    assert values(leaderboard_df, "place", "rep_id") == [(1, 3), (2, 2)]


def test_monthly_records_merge_reps_on_pseudonym_collision(spark):
    kpi_df = make_kpi_df(
        spark,
        kpi_row(2625, "2024-03-01", calls=1, actual_revenue=2, stat_revenue=99),
        kpi_row(11602, "2024-03-31", calls=2, language_name=None),
    )
    columns = ["month", "rep", "call_label", "calls", "revenue"]
    by_segment_df = monthly.monthly_records(kpi_df, monthly.BY_SEGMENT)
    assert values(by_segment_df, *columns) == [("2024-03", "Rep-6412FE", "NA", 3, 2)]
    assert values(monthly.monthly_records(kpi_df, monthly.BY_LANGUAGE), "calls") == [
        (1,)
    ]


def test_extract_rejects_language_filter_unless_grouped_by_language():
    with pytest.raises(ValueError):
        monthly.Extract("mixed", by_language=False, languages=["English"])


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    duplicate_row = kpi_row(1, calls=2, segment=None)
    conflicting_row = kpi_row(2, rank_calls=1)
    kpi_df = make_kpi_df(
        spark,
        duplicate_row,
        duplicate_row,
        conflicting_row,
        conflicting_row | {"rank_calls": None},
        kpi_row(3),
    )
    columns = ["rep_id", "n_rows", "n_versions", "ranks_differ", "calls"]
    assert values(find_duplicate_keys(kpi_df), *columns) == [
        (1, 2, 1, False, 4),
        (2, 2, 2, True, 0),
    ]


@pytest.fixture
def four_days(spark):
    return make_kpi_df(
        spark,
        kpi_row(1, "2024-01-31", 100, calls=600, contacted=60, orders=3, rank_calls=1),
        kpi_row(2, "2024-02-01", 500, calls=400, contacted=40, orders=9, rank_calls=-1),
        kpi_row(
            1, "2024-02-02", 200, calls=250, contacted=25, segment="Music", rank_calls=1
        ),
        kpi_row(
            3, "2024-03-01", 999, segment=None, language_name=None, rank_contacted=-1
        ),
    )


def test_quality_profile_counts_null_and_unranked_values(four_days):
    assert quality_profile(four_days).first().asDict() == {
        "n_rows": 4,
        "date_min": parse_date("2024-01-31"),
        "date_max": parse_date("2024-03-01"),
        "n_reps": 3,
        "n_segments": 2,
        "n_languages": 1,
        "n_null_segment": 1,
        "n_null_language": 1,
        "null_segment_percent": 25,
        "n_null_rank_calls": 1,
        "n_null_rank_contacted": 3,
        "n_unranked_calls": 1,
        "n_unranked_contacted": 1,
    }


def test_segment_shares_exclude_rows_with_null_segment(four_days):
    columns = (
        "segment",
        "n_reps",
        "call_share",
        "order_share",
        "revenue_share",
        "confidence",
    )
    assert values(compare_segments(report_rows(four_days)), *columns) == [
        ("Coding", 2, 80, 100, 75, "High"),
        ("Music", 1, 20, 0, 25, "Low"),
    ]


def test_workload_across_segments_is_a_ratio_of_sums(four_days):
    assert values(compute_rank_workload(report_rows(four_days))) == [
        ("calls", None, "R1", 850, 85, 10, 300 / 850, 300 / 850),
        ("calls", "Coding", "R1", 600, 60, 10, 100 / 600, 0.5),
        ("calls", "Music", "R1", 250, 25, 10, 0.8, 0),
    ]


def test_summary_from_extract_includes_only_selected_months(four_days):
    monthly_df = monthly.monthly_records(four_days, monthly.BY_LANGUAGE)
    summary_df = build_summary_from_extract(
        DashboardFilters("2024-02", "2024-03").of(monthly_df)
    )
    columns = "section", "segment", "rank_label", "n_reps", "revenue", "call_share"
    assert values(summary_df, *columns) == [
        ("seg_rank_calls", "Music", "R1", 1, 200, 100),
        ("segments", "Coding", None, 1, 500, 100 * 400 / 650),
        ("segments", "Music", None, 1, 200, 100 * 250 / 650),
        ("totals", None, None, 2, 700, 100),
    ]
