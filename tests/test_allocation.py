from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pytest import approx

from dialrank.allocation import gaps, queries, ranks, reps, shifts
from dialrank.allocation.advice import build_findings
from dialrank.allocation.buckets import (
    assign_buckets,
    build_bucket_plan,
    compute_contact_quotas,
    find_exposure_shortfalls,
)
from dialrank.allocation.feedback import compare_arms, compute_rank_feedback
from dialrank.allocation.targets import compute_call_targets
from dialrank.config import Period
from dialrank.reports.rows import report_rows
from dialrank.reports.scorecard import scorecard
from dialrank.reports.summary import compute_rank_totals
from dialrank.sources.schemas import DAILY_TOTALS, RANK_HISTORY
from tests.support import (
    CODING,
    parse_date,
    get_reference_rows,
    make_df,
    kpi_row,
    make_kpi_df,
    values,
    warehouse,
)


def make_report_df(spark, *daily_rows):
    return report_rows(make_kpi_df(spark, *daily_rows))


def make_rows_by_rank(*rank_metrics, **columns):
    """Build one KPI row per (calls, revenue) pair, with call ranks starting at 1."""
    return [
        kpi_row(rank, calls=calls, revenue=revenue, rank_calls=rank, **columns)
        for rank, (calls, revenue) in enumerate(rank_metrics, 1)
    ]


def high_confidence_row(rep_id, calls, revenue, **columns):
    return kpi_row(rep_id, calls=calls, contacted=100, revenue=revenue, **columns)


def test_gap_of_exactly_ten_points_is_balanced(spark):
    report_df = make_report_df(
        spark,
        *make_rows_by_rank((7, 1), (23, 2), segment="exact"),
        *make_rows_by_rank((20, 45), (80, 55), segment="wide"),
        *make_rows_by_rank((20, 5), (80, -5), segment="zero"),
    )
    verdicts = values(
        gaps.compute_rank_gaps(compute_rank_totals(report_df)),
        "segment",
        "rank_label",
        "verdict",
    )
    expected = ["balanced", "balanced", "under_allocated", "over_allocated", None, None]
    assert [verdict for *_, verdict in verdicts] == expected


def test_missing_week_resets_alert_streak(spark):
    sundays = ["2024-01-07", "2024-01-14", "2024-01-28"]
    daily_rows = [
        row
        for sunday in sundays
        for row in make_rows_by_rank((50, 90), (50, 10), when=sunday)
    ]
    weekly_gaps_df = gaps.compute_weekly_gaps(
        make_report_df(spark, *daily_rows)
    ).filter("rank_calls = 1")
    assert [
        streak for _, streak in values(weekly_gaps_df, "rank_date", "alert_weeks")
    ] == [1, 2, 1]


def test_shift_plan_limits_step_size_and_requires_sufficient_sample(spark):
    rank_metrics = [(1000, 100), (1000, 200), (1000, 250), (1000, 450)]
    report_df = make_report_df(
        spark,
        *make_rows_by_rank(*rank_metrics, contacted=100),
        *make_rows_by_rank(*rank_metrics, segment="Thin"),
    )
    plan = values(
        shifts.build_shift_plan(report_df),
        "segment",
        "rank_calls",
        "shift_points",
        "action",
    )
    assert [shift for _, _, shift, _ in plan] == approx([-7.5, -2.5, 0, 10, 0, 0, 0, 0])
    assert [action for *_, action in plan[:4]] == [
        "reduce",
        "reduce",
        "hold",
        "increase",
    ]


def test_shift_plan_fixes_limit_violations_first_and_favours_r4_only_for_validated_ranks(
    spark,
):
    segments = {
        "absent": [(6000, 600), (4000, 410)],
        "exempt": [(1000, 100), (1000, 100), (3000, 300), (5000, 9000)],
        "proven": [(4800, 1000), (2500, 1000), (2400, 6000), (300, 7000)],
        "unproven": [(4800, 480), (2500, 250), (2400, 240), (300, 3000)],
    }
    daily_rows = [
        row
        for name, rank_metrics in segments.items()
        for row in make_rows_by_rank(
            *((10 * c, r) for c, r in rank_metrics), segment=name, contacted=100
        )
    ]
    targets = defaultdict(list)
    for row in (
        shifts.build_shift_plan(make_report_df(spark, *daily_rows))
        .orderBy("rank_calls")
        .collect()
    ):
        assert row.shift_points == approx(row.target_share - row.call_share)
        targets[row.segment].append(row.target_share)

    # From 48/25/24/3, fixing limit violations frees 6 points and uses 8 of the 10-point step.
    assert targets["unproven"] == approx([40, 25 + 6 * 15 / 31, 24 + 6 * 16 / 31, 5])
    assert targets["absent"] == approx([40, 40, 15, 5])
    assert targets["exempt"] == approx([10, 10, 30, 50])
    r1_share, *_, r4_share = targets["proven"]
    assert (
        38 <= r1_share < 40 and r4_share > 5 and sum(targets["proven"]) == approx(100)
    )


def test_readiness_pools_lower_ranks_and_breaks_exact_ties_by_name(spark):
    rank_metrics = [(1000, 200), (1000, 100), (1000, 160), (3000, 540)]
    report_df = make_report_df(
        spark,
        *make_rows_by_rank(*rank_metrics, segment="b", contacted=100),
        *make_rows_by_rank(
            *((7 * c, 3 * r) for c, r in rank_metrics), segment="a", contacted=100
        ),
        *make_rows_by_rank(*rank_metrics, segment="few contacts", contacted=99),
        *make_rows_by_rank(
            *rank_metrics[:2],
            (1000, 150),
            rank_metrics[3],
            segment="flat",
            contacted=100,
        ),
    )
    assert values(
        shifts.assess_shift_readiness(report_df),
        "segment",
        "decision",
        "shift_priority",
    ) == [
        ("a", "shift", 1),
        ("b", "shift", 2),
        ("few contacts", "too_small", None),
        ("flat", "investigate", None),
    ]


def test_call_transfers_go_only_to_high_confidence_reps_and_use_per_rep_rates(spark):
    daily_rows = [
        high_confidence_row(1, 2000, 4400, rank_calls=1),
        high_confidence_row(2, 2000, 4600, rank_calls=2),
        high_confidence_row(3, 2000, 5000, rank_calls=3),
        high_confidence_row(4, 2000, 12780, rank_calls=4),
        kpi_row(5, calls=100, contacted=10, revenue=900, rank_calls=4),
    ]
    transfers = (
        shifts.plan_call_transfers(make_kpi_df(spark, *daily_rows))
        .filter("scenario = 'fixed_700'")
        .collect()
    )
    assert {row.rep_id: row.calls_moved for row in transfers} == approx(
        {1: -700, 2: 0, 3: 0, 4: 700, 5: 0}
    )
    assert (
        sum(row.weekly_gain for row in transfers) == approx(700 * (6.39 - 2.20)) == 2933
    )
    assert sum(row.yearly_gain for row in transfers) == approx(52 * 2933)


def test_contact_quotas_allocate_floor_first_when_bucket_budget_allows(spark):
    bucket_contacts = [("explore", 10), ("explore", 30), ("exploit", 960)]
    members = [(1, rep, *fields) for rep, fields in enumerate(bucket_contacts)]
    members += [(2, 3, "develop", 0), (2, 4, "develop", 100)]
    schema = "segment_key long, rep_id long, bucket_name string, n_contacted long"
    quotas_df = compute_contact_quotas(make_df(spark, schema, members))
    expected = [
        (0, True, 40),
        (1, True, 60),
        (2, True, 700),
        (3, False, 10),
        (4, False, 10),
    ]
    assert values(quotas_df, "rep_id", "floor_met", "target_contacts") == expected


def test_yield_index_equals_product_of_component_indices(odd_folder):
    rows = [
        r
        for r in get_reference_rows(odd_folder, "rank_yield_gap_causes")
        if None not in r.values()
    ]
    assert rows
    for row in rows:
        index_product = row["closing_index"] * row["mix_index"] * row["price_index"]
        assert row["yield_index"] == approx(index_product)


def test_rank_validity_requires_strict_increase_across_all_four_ranks(spark):
    report_df = make_report_df(
        spark,
        *make_rows_by_rank(
            (10, 857), (10, 802), (10, 884), (10, 674), segment="peaked"
        ),
        *make_rows_by_rank((10, 1), (10, 2), (10, 3), (10, 4), segment="rising"),
        *make_rows_by_rank((10, 1), (10, 2), (10, 3), segment="short"),
        *make_rows_by_rank((1, 0), (100, 1), (3, "0.30"), (1, "0.10"), segment="tied"),
    )
    validity_df = ranks.check_rank_validity(
        compute_rank_totals(report_df), ["revenue_per_call"]
    )
    assert values(validity_df, "segment", "is_monotonic", "best_rank") == [
        ("peaked", False, "R3"),
        ("rising", True, "R4"),
        ("short", False, "R3"),
        ("tied", False, "R3"),
    ]


def test_uplift_caps_moved_calls_at_r1_volume(spark):
    report_df = make_report_df(
        spark, *make_rows_by_rank((800, 1760), (9000, 0), (100, 0), (100, 639))
    )
    assert values(
        ranks.estimate_uplift(report_df), "scenario", "calls_moved", "uplift"
    ) == [
        ("all_r1", 800, approx(3352)),
        ("fixed_700", 700, approx(2933)),
        ("ten_points", 800, approx(3352)),
    ]


def test_uplift_moves_all_r1_calls_despite_negative_calls_in_other_ranks(spark):
    report_df = make_report_df(
        spark, *make_rows_by_rank((800, 0), (-500, 0), (0, 0), (100, 100))
    )
    all_r1_df = ranks.estimate_uplift(report_df).filter("scenario = 'all_r1'")
    assert values(all_r1_df, "calls_moved") == [(800,)]


def test_rank_with_fifty_percent_lift_over_next_rank_is_exempt_from_cap(spark):
    report_df = make_report_df(
        spark, *make_rows_by_rank((5, 0), (45, "4.50"), (50, "7.50"))
    )
    assert values(
        ranks.check_share_limits(report_df),
        "rank_calls",
        "calls",
        "under_floor",
        "over_cap",
    ) == [
        (1, 5, False, False),
        (2, 45, False, False),
        (3, 50, False, False),
        (4, 0, True, False),
    ]
    over_cap_df = ranks.check_share_limits(report_df, exempt_lift=50.01).filter(
        "over_cap"
    )
    assert values(over_cap_df, "rank_calls") == [(3,)]


def test_opportunities_require_absolute_lift_over_twenty_percent_and_non_median_calls(
    spark,
):
    report_df = make_report_df(
        spark,
        high_confidence_row(1, 1000, 120),
        high_confidence_row(2, 1000, "120.01"),
        high_confidence_row(3, 2000, 200, rank_calls=2),
        high_confidence_row(4, 3000, 240),
        high_confidence_row(5, 3000, "239.99"),
    )
    actual = values(
        reps.find_opportunities(scorecard(report_df)),
        "rep_id",
        "opportunity",
        "median_calls",
    )
    assert actual == [(2, "high_potential", 2000), (5, "over_exposed", 2000)]


def test_rep_cap_exemption_requires_high_confidence_fifty_percent_lift(spark):
    report_df = make_report_df(
        spark,
        high_confidence_row(1, 1500, 150, rank_calls=1),
        high_confidence_row(2, 4000, 600),
        high_confidence_row(3, 4500, "674.99"),
    )
    actual = values(
        reps.check_share_cap(scorecard(report_df)),
        "rep_id",
        "exempt",
        "over_cap",
        "excess_calls",
    )
    assert actual == [(1, False, False, 0), (2, True, False, 0), (3, False, True, 3000)]


def test_redirect_pairs_use_each_rep_at_most_once(spark):
    rep_revenues = [(1, 1000), (2, 1000), (3, 3000), (4, 5000), (5, 5000)]
    report_df = make_report_df(
        spark,
        *(high_confidence_row(rep, 1000, revenue) for rep, revenue in rep_revenues),
    )
    pairs_df = reps.match_redirect_pairs(report_df, segments=None)
    expected = [(1, 2, 4, 4000), (2, 1, 5, 4000)]
    assert (
        values(pairs_df, "pair_no", "from_rep_id", "to_rep_id", "weekly_gain")
        == expected
    )


def test_zero_revenue_streak_ends_only_on_positive_revenue(spark):
    daily_metrics = [
        ("01-02", 600, 0),
        ("02-20", 400, -5),
        ("02-21", 50, 1),
        ("03-01", 1000, None),
    ]
    report_df = make_report_df(
        spark,
        *(kpi_row(1, f"2024-{d}", revenue, calls=n) for d, n, revenue in daily_metrics),
    )
    assert values(
        reps.find_zero_revenue_streaks(report_df),
        "first_day",
        "last_day",
        "n_days",
        "is_open",
    ) == [
        (parse_date("2024-01-02"), parse_date("2024-02-20"), 2, False),
        (parse_date("2024-03-01"), parse_date("2024-03-01"), 1, True),
    ]


def test_bucket_plan_keeps_target_for_empty_bucket(spark):
    members = [(1, "exploit", 50), (1, "exploit", 25), (1, "explore", 26)]
    plan_df = build_bucket_plan(
        make_df(spark, "segment_key long, bucket_name string, calls long", members)
    )
    transfers = values(plan_df, "bucket_name", "n_reps", "calls_to_move")
    assert [(name, n, str(calls)) for name, n, calls in transfers] == [
        ("develop", 0, "20.20"),
        ("exploit", 2, "-4.30"),
        ("explore", 1, "-15.90"),
    ]


def test_arms_are_compared_per_period_among_assigned_reps(spark):
    report_df = make_report_df(
        spark,
        kpi_row(1, "2024-01-01", 20, calls=5),
        kpi_row(1, "2024-01-13", 10, calls=5),
        kpi_row(2, "2024-01-02", 20, calls=20),
        kpi_row(2, "2024-01-14", 5, calls=1),
        kpi_row(3, "2024-01-02", 999, calls=1),
    )
    arms_df = make_df(
        spark, "rep_id long, arm string", [(1, "experiment"), (2, "control")]
    )
    comparison_df = compare_arms(
        report_df, arms_df, anchor=parse_date("2023-12-31"), segments=["Coding"]
    )
    assert values(comparison_df.drop("segment")) == [
        (parse_date("2023-12-31"), 1, 1, 10, 20, 30, 20, 50.0, 200.0),
        (parse_date("2024-01-14"), 0, 1, 0, 1, 0, 5, -100.0, None),
    ]


def targets_by_bisection(totals):
    """Compute each rep's (floor, cap, target) from (calls, revenue) by bisecting the scale factor."""
    budget = sum(calls for calls, _ in totals.values())
    limits = {}
    for rep, (calls, revenue) in totals.items():
        floor = min(calls, 200)
        limits[rep] = (
            floor,
            max(floor, min(0.15 * budget, 1.5 * calls)),
            max(float(revenue), 0),
        )

    def compute_targets(factor):
        return {
            rep: min(max(w * factor, floor), cap)
            for rep, (floor, cap, w) in limits.items()
        }

    low, high = 0.0, 1e9
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if sum(compute_targets(mid).values()) < budget else (low, mid)
        )
    return {
        rep: (*limits[rep][:2], target) for rep, target in compute_targets(high).items()
    }


def test_call_targets_match_bisection_reference(spark, split_groups):
    rng = Random(8)
    segments = {
        "all at their floor": {rep: (50, 100 * rep) for rep in range(10)},
        "caps leave a remainder": {1: (5000, 10), 2: (5000, 20), 3: (5000, -30)},
        "nobody earns": {1: (900, 0), 2: (100, -5)},
        "many equal bends": {rep: (400, 100) for rep in range(30)},
    }
    for size in (1, 8, 15, 200):
        segments[f"random {size}"] = {
            rep: (rng.randint(1, 3000), rng.randint(-500, 5000)) for rep in range(size)
        }
    daily_rows = [
        kpi_row(rep, calls=calls, revenue=revenue, segment=segment)
        for segment, totals in segments.items()
        for rep, (calls, revenue) in {**totals, -1: (0, 77)}.items()
    ]
    actual = defaultdict(dict)
    for row in compute_call_targets(make_report_df(spark, *daily_rows)).collect():
        actual[row.segment][row.rep_id] = approx(
            (row.min_calls, row.max_calls, row.target_calls)
        )
    assert {
        segment: targets_by_bisection(totals) for segment, totals in segments.items()
    } == actual


def test_headlines_recommend_action_only_with_sufficient_sample(spark):
    rank_metrics = [(1000, 1000), (1000, 2000), (1000, 2500), (1000, 4500)]
    report_df = make_report_df(
        spark,
        *make_rows_by_rank(*rank_metrics, contacted=100),
        *make_rows_by_rank(*rank_metrics, segment="Thin"),
        *make_rows_by_rank(
            *rank_metrics[:2],
            (1000, 900),
            rank_metrics[3],
            segment="Unproven",
            contacted=100,
        ),
    )
    findings = {
        (row.segment, row.topic): row for row in build_findings(report_df).collect()
    }

    under_allocated = findings["Coding", "under_allocated"]
    assert (
        under_allocated.finding
        == "R4 gets 25.0% of the calls and earns 45.0% of the revenue."
    )
    assert (
        under_allocated.severity,
        under_allocated.value,
        under_allocated.advice,
    ) == ("act", 20, "Give R4 more calls.")
    assert findings["Coding", "rank_validity"].value == 4.5
    assert findings["Coding", "uplift"].value == approx(1400)
    assert findings["Coding", "best_rep"].finding.startswith("Rep-A87FF6 leads")
    assert findings["Unproven", "under_allocated"].advice.startswith(
        "Hold the ranks' shares"
    )
    assert findings["Thin", "under_allocated"].advice.startswith("Hold")
    assert all(
        row.severity != "act" for row in findings.values() if row.segment == "Thin"
    )


@pytest.fixture(scope="module")
def odd_headlines(spark, odd_folder):
    return queries.headline_insights(spark, odd_folder).collect()


def test_headline_metrics_match_reports(odd_folder, odd_headlines):
    def get_metrics(*topics):
        return {
            (row.segment, row.topic): row.value
            for row in odd_headlines
            if row.topic in topics
        }

    opportunities = get_reference_rows(odd_folder, "rep_opportunities")
    expected = Counter((rep["segment"], rep["opportunity"]) for rep in opportunities)
    assert get_metrics("high_potential", "over_exposed") == expected
    segments = get_reference_rows(odd_folder, "segment_overview")
    assert get_metrics("sample") == {
        (s["segment"], "sample"): s["calls"] for s in segments
    }
    uplifts = [
        u
        for u in get_reference_rows(odd_folder, "reallocation_uplift")
        if "ten" in u["scenario"]
    ]
    assert get_metrics("uplift") == approx(
        {(u["segment"], "uplift"): u["uplift"] for u in uplifts}
    )


def test_headlines_are_complete_sentences_in_fixed_order(odd_headlines):
    assert len({(row.segment, row.place) for row in odd_headlines}) == len(
        odd_headlines
    )
    for row in odd_headlines:
        assert (row.place == 1) == (row.topic == "sample")
        assert (
            "null" not in row.finding
            and row.finding.endswith(".")
            and row.advice.endswith(".")
        )


def weekly_row(rep_id, sunday, revenue=0, **columns):
    """Build a row for the daily totals or rank history schema, defaulting to Coding in English."""
    defaults = {
        "snapshot_date": parse_date(sunday),
        "segment_key": CODING,
        "language_id": 1,
        "is_new_hire": 0,
    }
    return kpi_row(rep_id, sunday, revenue) | defaults | columns


def test_call_floor_applies_only_to_explore_reps(spark):
    rows = [
        weekly_row(1, "2024-01-07", rank_calls=2, n_calls=10, n_contacted=30),
        weekly_row(2, "2024-01-07", rank_calls=2, n_calls=10, n_contacted=29),
        weekly_row(3, "2024-01-07", rank_calls=1, n_calls=200, n_contacted=30),
        weekly_row(
            4, "2024-01-07", rank_calls=4, n_calls=150, n_contacted=40, is_new_hire=1
        ),
    ]
    shortfalls_df = find_exposure_shortfalls(make_df(spark, RANK_HISTORY, rows))
    assert values(shortfalls_df, "rep_id", "calls_short", "contacts_short") == [
        (2, 0, 1),
        (4, 50, 0),
    ]


def test_bucket_assignment_uses_rank_in_language_with_most_calls(spark):
    def make_rep_row(rep_id, revenue, rank, **columns):
        defaults = {"calls": 1000, "contacted": 100, "n_calls": 5, "rank_calls": rank}
        return weekly_row(rep_id, "2024-01-07", revenue, **defaults | columns)

    rows = [
        make_rep_row(1, 3000, 4),
        make_rep_row(2, 2000, 3),
        make_rep_row(3, 3000, 4, contacted=99),
        make_rep_row(4, 1000, 2),
    ]
    rows += [make_rep_row(5, 3000, 4, is_new_hire=1), make_rep_row(6, 0, 4)]
    other_language_rows = [
        make_rep_row(1, 0, 1, language_id=2),
        make_rep_row(6, 0, 1, language_id=2, n_calls=6),
    ]
    inputs = make_df(spark, DAILY_TOTALS, rows), make_df(
        spark, RANK_HISTORY, rows + other_language_rows
    )
    buckets_df = assign_buckets(
        warehouse(spark), Period(parse_date("2024-01-10")), *inputs
    )
    assert values(buckets_df, "rep_id", "revenue_lift", "bucket_name") == [
        (1, 50, "exploit"),
        (2, 0, "develop"),
        (3, 50, "develop"),
        (4, -50, "develop"),
        (5, 50, "explore"),
        (6, -100, "explore"),
    ]


def test_feedback_looks_back_exactly_one_week(spark):
    rows = [
        weekly_row(1, "2024-01-07", calls=30, rank_calls=4),
        weekly_row(2, "2024-01-07", calls=10, rank_calls=1),
        weekly_row(1, "2024-01-14", calls=20, rank_calls=3),
        weekly_row(99, "2024-01-14", calls=80, rank_calls=2),
        weekly_row(2, "2024-01-21", calls=5, rank_calls=2),
    ]
    inputs = make_df(spark, DAILY_TOTALS, rows), make_df(spark, RANK_HISTORY, rows)
    feedback_df = compute_rank_feedback(
        warehouse(spark), Period(parse_date("2024-01-24")), *inputs
    )
    actual = values(
        feedback_df, "rank_date", "rep_id", "call_share", "prior_rank", "prior_share"
    )
    assert [row[1:] for row in actual] == [
        (1, 75, None, None),
        (2, 25, None, None),
        (1, 100, 4, 75),
        (2, 100, None, None),
    ]
