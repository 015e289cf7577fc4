from __future__ import annotations

from decimal import Decimal

import pytest

from dialrank.config import DEFAULT_PERIOD
from dialrank.ranking import queries
from dialrank.ranking.counts import category_counts
from dialrank.ranking.history import rank_history, segment_ranks
from dialrank.ranking.movement import forecast_rank_probabilities
from dialrank.ranking.variants import blended_ranks, price_bands, with_volume_floor
from dialrank.sources.warehouse import Warehouse
from tests import support
from tests.support import (
    assert_matches_sql_definition,
    parse_date,
    facts,
    make_df,
    values,
    warehouse,
)

SUNDAY = parse_date("2024-03-17")


def test_window_includes_start_and_end_sundays(spark):
    timestamps = [
        "2024-01-06T23:59:59",
        "2024-01-07",
        "2024-03-17T23:59:59",
        "2024-03-18",
    ]
    calls = [
        call
        for count, ts in zip([1, 2, 4, 8], timestamps)
        for call in facts(1, ts, count)
    ]
    counts_df = category_counts(warehouse(spark, fact_calls=calls), [SUNDAY])
    assert values(counts_df, "n_calls") == [(6,)]


def test_sunday_facts_count_in_eleven_snapshots_and_other_days_in_ten(spark):
    calls = facts(1, "2024-01-07") + facts(2, "2024-01-08") + facts(3, "2024-01-13")
    counts_df = category_counts(
        warehouse(spark, fact_calls=calls), DEFAULT_PERIOD.sundays
    )
    assert values(counts_df.groupBy("rep_id").count()) == [(1, 11), (2, 10), (3, 10)]


def test_ranks_count_rows_of_any_order_type_and_flagged_contacts(spark):
    inputs = warehouse(
        spark,
        fact_calls=facts(1, "2024-03-12", 2, call_counter=50),
        fact_orders=facts(
            1, "2024-03-12", order_type_id=support.RENEWAL, order_counter=-1
        ),
        fact_leads=facts(1, "2024-03-12", 3, status_id=support.FLAG_ONLY)
        + facts(1, "2024-03-12", status_id=support.TYPE_ONLY)
        + facts(1, "2024-03-12", action_id=1),
    )
    columns = [
        "n_calls",
        "n_contacted",
        "n_reg",
        "reg_per_call",
        "reg_per_contacted",
        "rank_calls",
    ]
    expected = (2, 3, 1, Decimal("0.5"), Decimal("0.333333333333"), 2)
    assert values(rank_history(inputs, [SUNDAY]), *columns) == [expected]


def test_ranking_excludes_unrostered_and_unknown_reps(spark):
    calls = [
        call for rep_id in (1, 2, 3, 99) for call in facts(rep_id, "2024-03-12", 10)
    ]
    roster = [
        (1, SUNDAY),
        (1, SUNDAY),
        (2, SUNDAY),
        (3, parse_date("2024-03-10")),
        (99, SUNDAY),
    ]
    ranks_df = rank_history(warehouse(spark, fact_calls=calls, roster=roster), [SUNDAY])
    assert values(ranks_df, "rep_id", "n_calls", "rank_calls") == [
        (1, 10, 1),
        (2, 10, 3),
    ]


def test_other_categories_are_ranked_separately_but_share_segment_key(spark):
    call_counts = {support.MUSIC: 2, support.CHESS: 3, support.UNCATEGORISED: 4, 999: 5}
    calls = [
        c
        for key, n in call_counts.items()
        for c in facts(1, "2024-03-12", n, semester_key=key)
    ]
    ranks_df = rank_history(warehouse(spark, fact_calls=calls), [SUNDAY])
    expected = [(-1, 0, -1), (-1, 2, 2), (-1, 3, 2)]
    assert values(ranks_df, "segment_key", "n_calls", "rank_calls") == expected


def test_volume_floor_only_affects_reps_below_threshold(spark):
    inputs = warehouse(
        spark,
        fact_calls=facts(1, "2024-03-12", 99) + facts(2, "2024-03-12", 100),
        fact_leads=facts(1, "2024-03-12", 20) + facts(2, "2024-03-12", 20),
    )
    ranks_df = with_volume_floor(segment_ranks(inputs, [SUNDAY]))
    columns = [
        "rep_id",
        "below_floor",
        "raw_rank_calls",
        "rank_calls",
        "rank_contacted",
    ]
    assert values(ranks_df, *columns) == [(1, True, 1, -1, -1), (2, False, 3, 3, 3)]


@pytest.mark.parametrize(("weights", "ranks"), [((1, 0), [3, 1]), ((0, 1), [1, 3])])
def test_blend_weights_favor_order_rate_or_revenue(spark, weights, ranks):
    inputs = warehouse(
        spark,
        fact_calls=facts(1, "2024-03-12", 10) + facts(2, "2024-03-12", 10),
        fact_orders=facts(1, "2024-03-12", 3, stat_revenue=10)
        + facts(2, "2024-03-12", stat_revenue=90),
    )
    blended_df = blended_ranks(inputs, [SUNDAY], *weights)
    assert [rank for _, rank in values(blended_df, "rep_id", "rank_blended")] == ranks


def test_price_equal_to_segment_average_is_in_low_band(spark):
    prices = [(1, "0.10"), (2, "0.20"), (3, "0.30"), (3, "-5"), (4, "0")]
    inputs = warehouse(
        spark,
        dim_semester=[(key, "Coding") for key in (1, 2, 3, 4)],
        fact_orders=[
            facts(1, "2024-03-12", semester_key=key, stat_revenue=Decimal(price))[0]
            for key, price in prices
        ],
    )
    bands = dict(values(price_bands(inputs), "semester_key", "price_band"))
    assert bands == {1: "low", 2: "low", 3: "high", 4: "unpriced"}


def test_rank_without_outgoing_transitions_is_absorbing_state(spark):
    schema = (
        "segment_key long, language_id long, from_rank int, to_rank int, n_moves long"
    )
    transitions_df = make_df(
        spark, schema, [(1, 1, 1, 1, 5), (1, 1, 1, 2, 5), (1, 1, 1, 0, 90)]
    )
    forecast_df = forecast_rank_probabilities(transitions_df, [2]).filter(
        "probability > 0"
    )
    expected = [(1, 1, 0.25), (1, 2, 0.75), (2, 2, 1.0), (3, 3, 1.0), (4, 4, 1.0)]
    assert values(forecast_df, "from_rank", "to_rank", "probability") == expected


def test_rank_history_matches_sql_when_groups_are_split(
    spark, odd_folder, split_groups
):
    ranks_df = rank_history(
        Warehouse.from_parquet(spark, odd_folder), DEFAULT_PERIOD.sundays
    )
    assert_matches_sql_definition(ranks_df, odd_folder, "rank_history")


@pytest.mark.parametrize(
    "query",
    [
        queries.rank_by_revenue,
        queries.rank_by_blended_score,
        queries.rank_window_sensitivity,
        queries.period_weighted_quartiles,
    ],
)
def test_ranking_variants_match_sql_when_groups_are_split(
    spark, odd_folder, split_groups, query
):
    assert_matches_sql_definition(query(spark, odd_folder), odd_folder, query.__name__)
