from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from math import ceil
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from dialrank.operators import groups
from dialrank.operators.joins import (
    fan_out,
    join_null_safe,
    with_exists_flag,
    with_exists_flag_skewed,
)
from dialrank.operators.quantiles import weighted_quantiles
from dialrank.operators.quartiles import (
    Ranking,
    with_volume_position,
    with_weighted_quartiles,
)
from dialrank.operators.series import WeeklySeries
from dialrank.operators.windows import (
    Span,
    WindowedSum,
    date_bucket_start,
    windowed_sums,
)
from tests.support import parse_date, make_df, setting, values

# Each case is one group: (volume, wins) for reps 1, 2, 3, etc., and their expected quartiles.
QUARTILE_CASES = {
    "even spread": ([(100, 1), (100, 2), (100, 3), (100, 4)], [1, 2, 3, 4]),
    "lone rep": ([(10, 1)], [2]),
    "exactly on boundaries": ([(10, 1), (10, 2)], [1, 3]),
    "one dominant rep": ([(900, 9), (50, 1), (50, 2)], [2, 4, 4]),
    "wins without volume": ([(0, 3), (10, 1), (10, 2)], [-1, 1, 3]),
    "negative volume": ([(-5, 3), (10, 1)], [-1, 2]),
    "equal rates": ([(20, 2), (10, 1), (10, 1)], [3, 1, 2]),
    "no volume at all": ([(0, 1), (0, 2)], [-1, -1]),
}
RANKING_BY_RATE = Ranking("quartile", "rate", ["wins", "rep"], "volume")


@pytest.fixture(params=["whole", "split"])
def either_way(request, monkeypatch):
    """Run a test with each group in one partition, then with groups split across partitions."""
    if request.param == "split":
        request.getfixturevalue("split_groups")
        monkeypatch.setattr("dialrank.operators.quartiles._PIECE_ROWS", 3)


def make_reps_df(spark, rows):
    reps_df = make_df(spark, "team string, rep long, volume long, wins long", rows)
    return reps_df.withColumn(
        "rate", F.coalesce(F.try_divide("wins", "volume"), F.lit(0.0))
    )


def make_skewed_reps(size=900):
    """Generate skewed reps: half in one team, most tied at rate 0, one with a third of the volume."""
    rng = Random(3)
    teams = ["big", "big", "small", None]
    wins = [0, 0, 0, 1, 2, -1]
    reps = [
        (rng.choice(teams), rep, rng.randrange(12), rng.choice(wins))
        for rep in range(-5, size)
    ]
    return [*reps, ("big", size, 1200, 100)]


def group_by_team(reps):
    teams = defaultdict(list)
    for rep in reps:
        teams[rep[0]].append(rep)
    return teams


def brute_force_quartiles(reps, sort_key):
    quartiles = {rep: -1 for _, rep, _, _ in reps}
    for team in group_by_team(rep for rep in reps if rep[2] > 0).values():
        total = sum(volume for _, _, volume, _ in team)
        preceding_volume = 0
        for _, rep, volume, _ in sorted(team, key=sort_key):
            quartiles[rep] = ceil(4 * (preceding_volume + Fraction(volume, 2)) / total)
            preceding_volume += volume
    return quartiles


def test_quartiles_are_weighted_by_volume(spark, either_way):
    rows = [
        (case, rep, volume, wins)
        for case, (reps, _) in QUARTILE_CASES.items()
        for rep, (volume, wins) in enumerate(reps, 1)
    ]
    ranked_df = with_weighted_quartiles(
        make_reps_df(spark, rows), ["team"], [RANKING_BY_RATE]
    )
    actual = group_by_team(values(ranked_df, "team", "rep", "quartile"))
    assert {
        case: [quartile for *_, quartile in reps] for case, reps in actual.items()
    } == {case: quartiles for case, (_, quartiles) in QUARTILE_CASES.items()}


def test_multiple_rankings_of_skewed_groups_match_brute_force(spark, either_way):
    pairs = [
        (f"pair {rep // 2}", rep, 1 + rep % 5, rep % 3) for rep in range(1000, 1040)
    ]
    reps = make_skewed_reps() + pairs
    rankings = [RANKING_BY_RATE, Ranking("by_wins", "wins", ["rep"], "volume")]
    ranked_df = with_weighted_quartiles(make_reps_df(spark, reps), ["team"], rankings)
    by_rate = brute_force_quartiles(reps, lambda r: (Fraction(r[3], r[2]), r[3], r[1]))
    by_wins = brute_force_quartiles(reps, lambda r: (r[3], r[1]))
    expected = [(rep, by_rate[rep], by_wins[rep]) for rep in sorted(by_rate)]
    assert values(ranked_df, "rep", "quartile", "by_wins") == expected


def test_volume_position_is_cumulative_volume_midpoint(spark, either_way):
    reps_df = make_reps_df(spark, [("a", 1, 10, 0), ("a", 2, 30, 3), ("a", 3, 0, 1)])
    ranked_df = with_volume_position(reps_df, ["team"], RANKING_BY_RATE)
    assert values(ranked_df, "rep", "volume_position") == [
        (1, 0.125),
        (2, 0.625),
        (3, None),
    ]


def test_running_totals_match_brute_force(spark, either_way):
    reps, expected = make_skewed_reps(), []
    for team in group_by_team(reps).values():
        running_total = 0
        total = sum(rep[2] for rep in team)
        for _, rep, volume, _ in sorted(team, key=lambda r: (r[3], r[1])):
            running_total += volume
            expected.append((rep, running_total, total))
    totals_df = groups.with_running_totals(
        make_reps_df(spark, reps), ["team"], ["wins", "rep"], ["volume"]
    )
    assert values(totals_df, "rep", "running_volume", "total_volume") == sorted(
        expected
    )


def test_split_group_is_distributed_across_partitions(spark, split_groups):
    single_group_df = spark.range(4000).selectExpr(
        "'all' AS team", "id AS rep", "1 AS volume"
    )
    totals_df = groups.with_running_totals(
        single_group_df, ["team"], ["rep"], ["volume"]
    )
    partition_counts_df = totals_df.groupBy(F.spark_partition_id()).agg(
        F.count("running_volume").alias("n")
    )
    assert max(values(partition_counts_df, "n"))[0] < 2400


def test_group_totals_treat_null_as_a_group(spark, either_way):
    reps_df = make_reps_df(
        spark, [("a", 1, 5, 0), ("a", 2, 7, 0), (None, 3, 1, 0), (None, 4, 2, 0)]
    )
    totals_df = groups.with_group_totals(reps_df, ["team"], {"total": F.sum("volume")})
    assert values(totals_df, "rep", "total") == [(1, 12), (2, 12), (3, 3), (4, 3)]


def test_median_is_exact_for_odd_even_and_tied_groups(spark, split_groups):
    rng = Random(4)
    teams = {
        str(size): [rng.randrange(-3, 9) for _ in range(size)] for size in range(1, 30)
    }
    rows = [
        (team, volume) for team, volumes in teams.items() for volume in [*volumes, None]
    ]
    medians_df = groups.exact_median(
        make_df(spark, "team string, v long", rows), ["team"], "v", "m"
    )
    assert dict(values(medians_df)) == {
        team: median(volumes) for team, volumes in teams.items()
    }


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id", "id % 2 AS team")
    top_df = groups.top_per_group(df, ["team"], [F.desc("id")], 2)
    assert values(top_df, "team", "place", "id") == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_weighted_quantiles_are_exact(spark, split_groups):
    rng = Random(5)
    points = [(rng.random() ** 3, int(rng.paretovariate(1.2))) for _ in range(40_000)]
    df = make_df(spark, "v double, w long", points).withColumn("team", F.lit("all"))
    quantiles = weighted_quantiles(df, ["team"], "v", "w", range(5, 100, 10)).collect()
    total = sum(weight for _, weight in points)
    assert len(quantiles) == 10
    for quantile in quantiles:
        assert (quantile.n_rows, quantile.total_weight) == (len(points), total)
        assert quantile.v in dict(points)
        assert (
            100 * sum(w for v, w in points if v < quantile.v) / total
            < quantile.percentile_no
        )
        assert (
            100 * sum(w for v, w in points if v <= quantile.v) / total
            >= quantile.percentile_no
        )


def test_windowed_sums_match_a_range_join(spark):
    rng = Random(6)
    events = [
        (parse_date("2023-12-01") + timedelta(rng.randrange(150)), k % 3, k)
        for k in range(400)
    ]
    sundays = [
        parse_date("2024-01-07"),
        parse_date("2024-01-14"),
        parse_date("2024-03-17"),
    ]
    spans = {
        "ten": Span.trailing(10),
        "one": Span.trailing(1),
        "next": Span.following(4),
    }
    aggregations = {name: WindowedSum("n", span) for name, span in spans.items()}
    events_df = make_df(spark, "d date, key long, n long", events)
    bucketed_df = events_df.withColumn("stretch", date_bucket_start("d"))
    sums_df = windowed_sums(bucketed_df, ["key"], aggregations, sundays)

    def compute_expected_sum(sunday, key, span):
        start_date = sunday + timedelta(span.first)
        end_date = sunday + timedelta(span.last)
        return sum(n for d, k, n in events if k == key and start_date <= d <= end_date)

    assert values(sums_df) == [
        (
            sunday,
            key,
            *(compute_expected_sum(sunday, key, span) for span in spans.values()),
        )
        for sunday in sundays
        for key in range(3)
    ]


def test_weekly_offsets_and_runs_respect_missing_weeks(spark):
    sundays = [parse_date("2024-01-07") + timedelta(weeks=week) for week in range(5)]
    weekly_ranks = [
        (1, sundays[0], 2),
        (1, sundays[1], 2),
        (1, sundays[3], 2),
        (1, sundays[4], 3),
    ]
    series = WeeklySeries(["rep"], "week")
    df = make_df(spark, "rep int, week date, rank int", weekly_ranks)
    df = series.with_run_start(df, "rank", "since")
    df = df.withColumns(
        {"before": series.at(-1, "rank"), "in_three": series.at(3, "rank")}
    )
    assert values(df, "week", "before", "in_three", "since") == [
        (sundays[0], None, 2, sundays[0]),
        (sundays[1], 2, 3, sundays[0]),
        (sundays[3], None, None, sundays[3]),
        (sundays[4], 2, None, sundays[4]),
    ]


def test_null_keys_match_in_a_null_safe_join(spark):
    left_df = make_df(spark, "k string, a int", [("x", 1), (None, 2), ("", 3)])
    right_df = make_df(spark, "k string, b int", [("x", 10), (None, 20)])
    joined_df = join_null_safe(left_df, right_df, ["k"], "left")
    assert values(joined_df) == [(None, 2, 20), ("", 3, None), ("x", 1, 10)]


@pytest.mark.parametrize("hot", ["3", "4", "NULL"])
def test_hot_key_lookup_avoids_partition_skew(spark, split_groups, hot):
    df = spark.range(4000).selectExpr("id", f"if(id % 4 > 0, {hot}, id % 501) AS rep")
    lookup_df = spark.range(0, 501, 3)
    hot_keys_df = make_df(spark, "rep long, is_listed boolean", [(3, True), (4, False)])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        flagged_df = with_exists_flag_skewed(
            df, "rep", lookup_df, "is_listed", hot_keys_df
        )
        actual = values(flagged_df.withColumn("task", F.spark_partition_id()))
    assert [row[:-1] for row in actual] == values(
        with_exists_flag(df, "rep", lookup_df, "is_listed")
    )
    assert max(Counter(row[-1] for row in actual).values()) < 1000


def test_fan_out_mixes_constants_and_columns(spark):
    df = make_df(spark, "a int, b int", [(1, 2)])
    variants = [{"side": "left", "v": F.col("a")}, {"side": "right", "v": F.col("b")}]
    assert values(fan_out(df, variants), "side", "v") == [("left", 1), ("right", 2)]
