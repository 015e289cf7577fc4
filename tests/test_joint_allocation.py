"""Test that joint allocation finds the closest feasible plan or reports infeasibility."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pytest import approx

from dialrank.allocation import queries
from dialrank.allocation.buckets import TARGET_SHARES
from dialrank.allocation.joint import AllocationRules, JointPlan
from dialrank.operators.projection import AT_LEAST, AT_MOST, Constraint, project
from tests.support import make_df, values

BUCKETS_SCHEMA = """segment_key long, rep_id long, bucket_name string, rank_calls int, calls long,
    revenue decimal(18,2), confidence string, baseline_revenue decimal(18,2), baseline_calls long"""


def run_allocation(spark, segments, **rules):
    """Build a JointPlan from (bucket, rank, calls, revenue per call) tuples with a baseline of 1."""
    rows = [
        (
            key,
            rep,
            bucket,
            rank,
            calls,
            calls * Decimal(str(rate)),
            "High",
            Decimal(1),
            1,
        )
        for key, reps in enumerate(segments)
        for rep, (bucket, rank, calls, rate) in enumerate(reps)
    ]
    return JointPlan(make_df(spark, BUCKETS_SCHEMA, rows), AllocationRules(**rules))


def targets(plan):
    targets_by_segment = {}
    for key, _, target in values(
        plan.targets(), "segment_key", "rep_id", "target_calls"
    ):
        targets_by_segment.setdefault(key, []).append(target)
    return list(targets_by_segment.values())


def build_constraints(reps):
    """Return current calls and the equality and >= constraints as (coefficients, bound) pairs."""
    buckets, ranks, calls, rates = map(np.array, zip(*reps))
    one_percent = calls.sum() / 100
    identity = np.eye(len(reps))
    equalities = [
        (buckets == bucket, share * one_percent)
        for bucket, share in TARGET_SHARES.items()
    ]
    inequalities = [(row, 0) for row in identity] + [
        (-row, -15 * one_percent) for row in identity[rates < 1.5]
    ]
    rate_by_rank = {
        r: np.average(rates, weights=calls * (ranks == r)) for r in set(ranks) - {-1}
    }
    sorted_ranks = sorted(rate_by_rank, key=lambda rank: (rate_by_rank[rank], rank))
    for prev_rank, rank in zip([None, *sorted_ranks], sorted_ranks):
        inequalities.append((ranks == rank, 5 * one_percent))
        if prev_rank is None or rate_by_rank[rank] < 1.5 * rate_by_rank[prev_rank]:
            inequalities.append((-1 * (ranks == rank), -40 * one_percent))
    return calls, equalities, inequalities


def brute_force_optimum(calls, equalities, inequalities):
    """Enumerate all active constraint sets and return the lowest-cost feasible plan, or None."""
    coeffs, bounds = (np.array(part, float) for part in zip(*equalities, *inequalities))
    feasible_plans = []
    eq_indices = list(range(len(equalities)))
    for size in range(len(calls) - len(equalities) + 1):
        active_sets = np.array(
            [
                eq_indices + list(c)
                for c in combinations(range(len(eq_indices), len(coeffs)), size)
            ]
        )
        steps = (
            np.linalg.pinv(coeffs[active_sets] * calls**0.5, 1e-10)
            @ (bounds - coeffs @ calls)[active_sets, None]
        )
        candidates = calls + calls**0.5 * steps[..., 0]
        slack = candidates @ coeffs.T - bounds
        feasible_plans += list(
            candidates[(slack > -1e-6).all(1) & (slack[:, eq_indices] < 1e-6).all(1)]
        )
    return min(
        feasible_plans,
        key=lambda plan: ((plan - calls) ** 2 / calls).sum(),
        default=None,
    )


def random_segment(rng, size):
    ranks = {"exploit": (3, 4), "develop": (2, 3, 4), "explore": (-1, 1, 2, 3, 4)}
    buckets = [*ranks, "exploit", *rng.choices(list(ranks), (3, 3, 1), k=size - 4)]
    calls = (1, 30, 100, 100, 700, 5000)
    rates = (0.5, 1, 1.5, 2, 4)
    return [(b, *map(rng.choice, (ranks[b], calls, rates))) for b in buckets]


def test_small_segments_match_brute_force(spark):
    rng = Random(1)
    segments = [random_segment(rng, rng.randint(4, 7)) for _ in range(150)]
    expected = [brute_force_optimum(*build_constraints(reps)) for reps in segments]
    assert 30 < sum(optimum is None for optimum in expected) < 120
    for actual, optimum in zip(
        targets(run_allocation(spark, segments)), expected, strict=True
    ):
        assert actual == (
            [None] * len(actual) if optimum is None else approx(list(optimum), abs=1e-6)
        )


def test_aggregating_low_volume_reps_matches_full_projection(spark):
    rng = Random(2)
    segments = [
        random_segment(rng, 25) + [("exploit", 4, 40_000, 1)] * n for n in range(9)
    ]
    for actual, reps in zip(
        targets(run_allocation(spark, segments)), segments, strict=True
    ):
        calls, equalities, inequalities = build_constraints(reps)
        constraints = [
            Constraint(
                "",
                frozenset(np.flatnonzero(row).tolist()),
                direction,
                Fraction(f"{abs(bound):.2f}"),
            )
            for row, bound in [
                *equalities,
                *((-1 * row, -bound) for row, bound in equalities),
                *inequalities,
            ]
            for direction in [AT_LEAST if row.sum() > 0 else AT_MOST]
        ]
        assert actual == approx(
            list(map(float, project(calls.tolist(), constraints).amounts))
        )


def test_all_constraints_are_satisfied_simultaneously(spark):
    # Scaling the buckets alone would give R4 56% of the calls, and its first rep 28%.
    r4 = [("exploit", 4, n, 1) for n in (200, 100, 100)]
    r3 = [("exploit", 3, 50, 1)] * 2
    other_reps = [
        ("develop", 2, 150, 1),
        ("develop", 2, 150, 1),
        ("explore", 1, 200, 1),
    ]
    plan = run_allocation(
        spark, [r4 + r3 + other_reps + [("explore", 1, 0, 1), ("explore", 1, -5, 1)]]
    )
    assert targets(plan) == [approx([150, 125, 125, 150, 150, 100, 100, 100])]
    binding_caps = values(
        plan.limits().where("status = 'reached' AND limit_name LIKE '%cap'")
    )
    assert [row[2:6] for row in binding_caps] == [
        ("R4 cap", 40, 40, 40),
        ("rep 0 cap", 15, 20, 15),
        ("rep 3 cap", 15, 5, 15),
        ("rep 4 cap", 15, 5, 15),
    ]


def test_infeasible_segment_reports_conflicting_constraints(spark):
    other_reps = [("develop", 2, 10, 2), ("explore", 1, 10, 2)]
    cases = {
        ("exploit share",): other_reps,
        ("R4 cap", "exploit share"): other_reps + [("exploit", 4, 10, "2.99")],
        ("exploit share", "rep 2 cap"): other_reps + [("exploit", 4, 10, "1.49")],
        (): other_reps + [("exploit", 4, 10, 3)],
    }
    rows = values(run_allocation(spark, cases.values()).limits())
    for key, conflict in enumerate(cases):
        assert (
            tuple(row[2] for row in rows if row[0] == key and row[-1] == "conflict")
            == conflict
        )
        assert {row[1] for row in rows if row[0] == key} == {not conflict}


def test_flexible_shares_are_relaxed_minimally_to_satisfy_caps(spark):
    other_reps = [("develop", 2, 30, 2), ("explore", 1, 30, 2)]
    segments = [other_reps + [("exploit", 4, 40, rate)] for rate in (3, 2)] + [
        other_reps
    ]
    plan = run_allocation(spark, segments, flexible_shares=True)
    assert targets(plan) == [approx([20, 10, 70]), approx([30, 30, 40]), [None, None]]
    assert values(plan.targets().where("rep_id = 0"), "share_miss") == [
        (None,),
        (0,),
        (30,),
    ]
    rows = values(plan.limits(), "segment_key", "status", "limit_name")
    assert [row[2] for row in rows if row[:2] == (2, "conflict")] == [
        "R1 cap",
        "R2 cap",
        "budget",
    ]
    assert [key for key, status, _ in rows if status == "missed"] == [1, 1, 1]


def test_conflict_sets_and_relaxations_are_minimal():
    rng, outcome_counts = Random(3), Counter()

    def make_random_constraint(name):
        members = frozenset(rng.sample(range(5), rng.randint(1, 4)))
        direction = rng.choice([AT_LEAST, AT_MOST])
        bound = Fraction(rng.randrange(20))
        return Constraint(name, members, direction, bound, is_soft=rng.random() < 0.2)

    def is_feasible(initial, constraints, relaxation):
        hard_constraints = [
            c.loosened(relaxation)._replace(is_soft=False) for c in constraints
        ]
        return project(initial, hard_constraints).amounts is not None

    for _ in range(300):
        initial, constraints = rng.choices([1, 7, 10**12], k=5), list(
            map(make_random_constraint, "abcdefghij")
        )
        amounts, relaxation, conflict = project(initial, constraints)
        outcome_counts[bool(relaxation), bool(conflict)] += 1
        if conflict:
            assert not is_feasible(initial, conflict, 0)
            assert all(is_feasible(initial, set(conflict) - {c}, 0) for c in conflict)
        else:
            assert all(c.loosened(relaxation).breach(amounts) <= 0 for c in constraints)
            assert not relaxation or not is_feasible(
                initial, constraints, relaxation - Fraction(1, 10**9)
            )
    assert len(outcome_counts) == 3 and min(outcome_counts.values()) > 30


@pytest.mark.usefixtures("nothing_is_small")
def test_large_segment_is_reduced_before_shuffle(spark, stored_plans):
    reps_df = spark.range(200_000).selectExpr(
        "0L AS segment_key",
        "id AS rep_id",
        "int(1 + id % 4) AS rank_calls",
        "elt(rank_calls, 'explore', 'develop', 'exploit', 'exploit') AS bucket_name",
        "if(id = 3, 1000000000000, 1 + id % 1000) AS calls",
        "'Low' AS confidence",
        *(f"0 AS {name}" for name in ("revenue", "baseline_revenue", "baseline_calls")),
    )
    targets_pdf = JointPlan(reps_df).targets().toArrow().to_pandas()
    shares = 100 * targets_pdf.target_calls / targets_pdf.calls.sum()
    assert list(shares.groupby(targets_pdf.rank_calls).sum()) == approx(
        [10, 20, 30, 40]
    )
    assert shares.max() == approx(15) and "Partial" in stored_plans[-1]


def test_sample_data_allocation_satisfies_constraints(spark, samples):
    targets_pdf = (
        queries.joint_call_allocation(spark, str(samples / "sf0.1"))
        .toArrow()
        .to_pandas()
    )
    assert (
        targets_pdf.feasible.any()
        and (targets_pdf.target_calls.isna() != targets_pdf.feasible).all()
    )
    for _, reps in targets_pdf[targets_pdf.feasible].groupby("segment_key"):
        shares = 100 * reps.target_calls / reps.calls.sum()
        assert shares.groupby(reps.bucket_name).sum().to_dict() == approx(TARGET_SHARES)
        assert (
            shares.min() >= 0
            and shares.groupby(reps.rank_calls).sum().loc[1:].min() > 5 - 1e-9
        )


def test_rejects_shares_not_summing_to_100():
    with pytest.raises(ValueError, match="add up to 100"):
        AllocationRules({"exploit": 70, "explore": 10})
