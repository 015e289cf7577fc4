"""Arm assignment is balanced and reproducible, and the permutation test matches enumeration."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, product
from math import sqrt
from random import Random
from statistics import mean, pstdev

import pytest
from pytest import approx

from dialrank.allocation import queries
from dialrank.allocation.trials import ASSIGNMENT_SCHEMA, assign_arms, evaluate_trials
from dialrank.estimates.permutation import run_permutation_test
from tests.support import (
    assert_matches_sql_definition,
    parse_date,
    make_df,
    kpi_row,
    make_kpi_df,
    values,
)

UNITS_SCHEMA = (
    "trial int, stratum int, unit int, is_treated boolean, outcome decimal(18,2)"
)
START = parse_date("2024-01-14")


def make_units_df(spark, trials):
    """Build unit rows from strata given as (n_treated, outcomes in cents), treated units first."""
    rows = [
        (trial, stratum or None, 100 * stratum + i, i < n_treated, Decimal(cents) / 100)
        for trial, strata in enumerate(trials)
        for stratum, (n_treated, outcomes) in enumerate(strata)
        for i, cents in enumerate(outcomes)
    ]
    return make_df(spark, UNITS_SCHEMA, rows)


def exact_permutation_effects(strata):
    """Return the exact effect of every possible assignment, starting with the observed one."""
    weights, weighted_diffs = [], []
    for n_treated, outcomes in (
        stratum for stratum in strata if 0 < stratum[0] < len(stratum[1])
    ):
        n_control, total = len(outcomes) - n_treated, sum(outcomes)
        weights.append(Fraction(n_treated * n_control, n_treated + n_control))
        treated_sums = map(sum, combinations(outcomes, n_treated))
        weighted_diffs.append(
            [
                weights[-1] * (Fraction(s, n_treated) - Fraction(total - s, n_control))
                for s in treated_sums
            ]
        )
    return [sum(terms) / sum(weights) / 100 for terms in product(*weighted_diffs)]


@pytest.mark.parametrize("block_size", [2, 4096])
def test_small_trials_match_full_enumeration(spark, block_size):
    rng = Random(1)

    def make_stratum(size):
        return rng.randint(1, size - 1), rng.choices(
            [0, 0, 1, 2, 10, 30, -5, 9999], k=size
        )

    trials = [
        [make_stratum(rng.randint(2, 7)) for _ in range(1 + i % 3)] for i in range(20)
    ]
    trials += [
        [(1, [1, 0, 0]), (1, [1, 1, 0]), (2, [5, 7])],
        [(1, [0, 0, -1]), (1, [0, 0, -1]), (1, [-1, 0, 0])],
        [(2, [7, 7, 7, 7])],
        [(6, list(range(12)))],
        [(1, [10**14 + 1, 10**14, 0])],
    ]
    units_df = make_units_df(spark, [*trials, [(0, [1, 2]), (1, [3])]])
    results = values(
        run_permutation_test(
            units_df, ["trial"], ["stratum"], "unit", block_size=block_size
        )
    )
    for (_, effect, null_sd, p_value), strata in zip(results, trials, strict=True):
        effects = exact_permutation_effects(strata)
        exact_p = mean(
            abs(permuted_effect) >= abs(effects[0]) for permuted_effect in effects
        )
        assert (effect, null_sd) == approx((float(effects[0]), pstdev(effects)))
        assert p_value == approx(
            exact_p, abs=0.0001 + 0.03 * sqrt(exact_p * (1 - exact_p))
        )


def test_p_value_is_independent_of_partitioning(spark, split_groups):
    units_df = make_units_df(spark, [[(40, Random(2).sample(range(1000), 90))]])

    def compute_p_value(df):
        return values(
            run_permutation_test(df, ["trial"], ["stratum"], "unit", 999, 0, 16),
            "p_value",
        )

    assert compute_p_value(units_df.coalesce(1)) == compute_p_value(
        units_df.repartition(7)
    )


def test_arm_assignment_is_balanced_and_depends_on_seed(spark, split_groups):
    rows = [
        kpi_row(rep, "2024-01-13", calls=5, rank_calls=rep % 4 or None)
        for rep in range(203)
    ]

    def assign_with_seed(seed):
        return values(assign_arms(make_kpi_df(spark, *rows), seed, ["Coding"]))

    assignments = assign_with_seed(7)
    arm_sizes = Counter((start, rank, arm) for start, _, _, rank, _, arm in assignments)
    assert set(arm_sizes) == set(
        product([START], (-1, 1, 2, 3), ("experiment", "control"))
    )
    assert set(arm_sizes.values()) == {25, 26} and len(assignments) == len(rows)
    assert 70 < len(set(assignments) & set(assign_with_seed(8))) < 130


def test_detects_injected_effect_and_skips_incomplete_trials(spark):
    rng, assignments, rows = Random(3), [], []
    for rep, segment in product(range(80), ("Coding", "Hebrew Related")):
        arm, rank = ("control", "experiment")[rep % 2], 1 + rep // 20
        uplift = 40 * (arm == "experiment" and segment == "Coding")
        rep += 100 * (segment == "Coding")
        assignments += [
            (start, rep, segment, rank, 1, arm)
            for start in (START, parse_date("2024-01-28"))
        ]
        revenue = 1000 * rank + uplift + rng.randrange(100)
        rows.append(kpi_row(rep, "2024-01-27", revenue, segment=segment))
    kpi_df = make_kpi_df(spark, *rows, kpi_row(1, "2024-02-09", 10**6))
    result_df = evaluate_trials(kpi_df, make_df(spark, ASSIGNMENT_SCHEMA, assignments))
    coding, hebrew = values(result_df, "segment", "effect", "p_value")
    assert coding[1] == approx(40, abs=15) and coding[2] < 0.001 and hebrew[2] > 0.05


@pytest.mark.parametrize(
    ("second", "fault"),
    [
        ((START, 1, "Coding", 1, 1, "control"), "more than once"),
        ((START, 2, "Coding", 1, 1, "placebo"), "known arm"),
        ((parse_date("2024-01-15"), 2, "Coding", 1, 1, "control"), "no trial starts"),
    ],
)
def test_rejects_invalid_assignment(spark, second, fault):
    assignment_df = make_df(
        spark, ASSIGNMENT_SCHEMA, [(START, 1, "Coding", 1, 1, "experiment"), second]
    )
    with pytest.raises(ValueError, match=fault):
        evaluate_trials(make_kpi_df(spark), assignment_df)


def test_edge_case_trials_match_sql_definition(spark, odd_folder):
    result_df = queries.trial_significance(spark, odd_folder)
    assert_matches_sql_definition(
        result_df.drop("p_value"), odd_folder, "trial_effects"
    )
    for effect, p_value in values(result_df, "effect", "p_value"):
        assert p_value is None if effect is None else 0 < p_value <= 1
