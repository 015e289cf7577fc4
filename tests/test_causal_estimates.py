"""Test that causal estimators recover simulated effects and report no effect when there is none."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pytest import approx

from dialrank.estimates import queries
from dialrank.estimates.discontinuity import estimate_discontinuities
from dialrank.estimates.response import fit_response_curves
from dialrank.reports.rows import report_rows
from tests.support import (
    assert_matches_sql_definition,
    parse_date,
    make_df,
    kpi_row,
    make_kpi_df,
)

POINTS_SCHEMA = "label string, rep long, x double, y double"


def collect_discontinuities(spark, **groups):
    rows = [(label, *point) for label, points in groups.items() for point in points]
    estimates_df = estimate_discontinuities(
        make_df(spark, POINTS_SCHEMA, rows), ["label"], "rep", 0.125
    )
    return {row.label: row for row in estimates_df.collect()}


def fit_segment_curves(spark, **segments):
    """Fit a response curve per segment, given a sequence of weekly (calls, revenue) per rep."""
    sundays = [
        str(parse_date("2024-01-07") + timedelta(weeks=week)) for week in range(30)
    ]
    rows = [
        kpi_row(
            rep,
            sunday,
            f"{revenue:.2f}",
            segment=name,
            calls=calls,
            rank_calls=1 + rep % 4,
        )
        for name, reps in segments.items()
        for rep, weekly_metrics in enumerate(reps)
        for sunday, (calls, revenue) in zip(sundays, weekly_metrics)
    ]
    return {
        row.segment: row
        for row in fit_response_curves(report_rows(make_kpi_df(spark, *rows))).collect()
    }


def test_discontinuity_recovers_simulated_jump_and_ignores_steep_slope(spark):
    rng = np.random.default_rng(1)
    reps = rng.integers(0, 200, 8000)
    x = rng.uniform(-0.2, 0.2, 8000)
    smooth = (
        5 + 30 * x + 20 * x**2 + rng.normal(0, 1, 200)[reps] + rng.normal(0, 1, 8000)
    )
    stepped = smooth + 2 * (x > 0)
    estimates = collect_discontinuities(
        spark, smooth=zip(reps, x, smooth), stepped=zip(reps, x, stepped)
    )
    assert abs(estimates["smooth"].jump) < 2.5 * estimates["smooth"].std_error < 0.3
    assert estimates["stepped"].jump == approx(2, abs=0.25)

    # Compare with one weighted least squares fit in matrix form, with an intercept and slope per side.
    design = np.column_stack([x > 0, x * (x > 0), np.ones(len(x)), x])
    weighted_design = design * np.maximum(1 - abs(x) / 0.125, 0)[:, None]
    gram_inverse = np.linalg.inv(weighted_design.T @ design)
    coefficients = gram_inverse @ weighted_design.T @ stepped
    scores = np.eye(200)[reps].T @ (
        weighted_design * (stepped - design @ coefficients)[:, None]
    )
    variance = (gram_inverse @ scores.T @ scores @ gram_inverse)[0, 0]
    assert (estimates["stepped"].jump, estimates["stepped"].std_error) == approx(
        (coefficients[0], variance**0.5)
    )


def test_discontinuity_requires_five_reps_and_five_distinct_x_values_per_side(spark):
    points = [(n, n / 64, n + 10.0 * (n > 0)) for n in range(-4, 6)]
    estimates = collect_discontinuities(
        spark,
        enough=[*points, (9, -0.125, 99.0), (9, 0.125, 99.0)],
        four_reps=[*points[:-1], (4, 5 / 64, 15.0)],
        four_positions=[*points[:-1], (5, 4 / 64, 14.0)],
        one_side=points[:5],
    )
    assert estimates.pop("enough")[1:] == approx((5, 5, 0, 10, 10, 0), abs=1e-9)
    assert {row[3:] for row in estimates.values()} == {(None,) * 4} and estimates[
        "one_side"
    ].n_above == 0


def test_rank_cut_call_effect_matches_sql_definition_on_sample_data(spark, samples):
    actual_df = queries.rank_cut_call_effect(spark, str(samples / "sf0.01"))
    assert_matches_sql_definition(actual_df, samples / "sf0.01", "rank_cut_call_effect")


def test_recovers_simulated_elasticity_despite_confounding_by_rep_skill(spark):
    rng = np.random.default_rng(2)

    def simulate_reps(elasticity):
        skill = rng.lognormal(0, 0.6, (60, 1))
        calls = np.ceil(200 * skill * rng.lognormal(0, 0.4, (60, 25)))
        revenue = (
            900 * skill * (calls / 200) ** elasticity * rng.gamma(20, 1 / 20, (60, 25))
        )
        return [
            zip(rep_calls.astype(int).tolist(), rep_revenue)
            for rep_calls, rep_revenue in zip(calls, revenue)
        ]

    true_elasticities = {"tiring": 0.6, "flat": 1.0, "harmful": -0.5}
    for segment, row in fit_segment_curves(
        spark, **{name: simulate_reps(b) for name, b in true_elasticities.items()}
    ).items():
        assert (row.n_reps, row.n_weeks) == (60, 1500) and row.std_error < 0.05
        assert row.elasticity == approx(
            true_elasticities[segment], abs=3 * row.std_error
        )
        assert row.marginal_uplift == approx(row.elasticity * row.flat_uplift)


def test_elasticity_requires_five_informative_reps_and_a_finite_solution(spark):
    sqrt_response = [(1, 10), (4, 20), (9, 30), (0, 99), (-3, 99)]
    uninformative_reps = [[(5, 10), (5, 90)], [(1, 0), (2, -10)]]
    curves = fit_segment_curves(
        spark,
        exact=[sqrt_response] * 5 + uninformative_reps,
        few=[sqrt_response] * 4 + uninformative_reps,
        all_in_the_busiest_week=[[(1, -10), (100_000, 7.77)]] * 5,
        none=uninformative_reps,
    )
    assert curves.pop("exact")[1:5] == approx((5, 15, 0.5, 0), abs=1e-9)
    assert sorted(row[1:5] for row in curves.values()) == [
        (0, 0, None, None),
        (4, 12, None, None),
        (5, 10, None, None),
    ]
