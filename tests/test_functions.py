from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from dialrank.config import Period
from dialrank.functions import dates, labels, measures
from dialrank.functions.exact import (
    Quotient,
    to_exact_fraction,
    ratio_sort_key,
    truncated_ratio,
)
from tests.support import parse_date, make_df


def evaluate(spark, schema, rows, *columns):
    """Evaluate the column expressions on each row and return the results in input order."""
    results = make_df(spark, schema, rows).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in results]


def test_period_includes_run_date_in_rankings_but_not_kpis():
    period = Period(run_date=parse_date("2024-01-14"))
    assert period.sundays == [
        parse_date("2023-12-31"),
        parse_date("2024-01-07"),
        parse_date("2024-01-14"),
    ]
    assert period.kpi_days == (parse_date("2024-01-01"), parse_date("2024-01-13"))


@pytest.mark.parametrize(
    "arguments",
    [
        {"first_sunday": parse_date("2024-01-01")},
        {"run_date": parse_date("2023-12-30")},
    ],
)
def test_invalid_period_raises(arguments):
    with pytest.raises(ValueError):
        Period(**arguments)


def test_weeks_start_on_sunday(spark):
    days = [
        (parse_date(text),)
        for text in ("2024-01-06", "2024-01-07", "2024-01-13", "1970-01-01")
    ]
    starts = evaluate(spark, "d date", days, dates.week_start("d"))
    assert starts == [
        parse_date("2023-12-31"),
        parse_date("2024-01-07"),
        parse_date("2024-01-07"),
        parse_date("1969-12-28"),
    ]


def test_period_start_handles_dates_before_anchor(spark):
    days = [
        (parse_date(text),)
        for text in ("2023-12-30", "2023-12-31", "2024-01-13", "2024-01-14")
    ]
    starts = evaluate(
        spark, "d date", days, dates.period_start("d", parse_date("2023-12-31"), 14)
    )
    assert starts == [
        parse_date("2023-12-17"),
        parse_date("2023-12-31"),
        parse_date("2023-12-31"),
        parse_date("2024-01-14"),
    ]


def test_tenure_counts_boundaries_crossed(spark):
    cases = {
        (parse_date("2024-01-31"), parse_date("2024-02-04")): (1, 1, 1),
        (parse_date("2024-01-06"), parse_date("2024-01-07")): (0, 1, 1),
        (parse_date("2024-01-07"), parse_date("2024-01-07")): (0, 0, 1),
        (parse_date("2023-11-08"), parse_date("2024-01-07")): (2, 9, 1),
        (parse_date("2023-11-07"), parse_date("2024-01-07")): (2, 9, 0),
        (parse_date("2024-02-01"), parse_date("2024-01-07")): (-1, -3, 1),
        (None, parse_date("2024-01-07")): (None, None, 0),
    }
    tenure_cols = [
        f("a", "b")
        for f in (dates.months_crossed, dates.weeks_crossed, dates.is_new_hire)
    ]
    assert evaluate(spark, "a date, b date", cases, *tenure_cols) == list(
        cases.values()
    )


def test_segment_key_requires_exact_category_match(spark):
    categories = [
        ("Coding",),
        ("coding",),
        ("Hebrew Related ",),
        ("Young Learners",),
        (None,),
    ]
    keys = evaluate(spark, "c string", categories, labels.segment_key("c"))
    assert keys == [652, -1, -1, 1044, -1]


def test_pseudonyms_are_deterministic_and_can_collide(spark):
    ids = [(0,), (42,), (2625,), (11602,)]
    unsalted = evaluate(spark, "id long", ids, labels.Pseudonymizer().of("id"))
    assert unsalted == ["Rep-CFCD20", "Rep-A1D0C6", "Rep-6412FE", "Rep-6412FE"]
    salted = evaluate(
        spark, "id long", ids, labels.Pseudonymizer("pepper", digits=12).of("id")
    )
    assert len(set(salted)) == 4 and not {name[:10] for name in salted} & set(unsalted)


def test_rank_label_distinguishes_null_from_unranked(spark):
    ranks = [(None,), (-1,), (3,)]
    assert evaluate(spark, "r int", ranks, labels.rank_label("r")) == [
        "NA",
        "Unranked",
        "R3",
    ]


def test_confidence_tier_requires_both_volume_thresholds(spark):
    volumes = [(199, 500), (5000, 29), (200, 30), (5000, 99), (1000, 100)]
    tiers = evaluate(
        spark, "calls long, contacted long", volumes, labels.confidence_tier()
    )
    assert tiers == ["Low", "Low", "Medium", "Medium", "High"]


def test_division_by_zero_returns_null(spark):
    pairs = [(3, 2), (3, 0), (0, 0), (None, 2)]
    columns = measures.ratio("a", "b"), measures.lift("a", "b")
    assert evaluate(spark, "a long, b long", pairs, *columns) == [
        (1.5, 50.0),
        *[(None, None)] * 3,
    ]


def test_large_monetary_sums_keep_cent_precision(spark):
    amounts = [
        (Decimal("9999999999999999.00"),),
        (Decimal("0.99"),),
        (Decimal("-0.01"),),
        (None,),
    ]
    total = evaluate(
        spark, "revenue decimal(18,2)", amounts, *measures.sum_measures("revenue")
    )
    assert total == [Decimal("9999999999999999.98")]


def test_round_half_even_rounds_ties_to_even_digit(spark):
    rows = [(0.0625,), (0.1875,), (-0.0625,), (None,)]
    rounded = evaluate(spark, "x double", rows, measures.round_half_even("x", 3))
    assert rounded == [0.062, 0.188, -0.062, None]


def test_truncated_ratio_rounds_toward_zero(spark):
    cases = {
        (2, 3): "0.666666666666",
        (-2, 3): "-0.666666666666",
        (7, 2): "3.5",
        (5, 0): "0",
        (Decimal("98765432109.87"), 7): "14109347444.267142857142",
        (10**13, 3 * 10**13): "0.333333333333",
    }
    ratios = evaluate(
        spark, "a decimal(18,2), b long", cases, truncated_ratio("a", "b", 28)
    )
    assert ratios == [Decimal(text) for text in cases.values()]


def test_sort_key_orders_ratios_beyond_double_precision(spark):
    rng = Random(1)
    pairs = [(rng.randint(-6, 6), rng.randint(1, 6)) for _ in range(60)]
    pairs += [(10**15 + k, 10**15 + k + 1) for k in range(5)]
    keys = evaluate(spark, "a long, b long", pairs, ratio_sort_key("a", "b"))
    by_key = sorted(zip(keys, (Fraction(*pair) for pair in pairs)))
    assert [ratio for _, ratio in by_key] == sorted(Fraction(*pair) for pair in pairs)
    assert len(set(keys)) == len({Fraction(*pair) for pair in pairs})


def test_quotient_comparisons_match_fractions(spark):
    rng = Random(2)
    rows = [tuple(rng.randint(-5, 10) for _ in range(4)) for _ in range(300)] + [
        (4, 10, 3, 10)
    ]
    left = Quotient.of("a", "b")
    right = Quotient.of(F.col("c"), F.col("d"))
    predicates = (
        left - right > to_exact_fraction(10),
        left / right >= to_exact_fraction(150),
        left * Fraction(3) < Fraction(1),
    )

    def compute_expected(a, b, c, d):
        return (
            Fraction(a, b) - Fraction(c, d) > Fraction(1, 10) if b and d else None,
            (
                Fraction(a, b) / Fraction(c, d) >= Fraction(3, 2)
                if b and c and d
                else None
            ),
            Fraction(a, b) * 3 < 1 if b else None,
        )

    actual = evaluate(spark, "a long, b long, c long, d long", rows, *predicates)
    assert actual == [compute_expected(*row) for row in rows]
