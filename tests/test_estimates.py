from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pytest import approx

from dialrank.config import DEFAULT_PERIOD
from dialrank.estimates import forecasts, queries, sketches
from dialrank.estimates.bootstrap import bootstrap_rate_difference
from dialrank.estimates.skill import estimate_mix_adjusted_skill, estimate_shrunk_rates
from dialrank.estimates.styles import STYLE_FEATURES, cluster_selling_styles
from dialrank.ranking.history import RANK_KEY
from dialrank.reports.rows import report_rows
from dialrank.sources.warehouse import Warehouse
from tests import support
from tests.support import (
    parse_date,
    get_reference_rows,
    facts,
    kpi_row,
    query_sql,
    make_kpi_df,
    values,
    warehouse,
)


def assert_is_quantile(estimate, percentile, weighted_values):
    """Assert the estimate is an input value within one point of the target weighted percentile."""
    total_weight = sum(weight for _, weight in weighted_values)
    assert any(value == approx(estimate) for value, _ in weighted_values)
    weight_below = sum(
        weight for value, weight in weighted_values if value < estimate - 1e-12
    )
    weight_at_or_below = sum(
        weight for value, weight in weighted_values if value <= estimate + 1e-12
    )
    assert (
        100 * weight_below / total_weight <= percentile + 1
        and 100 * weight_at_or_below / total_weight >= percentile - 1
    )


def mean_squared_error(rows, prediction_col, label_col):
    return np.mean([(row[prediction_col] - row[label_col]) ** 2 for row in rows])


def test_active_rep_estimate_is_exact_at_low_cardinality(spark, odd_folder):
    expected = query_sql(
        odd_folder,
        """
        SELECT CAST(sunday AS DATE) AS snapshot_date, category, language_id,
               count(*) AS n_calls, count(DISTINCT rep_id) AS active_reps
        FROM fact_calls
        JOIN dim_semester USING (semester_key)
        JOIN generate_series(DATE '2023-12-31', DATE '2024-06-23', INTERVAL 7 DAY) AS days(sunday)
          ON CAST(sunday AS DATE) - CAST(activity_ts AS DATE) BETWEEN 0 AND 70
        WHERE rep_id IS NOT NULL AND language_id IS NOT NULL AND category IS NOT NULL
        GROUP BY sunday, category, ROLLUP (language_id)
        """,
    )
    support.assert_same_rows(
        queries.approx_active_reps(spark, odd_folder).toArrow(), expected
    )


def test_active_rep_estimate_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    calls_df = spark.range(300_000).select(
        F.col("id").alias("call_id"),
        F.expr("TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(id % 13)").alias(
            "activity_ts"
        ),
        F.lit(support.CODING).cast("long").alias("semester_key"),
        (F.col("id") % 2).alias("language_id"),
        (F.col("id") % 100_000).alias("rep_id"),
        F.lit(1).cast("long").alias("call_counter"),
        F.expr("TIMESTAMP_NTZ '2024-04-01'").alias("loaded_at"),
    )

    def estimate_by_language(df):
        inputs = warehouse(spark).with_tables({"fact_calls": df})
        weekly_sketches_df = sketches.build_caller_sketches(
            inputs, parse_date("2024-01-01"), parse_date("2024-06-01")
        )
        active_reps_df = sketches.active_reps(
            weekly_sketches_df, [parse_date("2024-03-17")]
        )
        return dict(values(active_reps_df, "language_id", "active_reps"))

    baseline = estimate_by_language(calls_df)
    assert baseline == approx({None: 100_000, 0: 50_000, 1: 50_000}, rel=0.04)
    assert estimate_by_language(calls_df.union(calls_df).repartition(5)) == baseline


def test_efficiency_quantiles_are_within_one_percentile_point(spark, odd_folder):
    weekly_totals = defaultdict(lambda: np.zeros(2))
    for row in get_reference_rows(odd_folder, "report_rows"):
        key = row["segment"], row["rank_calls"], row["rep_id"], row["rank_date"]
        weekly_totals[key] += row["calls"], int(row["revenue"] * 100)
    rates = defaultdict(list)
    for (segment, rank, *_), (calls, cents) in weekly_totals.items():
        if rank in (1, 2, 3, 4) and calls > 0:
            rates[segment, rank].append((cents / 100 / calls, 1))

    rows = queries.approx_rep_efficiency_quantiles(spark, odd_folder).collect()
    assert len(rows) == 5 * len(rates)
    for row in rows:
        group = rates[row.segment, row.rank_calls]
        assert row.n_values == len(group)
        assert_is_quantile(row.revenue_per_call, row.percentile_no, group)


def test_quartile_thresholds_are_within_one_call_weighted_percentile_point(
    spark, odd_folder
):
    groups = defaultdict(list)
    for row in get_reference_rows(odd_folder, "rank_window_counts"):
        if row["n_calls"] > 0:
            key = row["snapshot_date"], row["category"], row["language_id"]
            groups[key].append((row["n_reg"] / row["n_calls"], row["n_calls"]))

    rows = queries.approx_quartile_thresholds(spark, odd_folder).collect()
    assert len(rows) == 3 * len(groups)
    for row in rows:
        group = groups[row.snapshot_date, row.category, row.language_id]
        assert (row.n_reps, row.total_calls) == (
            len(group),
            sum(calls for _, calls in group),
        )
        assert_is_quantile(row.cut_ratio, row.percentile_no, group)


def test_bootstrap_interval_matches_numpy_resampling_and_is_deterministic(spark):
    rng = np.random.default_rng(9)
    segments, daily_rows = {}, []
    for size in (19, 25, 300, 9000):
        calls = rng.integers(1, 2000, (size, 2))
        skill = rng.lognormal(0, 0.6, (size, 1))
        noise = rng.gamma(4, [1, 2], (size, 2))
        revenue = (calls * skill * noise).round()
        segments[str(size)] = calls, revenue
        daily_rows += [
            kpi_row(
                rep,
                calls=int(n),
                revenue=int(amount),
                rank_calls=rank,
                segment=str(size),
            )
            for rep in range(size)
            for rank, n, amount in zip((1, 4), calls[rep], revenue[rep])
        ]
    report_df = report_rows(
        make_kpi_df(spark, *daily_rows, kpi_row(calls=5, rank_calls=1, segment="no R4"))
    )

    def compute_rate_difference(calls, revenue):
        r1_rate, r4_rate = revenue.sum(axis=0) / calls.sum(axis=0)
        return r4_rate - r1_rate

    intervals = values(bootstrap_rate_difference(report_df))
    assert [segment for segment, *_ in intervals] == list(segments)
    for segment, n_reps, estimate, *bounds in intervals:
        calls, revenue = segments[segment]
        assert (n_reps, estimate) == (
            len(calls),
            approx(compute_rate_difference(calls, revenue)),
        )
        resamples = (rng.integers(0, n_reps, n_reps) for _ in range(3000))
        low, high = np.percentile(
            [compute_rate_difference(calls[idx], revenue[idx]) for idx in resamples],
            [2.5, 97.5],
        )
        expected_bounds = approx([low, high], abs=0.1 * (high - low))
        assert bounds == ([None, None] if n_reps < 20 else expected_bounds)
    assert values(bootstrap_rate_difference(report_df.repartition(3))) == intervals


def test_shrinkage_is_strongest_for_small_samples(spark):
    records = [(1, 10, 5), (2, 10_000, 5000), (3, 10_000, 100)]
    daily_rows = [
        kpi_row(rep, calls=calls, orders=orders) for rep, calls, orders in records
    ]
    daily_rows += [
        kpi_row(rep, calls=100, orders=rep, segment="All noise") for rep in (4, 5)
    ]
    rates = dict(
        values(
            estimate_shrunk_rates(report_rows(make_kpi_df(spark, *daily_rows))),
            "rep_id",
            "shrunk_rate",
        )
    )
    assert 0.25 < rates[1] < 0.45 and rates[2] == approx(0.5, abs=0.001)
    assert rates[4] == rates[5] == 0.045


def test_prior_is_null_when_observed_variance_equals_sampling_variance(spark):
    kpi_df = make_kpi_df(
        spark, kpi_row(1, calls=1000), kpi_row(2, calls=5000, orders=10)
    )
    assert values(estimate_shrunk_rates(report_rows(kpi_df)), "prior_calls") == [
        (None,),
        (None,),
    ]


def test_skill_estimate_adjusts_for_segment_mix(spark):
    daily_rows = [
        kpi_row(1, calls=9000, orders=900, segment="Easy"),
        kpi_row(1, calls=1000, orders=10, segment="Hard"),
        kpi_row(2, calls=1000, orders=100, segment="Easy"),
        kpi_row(2, calls=9000, orders=90, segment="Hard"),
    ]
    skills_df = estimate_mix_adjusted_skill(
        report_rows(make_kpi_df(spark, *daily_rows)), iterations=2
    )
    assert values(skills_df, "rep_id", "orders", "skill") == [
        (1, 910, approx(1)),
        (2, 190, approx(1)),
    ]


def test_order_forecast_beats_segment_baseline_on_held_out_weeks(spark, samples):
    predictions = queries.expected_orders_model(
        spark, str(samples / "sf0.01")
    ).collect()
    assert len(predictions) > 1000 and min(
        row.rank_date for row in predictions
    ) == parse_date("2025-01-05")
    baseline_mse = mean_squared_error(predictions, "baseline_orders", "orders")
    assert (
        mean_squared_error(predictions, "predicted_orders", "orders")
        < 0.7 * baseline_mse
    )


def test_order_forecast_has_no_target_leakage(spark):
    def run_forecast(orders):
        kpi_df = make_kpi_df(
            spark,
            kpi_row(1, "2024-03-05", calls=100, orders=10),
            kpi_row(2, "2024-03-05", calls=100, orders=-3),
            kpi_row(1, "2024-03-12", calls=100, orders=orders),
            kpi_row(1, "2024-03-12", calls=100, orders=orders, segment="Unseen"),
            kpi_row(3, "2024-03-12", calls=100, orders=orders),
        )
        forecast_df = forecasts.forecast_orders(
            report_rows(kpi_df), parse_date("2024-03-10")
        )
        return values(
            forecast_df, "segment", "rep_id", "baseline_orders", "predicted_orders"
        )

    expected = [("Coding", 1, 5, approx(8)), ("Coding", 3, 5, 5), ("Unseen", 1, 0, 0)]
    assert run_forecast(orders=0) == run_forecast(orders=50) == expected


@pytest.fixture(scope="module")
def rank_forecast(spark, samples):
    rows = queries.upper_rank_forecast(spark, str(samples / "sf0.01")).collect()
    return {tuple(row[:4]): row for row in rows}


def test_rank_forecast_beats_per_rank_baseline_on_held_out_snapshots(rank_forecast):
    labelled_rows = [row for row in rank_forecast.values() if row.is_upper is not None]
    assert len(labelled_rows) > 1000 and all(
        0 <= row.probability <= 1 for row in rank_forecast.values()
    )
    baseline_mse = mean_squared_error(labelled_rows, "baseline_probability", "is_upper")
    assert (
        mean_squared_error(labelled_rows, "probability", "is_upper")
        < 0.9 * baseline_mse
    )


def test_rank_forecast_labels_and_base_rates_match_reference(samples, rank_forecast):
    ranks = {
        tuple(row[column] for column in RANK_KEY): row["rank_calls"]
        for row in get_reference_rows(samples / "sf0.01", "segment_ranks")
        if row["rank_calls"] > 0
    }
    horizon = timedelta(weeks=4)
    labels = {
        key: int(ranks.get((key[0] + horizon, *key[1:]), 0) >= 3) for key in ranks
    }
    training_labels = defaultdict(list)
    for key, rank in ranks.items():
        if key[0] <= parse_date("2024-03-17"):
            training_labels[rank].append(labels[key])
    base_rates = {
        rank: np.mean(rank_labels) for rank, rank_labels in training_labels.items()
    }

    assert set(rank_forecast) == {
        key for key in ranks if key[0] >= parse_date("2024-04-14")
    }
    for key, row in rank_forecast.items():
        assert row.is_upper == (
            labels[key] if key[0] <= parse_date("2024-05-26") else None
        )
        assert row.baseline_probability == approx(base_rates[ranks[key]])


def test_rank_forecast_does_not_use_future_data(spark, samples, rank_forecast):
    inputs = Warehouse.from_parquet(spark, str(samples / "sf0.01"))
    truncated_inputs = inputs.map_facts(
        lambda df: df.where("activity_ts < TIMESTAMP_NTZ '2024-04-15'")
    )
    sundays = [
        sunday
        for sunday in DEFAULT_PERIOD.sundays
        if sunday <= parse_date("2024-04-14")
    ]
    rows = forecasts.predict_upper_rank_probability(
        truncated_inputs, sundays, parse_date("2024-03-17")
    ).collect()
    assert rows
    for row in rows:
        assert row.probability == approx(
            rank_forecast[tuple(row[:4])].probability, abs=1e-6
        )


def test_rank_forecast_defaults_to_fifty_percent_without_training_data(spark):
    inputs = warehouse(spark, fact_calls=facts(1, "2024-06-20"))
    forecast_df = forecasts.predict_upper_rank_probability(
        inputs, DEFAULT_PERIOD.sundays, parse_date("2024-03-17")
    )
    assert values(forecast_df, "is_upper", "probability") == [(None, 0.5)]


def test_rank_forecast_runs_in_session_with_observed_metrics(spark, odd_folder):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    forecast_df = queries.upper_rank_forecast(spark, odd_folder)
    probabilities = values(forecast_df, "probability", "baseline_probability")
    assert all(0 < predicted < 1 for predicted, _ in probabilities)
    assert any(predicted != baseline for predicted, baseline in probabilities)


def test_rank_forecast_fits_on_small_training_set(spark):
    calls = [
        c
        for rep in (1, 2)
        for day in ("2024-03-01", "2024-04-10")
        for c in facts(rep, day)
    ]
    inputs = warehouse(spark, fact_calls=calls)
    rows = forecasts.predict_upper_rank_probability(
        inputs, DEFAULT_PERIOD.sundays, parse_date("2024-03-17")
    ).collect()
    assert {row.baseline_probability for row in rows} == {0, 1}
    assert all(0 < row.probability < 1 for row in rows)


def test_style_clusters_are_compact_on_standardised_features(spark, samples):
    reps_pdf = queries.rep_profile_clusters(spark, str(samples / "sf0.01")).toPandas()
    features = reps_pdf.groupby("segment")[list(STYLE_FEATURES)]
    points = features.transform(lambda x: (x - x.mean()) / x.std(ddof=0)).fillna(0)
    centroids = points.groupby(reps_pdf.cluster_no).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    cluster_indices = reps_pdf.cluster_no.to_numpy() - 1

    assert len(reps_pdf) >= 50 and list(centroids.index) == [1, 2, 3, 4]
    assert np.mean(squared_distances.argmin(axis=1) == cluster_indices) >= 0.98
    assert (
        squared_distances[np.arange(len(reps_pdf)), cluster_indices].sum()
        < 0.6 * (points**2).to_numpy().sum()
    )


def test_zero_variance_features_produce_single_cluster(spark):
    daily_rows = [
        kpi_row(rep, calls=1000, contacted=300, orders=7, revenue="0.10")
        for rep in range(7)
    ]
    styles_df = cluster_selling_styles(
        report_rows(
            make_kpi_df(spark, *daily_rows, kpi_row(9, calls=1000, contacted=300))
        )
    )
    assert values(styles_df.groupBy("cluster_no").count()) == [(1, 7)]
