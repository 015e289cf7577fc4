"""Exact weighted quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.operators.groups import with_running_totals
from dialrank.operators.joins import fan_out


def weighted_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return ``n_rows``, ``total_weight`` and ``value_col`` for each group and ``percentile_no``.

    Quantiles are not interpolated: each is the group's smallest value whose cumulative weight
    reaches the percentile's share of the total. Weights must be positive integers. Equal values are
    aggregated on the map side and running totals are computed per partition, so no group has to fit
    in a single task.
    """
    histogram_df = df.groupBy(*group_cols, value_col).agg(
        F.sum(weight_col).alias("weight"), F.count("*").alias("n_rows")
    )
    cumulative_df = with_running_totals(
        histogram_df, group_cols, [value_col], ["weight"]
    )
    reaches_percentile = {
        p: F.col("running_weight") * 100 >= F.col("total_weight") * p
        for p in percentiles
    }
    quantiles_df = cumulative_df.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("weight").alias("total_weight"),
        *(
            F.min(F.when(reaches_percentile[p], F.col(value_col))).alias(f"p{p}")
            for p in percentiles
        ),
    )
    unpivoted_df = fan_out(
        quantiles_df,
        ({"percentile_no": p, value_col: F.col(f"p{p}")} for p in percentiles),
    )
    return unpivoted_df.select(
        *group_cols, "percentile_no", "n_rows", "total_weight", value_col
    )
