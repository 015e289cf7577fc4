"""Totals, running totals, medians and top-k rows for groups of any size.

A window function processes each group in a single task. A group here is typically all reps of a
segment, which grows with the data and may hold a third of it, so these operators never sort a whole
group in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dialrank.functions import ColumnOrName
from dialrank.operators.joins import join_null_safe
from dialrank.sources.scratch import materialize


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition and locally sort by ``key``. Intended for data aggregated to a few rows per key.

    Later aggregations on that key need no shuffle, however much the rows fan out, and the
    aggregation buffers being updated stay in the CPU cache.
    """
    return df.repartition(key).sortWithinPartitions(key)


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add aggregates over each row's group, such as ``{"segment_calls": F.sum("calls")}``.

    Groups are aggregated on the map side and joined back.
    """
    df = materialize(df)
    totals_df = df.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_null_safe(df, materialize(totals_df), group_cols, "left")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``running_<value>`` and the group total ``total_<value>``.

    ``order_by`` must uniquely order the rows of a group, and ``value_cols`` must not contain nulls.

    Groups are range-partitioned, which balances the partitions regardless of skew in the groups or
    values. Each partition is summed independently, then offset by the group's total in the
    preceding partitions.
    """
    # Range boundaries come from a random sample, so materialize the result before reading it twice.
    partition_cols = [*group_cols, "_piece"]
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_piece", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    offsets_df = _partition_offsets(partitioned_df, group_cols, value_cols)
    running_window, _ = _running_and_total_windows(partition_cols, order_by)
    running_totals = {
        f"running_{c}": F.col(f"_before_{c}") + F.sum(c).over(running_window)
        for c in value_cols
    }
    return (
        join_null_safe(partitioned_df, offsets_df, partition_cols, "left")
        .withColumns(running_totals)
        .drop("_piece", *(f"_before_{c}" for c in value_cols))
    )


def _running_and_total_windows(
    group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> tuple[WindowSpec, WindowSpec]:
    """Return running and whole-group windows. They share an ordering, so they run in one pass."""
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return (
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )


def _partition_offsets(
    partitioned_df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return offsets and group totals, with at most one row per group and shuffle partition."""
    running_window, total_window = _running_and_total_windows(group_cols, ["_piece"])
    subtotals_df = partitioned_df.groupBy(*group_cols, "_piece").agg(
        *(F.sum(c).alias(c) for c in value_cols)
    )
    return subtotals_df.select(
        *group_cols,
        "_piece",
        *(
            (F.sum(c).over(running_window) - F.col(c)).alias(f"_before_{c}")
            for c in value_cols
        ),
        *(F.sum(c).over(total_window).alias(f"total_{c}") for c in value_cols),
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per group with the median of its non-null values.

    Spark's built-in ``median`` collects a group's distinct values in one task's memory. This finds
    the middle one or two values from cumulative counts over a histogram.
    """
    histogram_df = (
        df.dropna(subset=[value_col])
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("n"))
    )
    cumulative_df = with_running_totals(histogram_df, group_cols, [value_col], ["n"])
    middle_df = cumulative_df.filter(
        "2 * running_n >= total_n AND 2 * (running_n - n) <= total_n"
    )
    return middle_df.groupBy(*group_cols).agg(F.avg(value_col).alias(output_col))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the
    limit in every map task before the shuffle, so the size of the group does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
