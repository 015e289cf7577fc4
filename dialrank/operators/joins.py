"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_exists_flag(
    df: DataFrame, key: str, dimension_df: DataFrame, flag_col: str
) -> DataFrame:
    """Flag whether ``key`` exists in the first column of ``dimension_df``, which must be unique."""
    lookup_df = dimension_df.select(F.col(dimension_df.columns[0]).alias(flag_col))
    return df.join(lookup_df, F.col(key) == F.col(flag_col), "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def with_exists_flag_skewed(
    df: DataFrame,
    key: str,
    dimension_df: DataFrame,
    flag_col: str,
    hot_keys_df: DataFrame,
) -> DataFrame:
    """Apply ``with_exists_flag`` to a skewed integer join key.

    ``hot_keys_df`` has one row per hot key, with its flag, and must be small enough to broadcast.
    Rows with a hot or null key are joined to ``dimension_df`` on a hash of the whole row instead,
    so that they are spread over all tasks if that join needs a shuffle.
    """
    hot_flags_df = F.broadcast(hot_keys_df.toDF("_frequent", "_settled"))
    flagged_df = df.join(hot_flags_df, F.col(key) == F.col("_frequent"), "left")
    known_flag = F.when(F.isnull(key), False).otherwise(F.col("_settled"))
    join_key = F.when(known_flag.isNull(), F.col(key)).otherwise(
        F.xxhash64(*df.columns)
    )
    joined_df = with_exists_flag(
        flagged_df.withColumn("_probe", join_key), "_probe", dimension_df, flag_col
    )
    return joined_df.select(
        *df.columns, F.coalesce(known_flag, flag_col).alias(flag_col)
    )


def is_frequent(keys_df: DataFrame, count_col: str, max_keys: int) -> Column:
    """Return a filter for keys above ``1 / max_keys`` of the total count; at most ``max_keys`` match."""
    return (
        F.col(count_col) > (keys_df.agg(F.sum(count_col)).first()[0] or 0) // max_keys
    )


def join_skewed(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    count_col: str,
    max_broadcast_keys: int = 10_000,
) -> DataFrame:
    """Inner join to ``keys_df``, which has one row per ``key`` and its row count in ``count_col``.

    Hot keys are broadcast, so their rows are not shuffled. The remaining keys are too rare to skew
    a shuffle. Both inputs are read twice and should be materialized.
    """
    is_hot = is_frequent(keys_df, count_col, max_broadcast_keys)
    hot_keys_df = F.broadcast(keys_df.filter(is_hot))
    non_skewed_df = df.join(hot_keys_df, key, "anti").join(keys_df.filter(~is_hot), key)
    return df.join(hot_keys_df, key).unionByName(non_skewed_df)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fan_out(
    df: DataFrame, variants: Iterable[dict[str, Column | str | int]]
) -> DataFrame:
    """Repeat every row once per variant, with the variant's columns or constants added.

    Unlike a union of one projection per variant, this reads ``df`` once.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return df.select("*", F.inline(F.array(*structs)))
