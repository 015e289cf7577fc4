"""A distributed stratified permutation test that supports strata too large for a single task.

Each permutation reassigns treatment within a stratum. Strata are split into blocks, and the number
of treated units per block is hypergeometric, sampled by repeatedly bisecting the stratum with seeds
shared by all its blocks. Each block then samples that many of its own units. All permutations are
therefore equally likely, while each block is processed independently and emits only one sum per
draw.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.operators.groups import with_running_totals
from dialrank.operators.joins import join_null_safe
from dialrank.operators.tasks import Columns, map_groups
from dialrank.sources.scratch import materialize

DRAWS = 19_999

_FIXED_POINT_SCALE = f"{10**24}BD"


def run_permutation_test(
    units_df: DataFrame,
    trial: Sequence[str],
    stratum_cols: Sequence[str],
    unit_col: str,
    draws: int = DRAWS,
    seed: int = 0,
    block_size: int = 4096,
) -> DataFrame:
    """Compute ``effect``, ``chance_sd`` and ``p_value`` per trial with both arms in some stratum.

    ``units_df`` has one row per trial and ``unit_col``, with a non-null ``is_treated`` flag and a
    non-null ``outcome`` of at most two decimal places. The effect is the treatment mean minus the
    control mean, averaged over strata with weights ``e * c / (e + c)`` for arm sizes ``e``, ``c``.

    ``chance_sd`` is the effect's exact standard deviation over all permutations that preserve those
    sizes. ``p_value`` is two-sided, computed over the observed assignment and ``draws`` random
    permutations; its standard error is at most ``0.5 / sqrt(draws)``. Ties count as extreme and are
    detected in integer cents. The p-value is deterministic for a seed, regardless of partitioning.
    """
    if min(draws, block_size) < 1:
        raise ValueError("draws and block_size must be positive")
    stratum_keys = [*trial, *stratum_cols]
    encoded_df = units_df.selectExpr(
        *stratum_keys,
        unit_col,
        "1 AS n",
        "int(is_treated) AS e",
        "bigint(outcome * 100) AS cents",
    )
    indexed_df = with_running_totals(encoded_df, stratum_keys, [unit_col], ["n", "e"])
    indexed_df = materialize(indexed_df.filter("total_e BETWEEN 1 AND total_n - 1"))
    observed_stats = materialize(
        _compute_observed_stats(indexed_df, trial, stratum_keys)
    )

    blocks = indexed_df.withColumns(
        {
            "block": F.expr(f"(running_n - 1) div {block_size:d}"),
            "seed": F.shiftrightunsigned(F.xxhash64(F.lit(seed), *stratum_keys), 1),
        }
    )
    permute_block = partial(
        _compute_permuted_sums, trial=trial, draws=draws, block_size=block_size
    )
    schema = f"{indexed_df.select(*trial).schema.toDDL()}, sums array<long>"
    permuted_sums = (
        map_groups(blocks, [*stratum_keys, "block"], permute_block, schema)
        .select(*trial, F.posexplode("sums").alias("draw", "cents"))
        .groupBy(*trial, "draw")
        .agg(F.sum("cents").alias("cents"))
    )
    n_extreme = F.count_if(F.expr("cents <= low_tail OR cents >= high_tail"))
    return (
        join_null_safe(permuted_sums, observed_stats, trial)
        .groupBy(*trial, "effect", "chance_sd")
        .agg(((n_extreme + 1) / (draws + 1)).alias("p_value"))
    )


def _compute_observed_stats(
    df: DataFrame, trial: Sequence[str], stratum_keys: Sequence[str]
) -> DataFrame:
    """Compute each trial's effect, standard deviation under the null, and tail thresholds.

    The effect is the treated sum minus its mean over all permutations, divided by the total weight.
    One tail starts at the observed treated sum, and the other at its reflection about that mean.
    """
    stratum_stats = df.groupBy(*stratum_keys).agg(
        F.count("*").alias("n"),
        F.sum("e").alias("e"),
        F.expr("CAST(sum(cents) AS DECIMAL(38, 0))").alias("everyone"),
        F.expr("CAST(sum(e * cents) AS DECIMAL(38, 0))").alias("treated"),
        F.var_pop("cents").alias("variance"),
    )
    agg_exprs = {
        "weight": "sum(e * (n - e) / n)",
        "excess": "sum(double(n * treated - e * everyone) / n)",
        "variance": "sum(variance * e * (n - e) / (n - 1))",
        "actual": "bigint(sum(treated))",
        # Twice the mean, split into integer cents and a fixed-point remainder with 24 decimals.
        "whole": "sum(2 * e * everyone div n)",
        "rest": f"round(sum(2 * e * everyone % n * {_FIXED_POINT_SCALE} / n))",
    }
    return (
        stratum_stats.groupBy(*trial)
        .agg(*(F.expr(sql).alias(name) for name, sql in agg_exprs.items()))
        .selectExpr("*", f"pmod(rest, {_FIXED_POINT_SCALE}) AS fraction")
        .selectExpr(
            "*",
            f"whole + (rest - fraction) div {_FIXED_POINT_SCALE} - actual AS mirror",
        )
        .selectExpr(
            *trial,
            "excess / weight / 100 AS effect",
            "sqrt(variance) / weight / 100 AS chance_sd",
            "least(actual, mirror) AS low_tail",
            "greatest(actual, mirror + int(fraction > 0)) AS high_tail",
        )
    )


def _compute_permuted_sums(
    block: pa.Table, trial: Sequence[str], draws: int, block_size: int
) -> Columns:
    """Sum the outcomes of the block's treated units for each random permutation."""
    first_row = block.slice(0, 1).to_pylist()[0]
    cents = block.sort_by("running_n")["cents"].to_numpy()
    n_to_sample = np.full(draws, first_row["total_e"])
    start = 0
    stop = first_row["total_n"]
    rng = np.random.default_rng([first_row["seed"], start, stop])
    while stop - start > block_size:
        middle = start + ((stop - start - 1) // block_size + 1) // 2 * block_size
        n_lower_half = rng.hypergeometric(middle - start, stop - middle, n_to_sample)
        if first_row["block"] * block_size < middle:
            n_to_sample, stop = n_lower_half, middle
        else:
            n_to_sample = n_to_sample - n_lower_half
            start = middle
        rng = np.random.default_rng([first_row["seed"], start, stop])

    sums = np.zeros(draws, np.int64)
    for i, outcome in enumerate(cents):
        is_treated = rng.random(draws) * (len(cents) - i) < n_to_sample
        sums += is_treated * outcome
        n_to_sample -= is_treated
    return {key: [first_row[key]] for key in trial} | {"sums": [sums]}
