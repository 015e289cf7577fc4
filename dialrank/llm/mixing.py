"""Sample a corpus to match target token proportions by source, language and topic simultaneously.

Spark sums tokens per cell (a combination of levels). Iterative proportional fitting (IPF, or
raking) then finds a scaling factor for each level, such that using the product of a cell's factors
as its sampling probability meets all targets. IPF runs only on the aggregated cells, so it does not
shuffle documents and is unaffected by source size.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialrank.functions.measures import zero_if_null
from dialrank.llm.batches import temp_column_name, uniform
from dialrank.operators.groups import with_group_totals, with_running_totals
from dialrank.operators.joins import join_null_safe, union_by_name
from dialrank.sources.scratch import materialize, materialize_with_cleanup

State = TypeVar("State")

_log = logging.getLogger(__name__)

_TOLERANCE = 1e-9
# Treat targets as infeasible once an iteration's token change is below this fraction of the error.
_MIN_PROGRESS = 1e-4
_MAX_FACTOR = 1e100


class NestedTarget(NamedTuple):
    """Split the budget of each level of the earlier target ``column`` among its child levels.

    A child level's shortfall is redistributed to its siblings, so the parent target stays feasible.
    """

    column: str
    exponent: float


# Either weights keyed by level (as a string), or an exponent applied to the current proportions,
# where 1 leaves them unchanged and 0 makes them uniform.
Target = Mapping[str | None, float] | float | NestedTarget


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan. ``cells`` has ``level_<n>`` for the nth of ``columns``, and a ``probability``.

    ``largest_miss`` is the maximum absolute error between a level's expected and target tokens, as
    a fraction of the budget. It is near 0 unless the targets require more tokens than are available.
    """

    columns: Sequence[str]
    cells: DataFrame
    largest_miss: float


def plan_mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    budget_share: float = 0.5,
    tokens: str = "n_tokens",
    max_local_cells: int = 1_000_000,
) -> MixPlan:
    """Fit per-cell sampling probabilities to ``targets``, which are keyed by column name.

    The token budget is ``budget_share`` of all tokens. Null is treated as a regular level. Levels
    omitted from explicit weights get no tokens, and weights are renormalized over the levels present
    in the corpus. Null or negative token counts are treated as 0, duplicate rows are each counted,
    and empty input gives no cells. Documents are never upsampled, so a level smaller than its target
    is included in full. IPF stops when it converges or stalls; unmet targets are logged.

    With up to ``max_local_cells`` cells, IPF runs on the driver and the result is broadcast.
    Otherwise it runs in Spark, with the same result.
    """
    if not targets or not 0 < budget_share <= 1:
        raise ValueError(
            "give at least one target, and a budget share above 0 and at most 1"
        )
    level_cols = {column: f"level_{n}" for n, column in enumerate(targets)}
    token_sum = F.sum(F.greatest(F.col(tokens).cast("long"), F.lit(0))).alias("tokens")
    grouped = docs.groupBy(
        *(
            F.col(c).cast("string").alias(level_col)
            for c, level_col in level_cols.items()
        )
    )
    cells = materialize(grouped.agg(token_sum).filter("tokens > 0"))
    n_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    budget = budget_share * (total_tokens or 0)
    for column, target in targets.items():
        if isinstance(target, NestedTarget):
            token_targets = _compute_nested_token_targets(
                cells, level_cols[column], level_cols[target.column], target.exponent
            )
        else:
            token_targets = _compute_token_targets(
                cells, level_cols[column], target, budget
            )
        cells = join_null_safe(cells, materialize(token_targets), [level_cols[column]])

    if n_cells <= max_local_cells:
        table = cells.toArrow().sort_by(
            [(level_col, "ascending") for level_col in level_cols.values()]
        )
        factors, max_error = _settled(
            _run_ipf_local(table, list(level_cols.values())), budget
        )
        table = table.append_column("factor", pa.array(factors))
        fitted_cells = F.broadcast(docs.sparkSession.createDataFrame(table))
    else:
        fitted_cells, max_error = _settled(
            _run_ipf_spark(cells, list(level_cols.values())), budget
        )
    if max_error > _TOLERANCE:
        _log.warning("the mix misses a target by %.2g%% of its budget", 100 * max_error)
    probability = F.least("factor", F.lit(1.0)).alias("probability")
    return MixPlan(
        tuple(targets),
        fitted_cells.select(*level_cols.values(), probability),
        max_error,
    )


def sample_mix(
    docs: DataFrame,
    plan: MixPlan,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add each row's sampling ``probability`` from the plan, and a ``selected`` flag.

    Sampling hashes the seed and ``key_cols``, so it is deterministic across retries and reruns, and
    duplicate rows get the same result. Rows whose cell is not in the plan have probability 0. Empty
    input gives empty output, and existing columns with the same names are overwritten.
    """
    cells = plan.cells.toDF(*(temp_column_name() for _ in plan.cells.columns))
    *level_cols, cell_probability = map(F.col, cells.columns)
    join_condition = [
        F.col(c).cast("string").eqNullSafe(level_col)
        for c, level_col in zip(plan.columns, level_cols)
    ]
    probability = F.coalesce(cell_probability, F.lit(0.0))
    output_cols = {
        "probability": probability,
        "selected": uniform(F.lit(seed), *key_cols) < probability,
    }
    return (
        docs.join(cells, join_condition, "left")
        .withColumns(output_cols)
        .drop(*cells.columns)
    )


def _compute_token_targets(
    cells: DataFrame, level_col: str, target: Target, budget: float
) -> DataFrame:
    """Allocate the token budget across levels in proportion to their weights."""
    level_totals = cells.groupBy(level_col).agg(F.sum("tokens").alias("tokens"))
    weights = level_totals.withColumn("weight", _target_weight(level_col, target))
    total_weight = weights.agg(F.sum("weight")).scalar()
    weight_error = F.raise_error("weights must be positive for a level in use")
    share = F.when(total_weight > 0, F.col("weight") / total_weight).otherwise(
        weight_error
    )
    return weights.select(level_col, (budget * share).alias(f"{level_col}_wanted"))


def _compute_nested_token_targets(
    cells: DataFrame, level_col: str, parent_col: str, exponent: float
) -> DataFrame:
    """Allocate each parent's token budget across its child levels by weighted water-filling.

    Levels are capped at their available tokens, and the rest share one rate per unit of weight.
    """
    level_totals = cells.groupBy(level_col).agg(
        F.max(parent_col).alias("parent"),
        F.max(f"{parent_col}_wanted").alias("pot"),
        F.sum("tokens").alias("tokens"),
        F.pow(F.sum("tokens"), exponent).alias("weight"),
    )
    order = [F.expr("weight / tokens"), level_col]
    running_totals = with_running_totals(
        materialize(level_totals), ["parent"], order, ["tokens", "weight"]
    )
    rate = F.expr("max((pot - (total_tokens - running_tokens)) / running_weight)")
    level_rates = with_group_totals(running_totals, ["parent"], {"rate": rate})
    return level_rates.selectExpr(
        level_col, f"least(tokens, rate * weight) AS {level_col}_wanted"
    )


def _target_weight(level_col: str, target: Target) -> Column:
    if not isinstance(target, Mapping):
        return F.pow("tokens", target)
    if not all(0 <= weight < float("inf") for weight in target.values()):
        raise ValueError("weights must be finite and not negative")
    weights = {
        str(level): float(weight)
        for level, weight in target.items()
        if level is not None
    }
    weight_map = F.create_map(
        *(F.lit(part) for entry in weights.items() for part in entry)
    )
    level_weight = zero_if_null(
        weight_map.cast("map<string, double>")[F.col(level_col)]
    )
    return F.when(F.isnull(level_col), float(target.get(None, 0))).otherwise(
        level_weight
    )


def _settled(
    iterations: Iterator[tuple[State, float, float]], budget: float
) -> tuple[State, float]:
    """Iterate until IPF converges or stalls. Each iteration yields (state, max error, token change)."""
    while True:
        state, max_error, token_delta = next(iterations)
        if max_error <= _TOLERANCE * budget or token_delta <= _MIN_PROGRESS * max_error:
            return state, max_error / (budget or 1)


def _run_ipf_local(
    cells: pa.Table, level_cols: Sequence[str]
) -> Iterator[tuple[np.ndarray, float, float]]:
    """Run IPF in memory, yielding the factors, maximum error and token change per iteration.

    A cell is capped at its available tokens, so its factor may exceed 1 while other cells compensate.
    """
    encoded = (
        cells[level_col].combine_chunks().dictionary_encode("encode")
        for level_col in level_cols
    )
    marginals = [
        (codes.indices.to_numpy(), cells[f"{level_col}_wanted"].to_numpy())
        for level_col, codes in zip(level_cols, encoded)
    ]
    token_counts, factors = cells["tokens"].to_numpy(), np.ones(len(cells))

    def compute_expected_tokens(codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, token_counts * np.minimum(factors, 1))[codes]

    while True:
        prev_probabilities = np.minimum(factors, 1)
        for codes, targets in marginals:
            expected = compute_expected_tokens(codes)
            ratios = np.divide(
                targets, expected, out=np.zeros(len(expected)), where=expected > 0
            )
            factors = np.minimum(factors * ratios, _MAX_FACTOR)
        max_error = max(
            np.abs(compute_expected_tokens(codes) - targets).max(initial=0)
            for codes, targets in marginals
        )
        yield factors, float(max_error), token_counts @ np.abs(
            np.minimum(factors, 1) - prev_probabilities
        )


def _run_ipf_spark(
    cells: DataFrame, level_cols: Sequence[str]
) -> Iterator[tuple[DataFrame, float, float]]:
    """Run the same iterations as ``_run_ipf_local``, with an aggregation and a join per marginal."""
    expected_tokens = F.expr("sum(tokens * least(factor, 1)) AS got")

    def update_factors(cells: DataFrame) -> DataFrame:
        cells = cells.withColumn("before", F.least("factor", F.lit(1)))
        for level_col in level_cols:
            factor_expr = f"least(factor * coalesce(try_divide({level_col}_wanted, got), 0), {_MAX_FACTOR})"
            cells = join_null_safe(
                cells,
                materialize(cells.groupBy(level_col).agg(expected_tokens)),
                [level_col],
            )
            cells = cells.withColumn("factor", F.expr(factor_expr)).drop("got")
        return cells

    cells = cells.withColumn("factor", F.lit(1.0))
    while True:
        cells = materialize_with_cleanup(
            cells.sparkSession, partial(update_factors, cells)
        )
        marginals = union_by_name(
            cells.groupBy(level_col).agg(
                expected_tokens, F.max(f"{level_col}_wanted").alias("wanted")
            )
            for level_col in level_cols
        )
        max_error = marginals.selectExpr("max(abs(got - wanted))").scalar()
        token_delta = F.expr("sum(tokens * abs(least(factor, 1) - before))")
        yield cells, *cells.agg(token_delta).select(max_error, "*").first()
