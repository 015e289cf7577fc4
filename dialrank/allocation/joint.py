"""Compute per-rep call targets that jointly satisfy the bucket shares, rank limits and rep cap.

Enforcing one constraint in isolation can violate another, so all are solved together. The solution
is the plan closest to the current allocation, minimizing the sum of ``(target - calls)**2 / calls``.

A *cell* is the set of reps with the same bucket and rank. In the optimal plan, calls within a cell
are scaled by a common factor, except where the rep cap binds. A 15% cap can bind for at most six
reps, who have the most calls in their cells. Spark therefore reduces a segment of any size to each
cell's totals and top six reps, both map-side. Each segment is then solved exactly in its own task,
and the scale factors are joined back to the reps. This needs no approximation and avoids rescanning
the reps on each solver iteration.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import cached_property, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.allocation.buckets import TARGET_SHARES
from dialrank.allocation.ranks import aggregate_all_call_ranks, with_cap_exemption
from dialrank.allocation.reps import is_top_performer
from dialrank.config import (
    EXEMPT_LIFT_PERCENT,
    RANK_CAP_PERCENT,
    RANK_FLOOR_PERCENT,
    RANKS,
    REP_CAP_PERCENT,
)
from dialrank.functions.exact import to_exact_fraction
from dialrank.functions.measures import sum_measures
from dialrank.operators.groups import top_per_group
from dialrank.operators.joins import union_by_name
from dialrank.operators.projection import AT_LEAST, AT_MOST, Constraint, project
from dialrank.operators.tasks import Columns, map_groups
from dialrank.sources.scratch import materialize

_CELL_KEY = ["segment_key", "bucket_name", "rank_calls"]
_SOLUTION_SCHEMA = """segment_key long, feasible boolean, share_miss double, rep_cap double,
    cells array<struct<bucket_name: string, rank_calls: int, factor: double>>,
    limits array<struct<
        limit_name: string, limit_share: double, call_share: double, target_share: double,
        status: string>>"""


@dataclass(frozen=True)
class AllocationRules:
    """Limits as percentages of a segment's calls, and the lift percentage for a cap exemption.

    Floors and caps are hard constraints. With ``flexible_shares``, bucket shares are soft
    constraints: if a segment cannot meet them, its plan minimizes the maximum deviation of any
    bucket from its target share.
    """

    bucket_shares: Mapping[str, float] = field(default_factory=TARGET_SHARES.copy)
    rank_floor: float = RANK_FLOOR_PERCENT
    rank_cap: float = RANK_CAP_PERCENT
    rep_cap: float = REP_CAP_PERCENT
    exempt_lift: float = EXEMPT_LIFT_PERCENT
    flexible_shares: bool = False

    def __post_init__(self) -> None:
        shares = [to_exact_fraction(share) for share in self.bucket_shares.values()]
        if sum(shares) != 1 or min(shares) < 0:
            raise ValueError(
                "the buckets' shares must add up to 100, and none may be negative"
            )
        if not 1 <= self.rep_cap <= 100:
            raise ValueError("the rep cap must be from 1 to 100 percent")


class JointPlan:
    """Allocation plan for the ``assign_buckets`` rows that have calls. Their total is the budget."""

    def __init__(
        self, buckets: DataFrame, rules: AllocationRules = AllocationRules()
    ) -> None:
        is_exempt = is_top_performer(rules.exempt_lift).alias("is_exempt")
        active_reps = buckets.filter("calls > 0").select(
            *_CELL_KEY, "rep_id", "calls", "revenue", is_exempt
        )
        self._reps = materialize(active_reps)
        self._rules = rules

    def targets(self) -> DataFrame:
        """Return each rep's unrounded ``target_calls``, or null if the segment is not ``feasible``.

        ``share_miss`` is the segment's maximum bucket share deviation, in percentage points.
        """
        cells = self._solutions.drop("limits").select("*", F.inline("cells"))
        cap = F.when(~F.col("is_exempt"), F.col("rep_cap"))
        target_calls = F.when(
            F.col("feasible"), F.least(F.col("calls") * F.col("factor"), cap)
        )
        rep_targets = self._reps.join(cells, _CELL_KEY).withColumn(
            "target_calls", target_calls
        )
        return rep_targets.select(
            "segment_key",
            "rep_id",
            *_CELL_KEY[1:],
            "calls",
            "feasible",
            "target_calls",
            "share_miss",
        )

    def limits(self) -> DataFrame:
        """Return each segment's constraints with current and planned shares, to explain the plan.

        ``status`` is ``reached`` for a binding constraint, ``missed`` for a relaxed flexible share,
        and ``slack`` otherwise. In an infeasible segment, it is ``conflict`` for a set of
        constraints that cannot be satisfied together, and ``open`` for the rest. Rep caps are
        listed only if they are binding or in conflict.
        """
        return self._solutions.select("segment_key", "feasible", F.inline("limits"))

    @cached_property
    def _solutions(self) -> DataFrame:
        cell_totals = self._reps.groupBy(*_CELL_KEY).agg(
            *sum_measures("calls", "revenue")
        )
        rank_totals = aggregate_all_call_ranks(
            cell_totals.withColumnRenamed("segment_key", "segment")
        )
        exemptions = with_cap_exemption(
            rank_totals, self._rules.exempt_lift
        ).selectExpr("segment AS segment_key", "rank_calls", "is_exempt")
        non_exempt_reps = self._reps.filter("NOT is_exempt")
        max_capped_reps = 1 // to_exact_fraction(self._rules.rep_cap)
        top_reps = top_per_group(
            non_exempt_reps, _CELL_KEY, [F.desc("calls"), "rep_id"], max_capped_reps
        )
        summary = union_by_name(
            [
                cell_totals.join(exemptions, ["segment_key", "rank_calls"], "left"),
                top_reps,
            ]
        )
        solve = partial(_solve_segment, rules=self._rules)
        return materialize(
            map_groups(summary, ["segment_key"], solve, _SOLUTION_SCHEMA)
        )


class _AllocationUnit(NamedTuple):
    """One of a cell's top reps by calls, or all its remaining reps combined if ``rep_id`` is None."""

    bucket_name: str
    rank_calls: int
    rep_id: int | None
    calls: int


def _solve_segment(summary: pa.Table, rules: AllocationRules) -> Columns:
    rows = summary.sort_by(
        [(column, "ascending") for column in _AllocationUnit._fields]
    ).to_pylist()
    units = list(
        _parts(
            [_AllocationUnit(*map(row.get, _AllocationUnit._fields)) for row in rows]
        )
    )
    calls = [unit.calls for unit in units]
    budget = sum(calls)
    exempt_ranks = {row["rank_calls"] for row in rows if row["is_exempt"]}
    group_constraints = _build_group_constraints(units, rules, exempt_ranks)
    rep_constraints = _build_rep_constraints(units, rules)
    targets, max_deviation, conflicts = project(
        calls,
        [
            *group_constraints,
            *rep_constraints,
            *_build_nonnegativity_constraints(units),
        ],
    )

    def to_percent(amount: Fraction | None) -> float | None:
        return None if amount is None else float(100 * amount / budget)

    factors: dict[tuple[str, int], Fraction] = {}
    for unit, target in zip(units, targets or calls):
        factors[unit[:2]] = max(
            factors.get(unit[:2], Fraction()), Fraction(target, unit.calls)
        )

    limits = {}
    for constraint in [*group_constraints, *rep_constraints]:
        status = _get_constraint_status(constraint, targets, conflicts)
        if constraint in group_constraints or status in ("conflict", "reached"):
            amounts = (
                constraint.bound,
                constraint.total(calls),
                targets and constraint.total(targets),
            )
            limits[constraint.name] = constraint.name, *map(to_percent, amounts), status
    return {
        "segment_key": [rows[0]["segment_key"]],
        "feasible": [targets is not None],
        "share_miss": [to_percent(max_deviation)],
        "rep_cap": [float(budget * to_exact_fraction(rules.rep_cap))],
        "cells": [[(*cell, float(factor)) for cell, factor in factors.items()]],
        "limits": [list(limits.values())],
    }


def _get_constraint_status(
    constraint: Constraint,
    targets: Sequence[Fraction] | None,
    conflicts: Sequence[Constraint],
) -> str:
    if targets is None:
        return (
            "conflict"
            if any(constraint.name == other.name for other in conflicts)
            else "open"
        )
    if not constraint.breach(targets):
        return "reached"
    return "missed" if constraint.is_soft else "slack"


def _parts(rows: Sequence[_AllocationUnit]) -> Iterator[_AllocationUnit]:
    """Yield the top reps, then each cell with its top reps' calls subtracted, if any calls remain."""
    top_reps = [row for row in rows if row.rep_id is not None]
    yield from top_reps
    for cell in (row for row in rows if row.rep_id is None):
        if remaining_calls := cell.calls - sum(
            rep.calls for rep in top_reps if rep[:2] == cell[:2]
        ):
            yield cell._replace(calls=remaining_calls)


def _build_constraint(
    units: Sequence[_AllocationUnit],
    name: str,
    side: int,
    share: float,
    **filters: object,
) -> Constraint:
    """Build a constraint bounding the units that match ``filters`` at ``share`` percent of all calls."""
    indices = (
        i for i, unit in enumerate(units) if filters.items() <= unit._asdict().items()
    )
    return Constraint(
        name,
        frozenset(indices),
        side,
        to_exact_fraction(share) * sum(unit.calls for unit in units),
    )


def _build_group_constraints(
    units: Sequence[_AllocationUnit], rules: AllocationRules, exempt_ranks: set[int]
) -> list[Constraint]:
    shares = {**{unit.bucket_name: 0 for unit in units}, **rules.bucket_shares}
    constraints = [
        _build_constraint(units, f"{bucket} share", side, share, bucket_name=bucket)
        for bucket, share in shares.items()
        for side in (AT_LEAST, AT_MOST)
    ]
    if rules.flexible_shares:
        constraints = [constraint._replace(is_soft=True) for constraint in constraints]
        constraints += [
            _build_constraint(units, "budget", side, 100)
            for side in (AT_LEAST, AT_MOST)
        ]
    for rank in sorted({unit.rank_calls for unit in units}.intersection(RANKS)):
        constraints.append(
            _build_constraint(
                units, f"R{rank} floor", AT_LEAST, rules.rank_floor, rank_calls=rank
            )
        )
        if rank not in exempt_ranks:
            constraints.append(
                _build_constraint(
                    units, f"R{rank} cap", AT_MOST, rules.rank_cap, rank_calls=rank
                )
            )
    return constraints


def _build_rep_constraints(
    units: Sequence[_AllocationUnit], rules: AllocationRules
) -> list[Constraint]:
    rep_ids = (unit.rep_id for unit in units if unit.rep_id is not None)
    return [
        _build_constraint(
            units, f"rep {rep_id} cap", AT_MOST, rules.rep_cap, rep_id=rep_id
        )
        for rep_id in rep_ids
    ]


def _build_nonnegativity_constraints(
    units: Sequence[_AllocationUnit],
) -> list[Constraint]:
    """Build one non-negativity constraint per cell.

    Reps in a cell share a scale factor, so a rep's target can be negative only if the cell's is.
    """
    return [
        _build_constraint(
            units, "no negative calls", AT_LEAST, 0, bucket_name=bucket, rank_calls=rank
        )
        for bucket, rank in sorted({unit[:2] for unit in units})
    ]
