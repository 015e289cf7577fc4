"""Weighted least-squares projection of amounts onto overlapping sum constraints.

Uses the dual active-set method (Goldfarb and Idnani, 1983). Starting from the initial amounts, it
raises the Lagrange multiplier of one violated constraint at a time while keeping the active
constraints satisfied. It uses exact rational arithmetic, so it terminates in a few steps and does
not lose a barely feasible solution to rounding. It is intended for the few dozen amounts left after
Spark has aggregated a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import inf
from typing import NamedTuple

AT_LEAST, AT_MOST = 1, -1


class Constraint(NamedTuple):
    """The amounts at the indices ``members`` must sum to ``AT_LEAST`` or ``AT_MOST`` the bound.

    A constraint with ``is_soft`` set may be relaxed if the problem is otherwise infeasible.
    """

    name: str
    members: frozenset[int]
    side: int
    bound: Fraction
    is_soft: bool = False

    def total(self, amounts: Sequence[Fraction | int]) -> Fraction:
        return sum((amounts[member] for member in self.members), Fraction())

    def breach(self, amounts: Sequence[Fraction]) -> Fraction:
        return self.side * (self.bound - self.total(amounts))

    def loosened(self, relaxation: Fraction) -> Constraint:
        return self._replace(bound=self.bound - self.side * relaxation * self.is_soft)


class Projection(NamedTuple):
    """The projected ``amounts`` and the relaxation (``leeway``) applied to soft constraints.

    If the problem is infeasible, both are None and ``conflict`` is an irreducible infeasible set:
    its constraints cannot all be satisfied, but can be if any one of them is removed.
    """

    amounts: list[Fraction] | None
    leeway: Fraction | None
    conflict: list[Constraint]


class _Infeasibility(Exception):
    """An infeasibility certificate: constraint weights that cancel the sums but not the bounds."""

    def __init__(self, weights: dict[Constraint, Fraction]) -> None:
        self.weights = weights


def project(initial: Sequence[int], constraints: Sequence[Constraint]) -> Projection:
    """Minimise the sum of ``(amount - initial)**2 / initial`` subject to ``constraints``.

    The initial amounts must be positive. All soft constraints are relaxed by the same minimal
    amount: each infeasibility certificate gives a lower bound on the further relaxation needed.
    """
    relaxation = Fraction()
    while True:
        try:
            amounts = _solve_dual_ascent(
                initial, [c.loosened(relaxation) for c in constraints]
            )
            return Projection(amounts, relaxation, [])
        except _Infeasibility as certificate:
            weights = certificate.weights.items()
            if not (soft_weight := sum(weight for c, weight in weights if c.is_soft)):
                return Projection(None, None, list(certificate.weights))
            relaxation += (
                sum(weight * c.side * c.bound for c, weight in weights) / soft_weight
            )


def _solve_dual_ascent(
    initial: Sequence[int], constraints: Sequence[Constraint]
) -> list[Fraction]:
    amounts = [Fraction(amount) for amount in initial]
    multipliers: dict[Constraint, Fraction] = {}
    while (violated := max(constraints, key=lambda c: c.breach(amounts))).breach(
        amounts
    ) > 0:
        multiplier = Fraction()
        while (violation := violated.breach(amounts)) > 0:
            decrease_rates = _multiplier_decrease_rates(
                initial, list(multipliers), violated
            )
            dual_direction = [
                (violated, Fraction(1)),
                *((c, -rate) for c, rate in decrease_rates.items()),
            ]
            primal_direction = [
                amount
                * sum(c.side * rate for c, rate in dual_direction if i in c.members)
                for i, amount in enumerate(initial)
            ]
            slope = violated.side * violated.total(primal_direction)
            max_dual_steps = {
                c: multipliers[c] / rate
                for c, rate in decrease_rates.items()
                if rate > 0
            }
            step = min([violation / slope if slope else inf, *max_dual_steps.values()])
            if step == inf:
                raise _Infeasibility({c: rate for c, rate in dual_direction if rate})

            amounts = [
                amount + step * delta
                for amount, delta in zip(amounts, primal_direction)
            ]
            multiplier += step
            multipliers = {
                c: multipliers[c] - step * rate
                for c, rate in decrease_rates.items()
                if max_dual_steps.get(c) != step
            }
        multipliers[violated] = multiplier
    return amounts


def _multiplier_decrease_rates(
    initial: Sequence[int], active: Sequence[Constraint], violated: Constraint
) -> dict[Constraint, Fraction]:
    """Return how fast each active multiplier must fall as the violated constraint's rises.

    These rates keep the sums of the active constraints unchanged.
    """

    def inner_product(left: Constraint, right: Constraint) -> Fraction:
        shared_total = sum(initial[member] for member in left.members & right.members)
        return Fraction(left.side * right.side * shared_total)

    # The active constraints are linearly independent, so elimination never hits a zero pivot.
    matrix = [
        [inner_product(c, other) for other in [*active, violated]] for c in active
    ]
    for i in range(len(active)):
        pivot_row = [value / matrix[i][i] for value in matrix[i]]
        matrix = [
            [value - row[i] * pivot_value for value, pivot_value in zip(row, pivot_row)]
            for row in matrix
        ]
        matrix[i] = pivot_row
    return {c: row[-1] for c, row in zip(active, matrix)}
