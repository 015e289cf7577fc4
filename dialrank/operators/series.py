"""Window functions over weekly time series that may have gaps.

A series is one key's rows, at most one per week, so window size is bounded by the number of weeks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dialrank.functions import ColumnOrName


@dataclass(frozen=True)
class WeeklySeries:
    """A weekly time series partitioned by ``keys`` and ordered by the date column ``week``."""

    keys: Sequence[str]
    week: str

    @property
    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.week)

    def at(self, weeks: int, value_col: ColumnOrName) -> Column:
        """Return the value exactly ``weeks`` weeks later (earlier if negative), or null if missing.

        Gaps can put that week fewer than ``weeks`` rows away, so the date at each offset is checked.
        """
        shift = F.lead if weeks > 0 else F.lag
        target_week = F.date_add(self.week, 7 * weeks)
        window = self._in_order
        candidates = []
        for offset in range(1, abs(weeks) + 1):
            is_target_week = shift(self.week, offset).over(window) == target_week
            candidates.append(
                F.when(is_target_week, shift(value_col, offset).over(window))
            )
        return F.coalesce(*candidates)

    def latest_before(self, value_col: ColumnOrName) -> Column:
        """Return the most recent non-null value before the current week."""
        preceding_window = self._in_order.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(value_col, ignorenulls=True).over(preceding_window)

    def with_run_start(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the start of each row's run of consecutive weeks with the same non-null value."""
        continues_run = self.at(-1, value_col) == F.col(value_col)
        run_starts_df = df.withColumn(
            output_col, F.when(continues_run, None).otherwise(F.col(self.week))
        )
        running_window = self._in_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return run_starts_df.withColumn(
            output_col, F.max(output_col).over(running_window)
        )
