"""Business codes, thresholds and the reporting calendar."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import NamedTuple

# Maps each course category reported as a segment to its representative semester key.
SEGMENT_KEYS = {
    "Biblical Related": 330,
    "Hebrew Related": 327,
    "Young Learners": 1044,
    "Popular Languages": 2083,
    "Coding": 652,
}
OTHER_SEGMENT = -1

# Segments and languages currently being sold.
LIVE_SEGMENTS = ("Biblical Related", "Hebrew Related")
LIVE_LANGUAGES = ("English", "Spanish")

# Warehouse codes that identify qualifying leads and orders.
CONTACT_ACTION = 3
QUALITY_LEAD_FLAG = "Quality Lead"
QUALITY_LEAD_TYPE = "Quality"
NEW_ORDER_TYPE = "New"

# Ranks are ordered from weakest to strongest. A rep with no volume is UNRANKED. When two rank
# tables are compared, a rep missing from the second is ABSENT.
RANKS = (1, 2, 3, 4)
WEAKEST, STRONGEST = RANKS[0], RANKS[-1]
UPPER_RANKS = (3, 4)
UNRANKED = -1
ABSENT = 0

# The two possible denominators of the conversion rate used for ranking.
BASES = ("calls", "contacted")

# Length of the ranking lookback window and of the new-hire period.
WINDOW_WEEKS = 10
NEW_HIRE_DAYS = 60

# Allocation limits as percentages of segment calls, and the alert threshold in percentage points.
RANK_FLOOR_PERCENT = 5
RANK_CAP_PERCENT = 40
REP_CAP_PERCENT = 15
TOLERANCE_POINTS = 10

# Percentage revenue lift over the next best rank that exempts a rank from the cap.
EXEMPT_LIFT_PERCENT = 50


class SampleThreshold(NamedTuple):
    """Minimum sample size; both counts must be met."""

    calls: int
    contacted: int


# Minimum sample sizes for a rate to be directional (medium) or actionable (high).
MEDIUM_CONFIDENCE = SampleThreshold(calls=200, contacted=30)
HIGH_CONFIDENCE = SampleThreshold(calls=1000, contacted=100)


def sunday_on_or_before(day: date) -> date:
    """Return the Sunday that starts the week containing ``day``."""
    return day - timedelta(days=day.isoweekday() % 7)


@dataclass(frozen=True)
class Period:
    """The date range covered by a run.

    Rank snapshots cover every Sunday from ``first_sunday`` through ``run_date``, inclusive. Daily
    KPIs cover ``kpi_start`` up to but excluding ``run_date``, whose data is still incomplete.
    """

    run_date: date = field(default_factory=date.today)
    first_sunday: date = date(2023, 12, 31)
    kpi_start: date = date(2024, 1, 1)

    def __post_init__(self) -> None:
        if sunday_on_or_before(self.first_sunday) != self.first_sunday:
            raise ValueError(f"first_sunday {self.first_sunday} is not a Sunday")
        if self.run_date < self.first_sunday:
            raise ValueError(f"run_date {self.run_date} is before {self.first_sunday}")

    @property
    def last_sunday(self) -> date:
        return sunday_on_or_before(self.run_date)

    @property
    def sundays(self) -> list[date]:
        n_weeks = (self.last_sunday - self.first_sunday).days // 7
        return [
            self.first_sunday + timedelta(weeks=week) for week in range(n_weeks + 1)
        ]

    @property
    def kpi_days(self) -> tuple[date, date]:
        """The inclusive start and end dates for daily KPIs."""
        return self.kpi_start, self.run_date - timedelta(days=1)


# Default period for named queries. The run date is fixed so that results are reproducible.
DEFAULT_PERIOD = Period(run_date=date(2024, 6, 26))

# For incremental tables, which process each fact only once and would otherwise permanently drop
# facts dated beyond the run date.
OPEN_ENDED = Period(run_date=date(9999, 1, 1))
