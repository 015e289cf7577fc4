"""Small, seeded input tables covering every edge case the schemas allow.

Includes nulls, unmatched keys, duplicates, resent and late-arriving rows, negative measures, many
ties, a pseudonym collision, and one skewed rep with a third of the rows. All names are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random
from typing import Any

from dialrank.config import SEGMENT_KEYS, sunday_on_or_before
from dialrank.sources.schemas import FACTS
from tests.support import Record, kpi_row

# The first two IDs share the pseudonym Rep-6412FE.
REPS = [2625, 11602, -7, 0, 3, 4, 5, 6, 8, 2**40]
SKEWED_REP_ID = 3
NAMES = [
    None,
    "",
    " pad ",
    'Doe, "Jo"',
    "back\\slash",
    "two\nlines",
    "\\N",
    "é 日本 😀",
    "x" * 3000,
]

_SEGMENTS = [*SEGMENT_KEYS, "Hebrew Related ", "coding", ""]
_SEMESTERS = [
    *((key, name) for name, key in SEGMENT_KEYS.items()),
    *enumerate(
        [
            "Hebrew Related",
            "Hebrew Related",
            "Biblical Related",
            "coding",
            "Music",
            None,
        ]
    ),
    (-1, None),
]
_LANGUAGES = [(1, "English"), (2, "Spanish"), (3, "Spanish"), (4, "日本語"), (5, None)]
_EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(2025, 6, 1, 12),
    datetime(2024, 6, 26),
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[Any]]:
    rng = Random(seed)
    start_dates = [
        None,
        date(2020, 1, 31),
        date(2023, 12, 15),
        date(2024, 3, 3),
        date(2025, 1, 1),
    ]
    row_counts = {"fact_calls": 2500, "fact_leads": 1200}
    return {
        **{table: _facts(rng, table, row_counts.get(table, 400)) for table in FACTS},
        "dim_semester": _SEMESTERS,
        "dim_lead_status": [
            (1, "Quality Lead", "Quality"),
            (2, "Quality Lead", None),
            (3, "quality lead", "Quality"),
        ],
        "dim_order_type": [(1, "New"), (2, "New "), (3, None)],
        "dim_language": _LANGUAGES,
        "dim_rep": [
            (rep, NAMES[i % len(NAMES)], start_dates[i % 5])
            for i, rep in enumerate(REPS)
        ],
        "roster": _make_roster_rows(rng),
        "kpi_export": _make_kpi_rows(rng) + _make_borderline_segments(rng),
    }


def _maybe_edge_case(rng: Random, default: Any, *edge_cases: Any) -> Any:
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _random_rep_id(rng: Random) -> int:
    return SKEWED_REP_ID if rng.random() < 0.27 else rng.choice(REPS)


def _random_amount(rng: Random) -> Decimal | None:
    amount = Decimal(rng.choice(["0", "0", "100", "250.10", "99.99"]))
    return _maybe_edge_case(rng, amount, None, Decimal("-100"), Decimal("-250.10"))


def _facts(rng: Random, table: str, size: int) -> list[Record]:
    rows = []
    for row_id in range(size):
        activity_ts = datetime(2023, 9, 24) + timedelta(
            hours=6 * rng.randrange(4 * 285)
        )
        dimension_id = _maybe_edge_case(rng, 1, 2, 3, 99, None)
        row = {
            FACTS[table].names[0]: (row_id - 5) * 1500,
            "activity_ts": _maybe_edge_case(rng, activity_ts, *_EDGE_CASE_TIMESTAMPS),
            "loaded_at": activity_ts
            + timedelta(days=_maybe_edge_case(rng, 1, 13, 40, 100)),
            "semester_key": _maybe_edge_case(rng, rng.choice(_SEMESTERS)[0], None, 999),
            "language_id": _maybe_edge_case(
                rng, rng.choice([1, 1, 2, 3]), 4, 5, 99, None
            ),
            "rep_id": _maybe_edge_case(rng, _random_rep_id(rng), None, 999),
            "action_id": _maybe_edge_case(rng, 3, 1, None),
            **dict.fromkeys(
                ["status_id", "order_type_id", "first_order_type_id"], dimension_id
            ),
            "call_counter": _maybe_edge_case(rng, 60, None, 0, -60),
            "lead_counter": _maybe_edge_case(rng, 15, None, 0, -15),
            **dict.fromkeys(
                ["order_counter", "student_counter"], _maybe_edge_case(rng, 1, None, -1)
            ),
            "stat_revenue": _maybe_edge_case(
                rng, _random_amount(rng), Decimal("98765432109.87")
            ),
            "actual_revenue": _random_amount(rng),
            "upsales": _random_amount(rng),
        }
        rows += [row] * _maybe_edge_case(rng, 1, 2)
        if rng.random() < 0.08:
            reversal = None if row["upsales"] is None else -row["upsales"]
            updates = {
                "loaded_at": datetime(2024, 11, 1),
                "call_counter": None,
                "upsales": reversal,
            }
            rows.append(row | updates)
    rng.shuffle(rows)
    return rows


def _make_roster_rows(rng: Random) -> list[tuple[int | None, date | None]]:
    rows = []
    for rep in [*REPS, 999]:
        for week in range(40):
            sunday = date(2023, 10, 1) + timedelta(weeks=week)
            row = (
                _maybe_edge_case(rng, rep, None),
                _maybe_edge_case(rng, sunday, None, date(2024, 3, 5)),
            )
            rows += [row] * _maybe_edge_case(rng, 1, 0, 2)
    return rows


def _make_kpi_rows(rng: Random) -> list[Record]:
    rows = []
    for _ in range(2500):
        activity_date = date(2023, 12, 20) + timedelta(days=rng.randrange(480))
        rep = _random_rep_id(rng)
        row = {
            "activity_date": activity_date,
            "rank_date": sunday_on_or_before(activity_date),
            "segment": _maybe_edge_case(
                rng, rng.choice(_SEGMENTS[:3]), None, *_SEGMENTS[3:]
            ),
            "language_name": _maybe_edge_case(
                rng, rng.choice(_LANGUAGES)[1], "english", ""
            ),
            "rep_id": rep,
            "rep_name": rng.choice(NAMES),
            "calls": _maybe_edge_case(rng, rng.choice([20, 40, 90]), None, 0, -20),
            "contacted": _maybe_edge_case(rng, rng.randrange(9), None, -3),
            "orders": _maybe_edge_case(rng, rng.randrange(3), None, -2),
            "acquisitions": _maybe_edge_case(rng, rng.randrange(2), None),
            "stat_revenue": Decimal(0) if rep == REPS[-1] else _random_amount(rng),
            "actual_revenue": _random_amount(rng),
            "upsales": _random_amount(rng),
            "rank_calls": _maybe_edge_case(
                rng, rng.choice([1, 1, 1, 2, 3, 4]), None, -1
            ),
            "rank_contacted": _maybe_edge_case(rng, rng.randint(1, 4), None, -1, 0),
        }
        rows += [row] * _maybe_edge_case(rng, 1, 2, 3)
        if rng.random() < 0.03:
            rows.append(row | {"rank_calls": None})
    return rows


def _make_borderline_segments(rng: Random, n_segments: int = 150) -> list[Record]:
    """Generate small segments whose round values often sum to a tie, zero or an exact threshold."""
    return [
        kpi_row(
            rng.randint(1, 4),
            f"2024-05-{rng.choice([5, 6, 12, 26]):02d}",
            rng.choice([-100, 0, 100, 100, 200, 300, 400]),
            segment=f"small {segment}",
            calls=rng.choice([-1000, 0, 1000, 1000, 2000, 3000]),
            contacted=rng.choice([0, 30, 100, 100]),
            orders=rng.choice([-10, 0, 10, 20]),
            actual_revenue=Decimal(rng.choice([0, 100, 200])),
            rank_calls=rng.choice([None, 1, 1, 2, 3, 4, 4]),
            rank_contacted=rng.randint(1, 4),
        )
        for segment in range(n_segments)
        for _ in range(rng.randint(1, 7))
    ]
