"""Keys, labels and tiers shared across reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialrank.config import (
    HIGH_CONFIDENCE,
    MEDIUM_CONFIDENCE,
    OTHER_SEGMENT,
    SEGMENT_KEYS,
    STRONGEST,
    UNRANKED,
    WEAKEST,
    SampleThreshold,
)
from dialrank.functions import ColumnOrName, as_column

LOW, MEDIUM, HIGH = "Low", "Medium", "High"


def segment_key(
    category: ColumnOrName, mapping: Mapping[str, int] = SEGMENT_KEYS
) -> Column:
    """Map a category to its segment key by exact match, defaulting to ``OTHER_SEGMENT``."""
    lookup = F.create_map(
        *(F.lit(value) for entry in mapping.items() for value in entry)
    )
    return F.coalesce(lookup[as_column(category)], F.lit(OTHER_SEGMENT)).cast("long")


@dataclass(frozen=True)
class Pseudonymizer:
    """Hash rep ids into pseudonyms for publication. By default, id 42 becomes ``Rep-A1D0C6``.

    The default is not anonymous: small ids can be brute-forced, and hashes can collide. A secret
    ``salt`` prevents brute-forcing, and more ``digits`` make collisions unlikely.
    """

    salt: str = field(default="", repr=False)
    digits: int = 6

    def of(self, rep_id: ColumnOrName) -> Column:
        salted_id = F.concat(
            F.lit(self.salt), as_column(rep_id).cast("long").cast("string")
        )
        return F.concat(
            F.lit("Rep-"), F.upper(F.substring(F.md5(salted_id), 1, self.digits))
        )


def is_ranked(rank: ColumnOrName) -> Column:
    """Return whether a rank is one of the four quartiles."""
    return as_column(rank).between(WEAKEST, STRONGEST)


def rank_label(rank: ColumnOrName) -> Column:
    """Format a rank as ``R1`` to ``R4``, ``Unranked`` (no volume) or ``NA`` (null rank)."""
    rank = as_column(rank)
    quartile_label = F.concat(F.lit("R"), rank.cast("string"))
    return (
        F.when(rank.isNull(), "NA")
        .when(rank == UNRANKED, "Unranked")
        .otherwise(quartile_label)
    )


def meets_threshold(
    threshold: SampleThreshold,
    calls: ColumnOrName = "calls",
    contacted: ColumnOrName = "contacted",
) -> Column:
    """Return whether both call and contact counts meet the minimums in ``threshold``."""
    return (as_column(calls) >= threshold.calls) & (
        as_column(contacted) >= threshold.contacted
    )


def confidence_tier(
    calls: ColumnOrName = "calls", contacted: ColumnOrName = "contacted"
) -> Column:
    """Classify the sample size as ``High``, ``Medium`` or ``Low`` confidence."""
    return (
        F.when(meets_threshold(HIGH_CONFIDENCE, calls, contacted), HIGH)
        .when(meets_threshold(MEDIUM_CONFIDENCE, calls, contacted), MEDIUM)
        .otherwise(LOW)
    )


def is_allowed(label: ColumnOrName, allowlist: Sequence[str] | None) -> Column:
    """Return whether ``label`` has an exact match in ``allowlist``. ``None`` allows everything."""
    return F.lit(True) if allowlist is None else as_column(label).isin(list(allowlist))
