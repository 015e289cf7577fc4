"""Publish the dashboard summary as five sections of JSON records, without rep ids or names."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from dialrank.config import BASES
from dialrank.functions.labels import Pseudonymizer
from dialrank.functions.measures import sum_measures
from dialrank.operators.joins import union_by_name
from dialrank.reports import summary
from dialrank.reports.rows import MEASURES, pre_aggregate, report_rows
from dialrank.reports.scorecard import (
    PUBLISHED_COLUMNS,
    to_published_scorecard,
    scorecard,
)
from dialrank.session import run_concurrently
from dialrank.sources.exports import read_json, write_dataset
from dialrank.sources.schemas import AMOUNT, DATE, LONG, TEXT, schema
from dialrank.sources.scratch import materialize, temporary_scratch

RANK_SECTIONS = {basis: f"seg_rank_{basis}" for basis in BASES}

# Data types of the published fields. Unlisted fields are rates and shares, stored as doubles.
_FIELD_TYPES = {
    **dict.fromkeys(["basis", "segment", "rank_label", "rep", "confidence"], TEXT),
    **dict.fromkeys(["calls", "contacted", "orders", "acquisitions", "n_reps"], LONG),
    **dict.fromkeys(["revenue", "upsales"], AMOUNT),
    **dict.fromkeys(["date_min", "date_max"], DATE),
}


def _fields(*names: str) -> StructType:
    return schema(**{name: _FIELD_TYPES.get(name, DoubleType()) for name in names})


SECTIONS = {
    "totals": _fields(*MEASURES, "n_reps", "date_min", "date_max"),
    "segments": _fields("segment", *MEASURES, "n_reps"),
    **dict.fromkeys(RANK_SECTIONS.values(), _fields(*summary.RANK_REPORT_COLUMNS)),
    "employees": _fields(*PUBLISHED_COLUMNS),
}


class SummaryBundle:
    """A directory with one JSON Lines dataset per section."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        pseudonyms: Pseudonymizer = Pseudonymizer(),
    ) -> None:
        self._spark = spark
        self._path = path
        self._pseudonyms = pseudonyms

    def publish(self, kpi: DataFrame) -> None:
        """Overwrite all sections concurrently, using a single scan of ``kpi``."""
        with temporary_scratch():
            sections = self._sections(materialize(pre_aggregate(report_rows(kpi))))
            run_concurrently(
                self._spark,
                [partial(self._write, *entry) for entry in sections.items()],
            )

    def _sections(self, report_rows: DataFrame) -> dict[str, DataFrame]:
        steps = [
            partial(materialize, summary.build_rank_report(report_rows)),
            partial(scorecard, report_rows, self._pseudonyms),
        ]
        ranks, scores = run_concurrently(self._spark, steps)
        return {
            "totals": summary.compute_grand_totals(report_rows),
            "segments": summary.compute_segment_totals(report_rows),
            **{
                name: ranks.filter(F.col("basis") == basis)
                for basis, name in RANK_SECTIONS.items()
            },
            "employees": to_published_scorecard(scores),
        }

    def _write(self, section: str, records: DataFrame) -> None:
        projected = records.select(SECTIONS[section].names)
        write_dataset(projected, f"{self._path}/{section}", "json")

    def read(self, section: str) -> DataFrame:
        return read_json(self._spark, f"{self._path}/{section}", SECTIONS[section])

    def rank_sections(self) -> DataFrame:
        """Return the union of the published rank sections for both ranking bases."""
        return union_by_name(self.read(section) for section in RANK_SECTIONS.values())

    def control_totals(self) -> DataFrame:
        """Return record counts and sums per section. Only the rank sections exclude any activity."""
        return union_by_name(
            self.read(section).agg(
                F.lit(section).alias("section"),
                F.count("*").alias("n_records"),
                *sum_measures(
                    "calls", "contacted", "orders", "acquisitions", "revenue"
                ),
            )
            for section in SECTIONS
        )
