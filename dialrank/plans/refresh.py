"""End-to-end pipeline from the warehouse to the dashboard, in resumable stages."""

from __future__ import annotations

import logging
from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession

from dialrank.config import Period
from dialrank.kpi.activity import DailyActivity
from dialrank.kpi.view import keyed_kpi_view
from dialrank.plans.monthly_bundle import MonthlyBundle
from dialrank.plans.rank_table import RankTable
from dialrank.plans.summary_bundle import SummaryBundle
from dialrank.reports.monthly import EXTRACTS
from dialrank.sources.exports import export_kpi, read_kpi_export
from dialrank.sources.files import Location
from dialrank.sources.ledger import Ledger
from dialrank.sources.scratch import temporary_scratch
from dialrank.sources.warehouse import Warehouse

STAGES = ("ranks", "export", "publish")
BUNDLES = ("summary", *EXTRACTS)

_log = logging.getLogger(__name__)


def open_bundle(
    spark: SparkSession, path: str, name: str
) -> SummaryBundle | MonthlyBundle:
    """Open the summary bundle or the named monthly extract variant at ``path``."""
    if name not in BUNDLES:
        raise ValueError(f"unknown bundle {name!r}; choose from {', '.join(BUNDLES)}")
    if name == "summary":
        return SummaryBundle(spark, path)
    return MonthlyBundle(spark, path, EXTRACTS[name])


def refresh_dashboard(
    spark: SparkSession,
    folder: str,
    period: Period,
    target: str,
    bundle: str = "summary",
    stop_after: str = STAGES[-1],
) -> SummaryBundle | MonthlyBundle:
    """Write the ranks, export the KPI view built on them, and publish ``bundle`` from that export.

    The ranks and export contain ids and names, so they go to ``<target>/private``. Only
    ``<target>/public`` should be served. If the last refresh had the same arguments and did not
    finish, its completed stages are skipped; otherwise all stages run.
    """
    warehouse = Warehouse.from_parquet(spark, folder)
    rank_table = RankTable(spark, f"{target}/private/ranks")
    export_path = f"{target}/private/kpi_export"
    output_bundle = open_bundle(spark, f"{target}/public/{bundle}", bundle)
    activity = DailyActivity(warehouse, period)
    build_view = partial(keyed_kpi_view, warehouse, period)
    actions = {
        "ranks": lambda: rank_table.replace(activity.ranks(), period.sundays),
        "export": lambda: export_kpi(
            build_view(activity.totals(), rank_table.read()), export_path
        ),
        "publish": lambda: output_bundle.publish(read_kpi_export(spark, export_path)),
    }

    progress = Ledger(Location(spark, f"{target}/private/progress"))
    dates = {name: day.isoformat() for name, day in asdict(period).items()}
    refresh_id = _resume_or_start_refresh(
        progress, {"folder": str(folder), "bundle": bundle, **dates}
    )
    with temporary_scratch():
        for stage in STAGES[: STAGES.index(stop_after) + 1]:
            if f"{refresh_id}.{stage}" in progress:
                _log.info("%s: reusing the finished stage %s", refresh_id, stage)
                continue
            _log.info("%s: running the stage %s", refresh_id, stage)
            actions[stage]()
            progress.record(f"{refresh_id}.{stage}")
    return output_bundle


def _resume_or_start_refresh(progress: Ledger, arguments: dict[str, str]) -> str:
    """Return the id of the refresh to resume, or record a new refresh and return its id."""
    refresh_ids = [step for step in progress.steps() if "." not in step]
    if refresh_ids:
        latest_id = refresh_ids[-1]
        if (
            progress[latest_id] == arguments
            and f"{latest_id}.{STAGES[-1]}" not in progress
        ):
            return latest_id
    new_id = f"refresh-{len(refresh_ids) + 1:06d}"
    progress.record(new_id, **arguments)
    return new_id
