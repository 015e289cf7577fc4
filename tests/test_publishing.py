from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dialrank.config import Period
from dialrank.functions.labels import Pseudonymizer
from dialrank.plans import queries
from dialrank.plans.monthly_bundle import MonthlyBundle
from dialrank.plans.pseudonyms import build_pseudonym_directory
from dialrank.plans.refresh import refresh_dashboard
from dialrank.plans.summary_bundle import SECTIONS, SummaryBundle
from dialrank.plans.transfer import ingest_export
from dialrank.plans.validation import validate_warehouse
from dialrank.reports.monthly import BY_LANGUAGE, BY_SEGMENT, live_extract
from dialrank.reports.reslice import DashboardFilters
from dialrank.sources.exports import read_kpi_input, write_dataset
from dialrank.sources.files import Location
from dialrank.sources.schemas import FACTS, KPI, SchemaError
from dialrank.sources.scratch import get_shared_folder
from tests.support import (
    make_arrow_table,
    assert_matches_sql_definition,
    parse_date,
    make_dimensions,
    facts,
    kpi_row,
    make_kpi_df,
    values,
    warehouse,
    write_inputs,
)

NOON = datetime(2024, 6, 26, 12, tzinfo=timezone.utc)


def records(folder: Path) -> list[dict]:
    files = folder.rglob("part-*.json")
    return [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").splitlines()
    ]


def list_part_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def test_published_summary_matches_sql_definitions(spark, odd_folder, tmp_path):
    bundle = SummaryBundle(spark, str(tmp_path))
    bundle.publish(read_kpi_input(spark, odd_folder))
    assert_matches_sql_definition(bundle.read("totals"), odd_folder, "summary_totals")
    assert_matches_sql_definition(
        bundle.rank_sections(), odd_folder, "segment_rank_report"
    )
    assert_matches_sql_definition(
        bundle.read("employees"), odd_folder, "published_rep_scorecard"
    )


def test_summary_writes_explicit_nulls_and_pseudonymizes_reps(spark, tmp_path):
    # The ID and name are synthetic test data.
    row = kpi_row(
        987654321, rep_name="Private Person", calls=3, revenue=1, rank_calls=2
    )
    SummaryBundle(spark, str(tmp_path)).publish(make_kpi_df(spark, row))

    assert {folder.name for folder in tmp_path.iterdir()} == set(SECTIONS)
    (employee,) = records(tmp_path / "employees")
    assert (employee["revenue_per_call"], employee["revenue_per_contact"]) == (
        0.333,
        None,
    )
    published_json = json.dumps(records(tmp_path))
    assert not any(
        text in published_json for text in ("987654321", "Private", "NaN", "Infinity")
    )


def test_salted_pseudonyms_match_across_bundles_and_directory(spark, tmp_path):
    # The salt is a dummy test value.
    pseudonymizer = Pseudonymizer("pepper", digits=12)
    kpi_df = make_kpi_df(spark, kpi_row(2625), kpi_row(11602))
    SummaryBundle(spark, str(tmp_path), pseudonymizer).publish(kpi_df)
    MonthlyBundle(
        spark, str(tmp_path), replace(BY_SEGMENT, pseudonyms=pseudonymizer)
    ).publish(kpi_df)

    pseudonyms = {
        name
        for (name,) in values(build_pseudonym_directory(kpi_df, pseudonymizer), "rep")
    }
    assert len(pseudonyms) == 2
    assert {record["rep"] for record in records(tmp_path / "employees")} == pseudonyms
    assert {record["r"] for record in records(tmp_path / "facts")} == pseudonyms


def test_monthly_bundle_overwrites_previous_output_and_uses_short_keys(spark, tmp_path):
    bundle = MonthlyBundle(spark, str(tmp_path), BY_SEGMENT)
    bundle.publish(make_kpi_df(spark, kpi_row(1, "2023-01-01")))
    bundle.publish(
        make_kpi_df(spark, kpi_row(42, "2024-03-05", "12.50", calls=3, rank_calls=-1)),
        NOON,
    )

    labels = {
        "m": "2024-03",
        "s": "Coding",
        "r": "Rep-A1D0C6",
        "rc": "Unranked",
        "ro": "NA",
    }
    sums = {"c": 3, "ct": 0, "o": 0, "a": 0, "v": 12.5, "u": 0}
    assert records(tmp_path / "facts") == [labels | sums]
    assert records(tmp_path / "meta") == [
        {
            "DateMin": "2024-03-05",
            "DateMax": "2024-03-05",
            "Months": ["2024-03"],
            "Segments": ["Coding"],
            "GeneratedAt": "2024-06-26T12:00:00+00:00",
            "TotalRows": 1,
        }
    ]


def test_live_bundle_reports_scope_and_row_retention(spark, tmp_path):
    languages = ["日本語", "日本語", "日本語", "English", None]
    kpi_df = make_kpi_df(
        spark, *(kpi_row(language_name=language) for language in languages)
    )
    MonthlyBundle(spark, str(tmp_path), live_extract(["Coding"], ["日本語"])).publish(
        kpi_df
    )

    (meta,) = records(tmp_path / "meta")
    assert (meta["Schools"], meta["Languages"], meta["TotalRows"]) == (
        ["Coding"],
        ["日本語"],
        1,
    )
    assert meta["Scope"] == "live_segments_only"
    (retention,) = records(tmp_path / "retention")
    assert retention == {"rows_before": 4, "rows_after": 3, "percent_kept": 75}


def test_month_filter_prunes_partitions(spark, tmp_path):
    bundle = MonthlyBundle(spark, str(tmp_path), BY_LANGUAGE)
    bundle.publish(
        make_kpi_df(spark, *(kpi_row(1, f"2024-0{n}-15", calls=n) for n in (1, 2, 3)))
    )
    # Corrupt this month's partition so the test fails if it is scanned.
    (tmp_path / "facts" / "month=2024-01" / "part-broken.json").write_text("{not json")
    filtered_df = DashboardFilters("2024-02", "2024-03", segments=["Coding"]).of(
        bundle.records()
    )
    assert values(filtered_df, "month", "calls") == [("2024-02", 2), ("2024-03", 3)]


def test_ingest_splits_valid_and_rejected_rows_without_data_loss(
    spark, odd_folder, tmp_path
):
    source_path, table_path, quarantine_path = (
        str(tmp_path / name) for name in ("csv", "table", "quarantine")
    )
    kpi_df = read_kpi_input(spark, odd_folder)
    write_dataset(kpi_df, source_path, "csv")

    ingested_df = ingest_export(spark, source_path, table_path, quarantine_path)
    assert values(ingested_df.drop("reject_reason")) == values(kpi_df)
    valid_df = kpi_df.dropna(subset=["segment", "language_name"])
    assert values(spark.read.parquet(table_path)) == values(valid_df)
    rejected_df = spark.read.parquet(quarantine_path)
    reasons_df = rejected_df.selectExpr("segment IS NULL", "reject_reason").distinct()
    assert values(reasons_df) == [(False, "no_language"), (True, "no_segment")]


def test_ingest_fails_if_any_parquet_file_is_missing_a_column(spark, tmp_path):
    source_path, table_path, quarantine_path = (
        tmp_path / name for name in ("export", "table", "quarantine")
    )
    column_mapping = {"calls": "Rep's Calls"}
    full_table = make_arrow_table(KPI, [kpi_row(calls=None)]).rename_columns(
        column_mapping
    )
    source_path.mkdir()

    def write_and_ingest(invalid_file_index):
        for i in range(3):
            arrow_table = (
                full_table.drop_columns(column_mapping["calls"])
                if i == invalid_file_index
                else full_table
            )
            pq.write_table(arrow_table, source_path / f"{i}.parquet")
        ingest_export(
            spark,
            *map(str, (source_path, table_path, quarantine_path)),
            "parquet",
            column_mapping,
        )

    write_and_ingest(invalid_file_index=None)
    for invalid_file_index in range(3):
        with pytest.raises(SchemaError, match="column Rep's Calls is missing"):
            write_and_ingest(invalid_file_index)
    assert values(spark.read.parquet(str(table_path)), "calls") == [(None,)] * 3


def test_quarantine_records_first_failed_check_per_row(spark, tmp_path):
    inputs = warehouse(
        spark,
        fact_leads=facts(1, "2024-03-01")
        + facts(2, "2024-03-01", status_id=None, semester_key=999)
        + facts(3, "2024-03-01", status_id=999)
        + facts(999, "2024-03-01"),
        roster=[(1, parse_date("2024-03-03")), (1, parse_date("2024-03-04"))],
    )
    validate_warehouse(spark, inputs, str(tmp_path))
    rejected_leads = values(
        spark.read.parquet(str(tmp_path / "fact_leads")), "rep_id", "reason"
    )
    assert rejected_leads == [
        (2, "null_key"),
        (3, "unknown_status_id"),
        (999, "unknown_rep_id"),
    ]
    assert values(spark.read.parquet(str(tmp_path / "roster")), "reason") == [
        ("not_a_sunday",)
    ]


@pytest.mark.parametrize("column", ["activity_ts", "order_counter", "stat_revenue"])
def test_validation_detects_column_missing_from_one_file(spark, tmp_path, column):
    input_dir = Path(write_inputs(tmp_path / "inputs", make_dimensions()))
    orders_dir = tmp_path / "fact_orders.parquet"
    orders_dir.mkdir()
    for table_path in input_dir.iterdir():
        if table_path.name != orders_dir.name:
            (tmp_path / table_path.name).write_bytes(table_path.read_bytes())
    orders = make_arrow_table(FACTS["fact_orders"], facts(1, "2024-03-01"))
    for name in "ab":
        pq.write_table(orders, orders_dir / f"{name}.parquet")
    first_file_name = Path(Location(spark, str(orders_dir)).first_data_file().path).name
    (other_file,) = (
        file for file in orders_dir.iterdir() if file.name != first_file_name
    )
    pq.write_table(orders.drop_columns(column), other_file)

    with pytest.raises(
        SchemaError, match=f"column {column} is missing in .*{other_file.name}"
    ):
        queries.warehouse_load_validate(
            spark, str(tmp_path), str(tmp_path / "quarantine")
        )
    assert not (tmp_path / "quarantine").exists()


@pytest.mark.parametrize(
    "job",
    [
        queries.rank_history_backfill,
        queries.kpi_view_export,
        queries.dashboard_refresh_summary,
    ],
)
def test_job_cleans_up_scratch_data(spark, odd_folder, tmp_path, job):
    paths_before = set(Path(get_shared_folder(spark)).glob("*/*"))
    assert (
        job(spark, odd_folder, Period(parse_date("2024-01-10")), str(tmp_path)).count()
        > 0
    )
    assert set(Path(get_shared_folder(spark)).glob("*/*")) == paths_before


@pytest.fixture
def refresh(spark, tmp_path):
    calls = facts(1, "2024-01-07", 2, semester_key=330) + facts(
        1, "2024-01-09", semester_key=330
    )
    input_dir = write_inputs(
        tmp_path / "inputs", make_dimensions() | {"fact_calls": calls}
    )

    def run_refresh(run_date, **options):
        period = Period(run_date=parse_date(run_date))
        return refresh_dashboard(
            spark, input_dir, period, str(tmp_path), "live", **options
        )

    return run_refresh


def test_resumed_refresh_reuses_completed_stages(refresh, tmp_path):
    refresh("2024-01-10", stop_after="export")
    assert not (tmp_path / "public").exists()
    files_before = list_part_files(tmp_path / "private")

    assert values(refresh("2024-01-10").read(), "rc", "c") == [("R2", 3)]
    assert list_part_files(tmp_path / "private") == files_before

    refresh("2024-01-10", stop_after="ranks")
    assert not list_part_files(tmp_path / "private" / "ranks") & files_before


def test_refresh_does_not_reuse_stages_from_another_run_date(refresh):
    refresh("2024-01-10", stop_after="export")
    assert values(refresh("2024-01-09").read(), "c") == [(2,)]
