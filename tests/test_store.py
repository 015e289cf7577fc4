"""Tests for the co-located warehouse tables and the KPI view defined on them."""

from __future__ import annotations

import os
import re
import subprocess
import sys
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from dialrank.config import DEFAULT_PERIOD, Period
from dialrank.kpi.lasting_view import create_kpi_view
from dialrank.plans.store import RANK_TABLE, WarehouseStore, weekly_audit
from dialrank.sources.catalog_tables import CatalogTable
from dialrank.sources.schemas import DIMENSIONS, FACTS, WAREHOUSE
from dialrank.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    list_data_files,
    parse_date,
    facts,
    get_query_plan,
    get_rewritten_partitions,
    setting,
    values,
    warehouse,
)

ROSTER = [
    (rep_id, parse_date(sunday))
    for rep_id in (1, 2)
    for sunday in ("2024-01-07", "2024-01-14")
]


@pytest.fixture(scope="module")
def odd_path(tmp_path_factory):
    return tmp_path_factory.mktemp("it's a store")


@pytest.fixture(scope="module")
def odd_store(spark, odd_folder, odd_path):
    store = WarehouseStore(spark, "odd", str(odd_path))
    source = Warehouse.from_parquet(spark, odd_folder)
    store.replace(source, DEFAULT_PERIOD, buckets=3)
    store.replace_dimensions(source)
    create_kpi_view(spark, "odd", run_date=DEFAULT_PERIOD.run_date)
    return store


@pytest.fixture
def database():
    return f"sales_{uuid4().hex}"


@pytest.fixture
def small_store(spark, database, tmp_path):
    """Return a store with three calls by rep 1 on Sunday 2024-01-07, ranked through that date."""
    store = WarehouseStore(spark, database, str(tmp_path))
    source = warehouse(spark, fact_calls=facts(1, "2024-01-07", 3), roster=ROSTER)
    store.replace(source, Period(parse_date("2024-01-10")), buckets=2)
    store.replace_dimensions(source)
    return store


@contextmanager
def only_week_readable(folder, sunday):
    """Temporarily corrupt fact files outside the given week so that scanning them fails."""
    other_week_files = (
        file for file in folder.glob("fact_*/*/*/part-*") if sunday not in str(file)
    )
    original_contents = {file: file.read_bytes() for file in other_week_files}
    try:
        for file, content in original_contents.items():
            file.write_bytes(bytes(len(content)))
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def operators(df):
    return re.findall(r"\b(?:Exchange|\w+Join)\b", get_query_plan(df, "simple"))


def test_store_preserves_all_rows_and_values(spark, odd_store, odd_folder):
    source = Warehouse.from_parquet(spark, odd_folder)
    for table in WAREHOUSE:
        assert_same_rows(
            odd_store.warehouse()[table].toArrow(), source[table].toArrow()
        )


@pytest.mark.usefixtures("nothing_is_small")
def test_roster_and_rank_joins_do_not_shuffle(odd_store, odd_folder):
    audit_df = weekly_audit(odd_store)
    assert operators(audit_df) == ["Exchange"] + ["SortMergeJoin"] * 2 * len(FACTS)
    assert_matches_sql_definition(audit_df, odd_folder, "warehouse_colocated_store")


def test_view_does_not_shuffle_when_only_dimensions_are_broadcast(
    spark, odd_store, odd_folder, odd_path
):
    dimension_sizes = (
        sum(f.stat().st_size for f in (odd_path / t).glob("part-*")) for t in DIMENSIONS
    )
    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", str(max(dimension_sizes))
    ):
        view_df = spark.table("odd.kpi_daily")
        assert [op for op in operators(view_df) if "Broadcast" not in op] == [
            "SortMergeJoin"
        ] * 2
        assert_matches_sql_definition(view_df, odd_folder, "kpi_daily_view")


def test_date_range_filter_prunes_week_partitions(spark, odd_store, odd_path):
    date_range = parse_date("2024-03-05"), parse_date("2024-03-09")
    with only_week_readable(odd_path, "2024-03-03"):
        assert values(weekly_audit(odd_store, date_range), "table_name") == [
            (t,) for t in sorted(FACTS)
        ]
        assert odd_store.warehouse().during(*date_range)["fact_calls"].collect()
        assert spark.sql(
            "SELECT * FROM odd.kpi_daily WHERE rank_date = '2024-03-03'"
        ).collect()


def test_skewed_rep_is_distributed_across_all_buckets(odd_store):
    calls_df = odd_store.read("fact_calls").filter("rep_id = 3")
    assert (
        len(
            {
                name.split("_")[-1][:5]
                for (name,) in values(calls_df, "_metadata.file_name")
            }
        )
        == 3
    )


@pytest.mark.parametrize(
    ("rows_per_fact", "buckets"), [(0, 4), (5_000_001, 6), (50_000_000, 50)]
)
def test_bucket_count_scales_with_total_fact_rows(
    spark, database, tmp_path, monkeypatch, rows_per_fact, buckets
):
    empty_warehouse = warehouse(spark)
    bucket_counts = []

    def load_table(name):
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in WAREHOUSE[name]
        )
        return (
            spark.range(rows_per_fact).select(*null_columns)
            if name in FACTS
            else empty_warehouse[name]
        )

    monkeypatch.setattr(
        CatalogTable,
        "replace",
        lambda _, df, num_buckets, **kwargs: bucket_counts.append(num_buckets),
    )
    store = WarehouseStore(spark, database, str(tmp_path))
    store.replace(Warehouse(load_table), Period(parse_date("2024-01-10")))
    assert bucket_counts == [buckets] * len([*FACTS, "roster", RANK_TABLE])


def test_view_supports_tables_without_week_columns(
    spark, odd_store, odd_folder, database
):
    spark.sql(f"CREATE DATABASE {database}")
    for table in [*WAREHOUSE, RANK_TABLE]:
        columns = "*" if table in DIMENSIONS else "* EXCEPT (week_start, week_no)"
        spark.sql(
            f"CREATE VIEW {database}.{table} AS SELECT {columns} FROM odd.{table}"
        )
    view_name = create_kpi_view(spark, database, run_date=DEFAULT_PERIOD.run_date)
    assert_matches_sql_definition(spark.table(view_name), odd_folder, "kpi_daily_view")


def test_new_facts_and_rank_snapshots_are_visible_to_other_sessions(
    spark, small_store, database, tmp_path
):
    view_name = create_kpi_view(spark, database)
    reader_session = spark.newSession()

    def read_view():
        return values(reader_session.table(view_name), "rep_id", "calls", "rank_calls")

    assert (
        read_view() == [(1, 3, 2)]
        and reader_session.catalog.getTable(view_name).tableType == "VIEW"
    )
    batch = warehouse(
        spark, fact_calls=facts(1, "2024-01-07") + facts(2, "2024-01-14", 4)
    )
    for _ in range(2):
        small_store.add_facts(batch, "2024-01-15", ["fact_calls"])
    assert read_view() == [(1, 4, 2), (2, 4, None)]

    files_before = list_data_files(tmp_path / RANK_TABLE)
    small_store.append_ranks(parse_date("2024-01-15"))
    assert read_view() == [(1, 4, 2), (2, 4, 3)]
    assert get_rewritten_partitions(files_before, tmp_path / RANK_TABLE) == [
        "2024-01-14"
    ]

    create_kpi_view(spark, database, run_date=parse_date("2024-01-14"))
    assert read_view() == [(1, 4, 2)]


def test_new_application_can_query_view_using_only_store_path(
    spark, small_store, tmp_path, tmp_path_factory
):
    batch = warehouse(spark, fact_calls=facts(2, "2024-01-14", 4))
    small_store.add_facts(batch, "2024-01-15", ["fact_calls"])
    small_store.append_ranks(parse_date("2024-01-15"))

    working_dir = tmp_path_factory.mktemp("later")
    statement = "SELECT rep_id, calls, rank_calls FROM kpi_daily"
    command = ["sql", str(tmp_path), statement, "--output", str(working_dir / "seen")]
    env_overrides = {
        "PYTHONPATH": str(Path(__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell",
    }
    subprocess.run(
        [sys.executable, "-m", "dialrank", *command],
        cwd=working_dir,
        env=os.environ | env_overrides,
        check=True,
        timeout=300,
    )
    assert values(spark.read.parquet(str(working_dir / "seen"))) == [
        (1, 3, 2),
        (2, 4, 3),
    ]


def test_replace_overwrites_all_data_and_store_can_be_reattached(
    spark, small_store, database, tmp_path
):
    small_store.add_facts(
        warehouse(spark, fact_calls=facts(1, "2024-02-01")), "x", ["fact_calls"]
    )
    source = warehouse(
        spark, fact_calls=facts(2, "2024-01-02", activity_ts=None), roster=[]
    )
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        small_store.replace(source, Period(parse_date("2024-01-10")), buckets=5)
    attached_store = WarehouseStore(spark, f"{database}_again", str(tmp_path))
    attached_store.attach()
    for store in (small_store, attached_store):
        assert values(weekly_audit(store)) == [("fact_calls", None, 1, 1, 1, 0, 0)]


def test_store_does_not_overwrite_unrelated_tables_or_files(spark, database, tmp_path):
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(2).write.saveAsTable(f"{database}.dim_rep")
    with pytest.raises(FileExistsError, match="refusing to redefine"):
        WarehouseStore(spark, database, str(tmp_path)).replace_dimensions(
            warehouse(spark)
        )
    assert spark.table(f"{database}.dim_rep").count() == 2

    (tmp_path / "dim_language" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        WarehouseStore(spark, f"{database}_2", str(tmp_path)).replace_dimensions(
            warehouse(spark)
        )
    with pytest.raises(ValueError, match="cannot be a catalog name"):
        WarehouseStore(spark, "x; DROP", str(tmp_path)).attach()
