from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from dialrank.catalog import discover_queries
from dialrank.cli import main
from dialrank.sources.schemas import INPUTS
from tests.support import (
    make_arrow_table,
    make_dimensions,
    facts,
    kpi_row,
    values,
    write_inputs,
)

RUN_DATE = "--run-date=2024-01-10"
CALLS = facts(1, "2024-01-07", 3) + facts(
    1, "2024-01-07", loaded_at=datetime(2024, 1, 10, 2)
)


@pytest.fixture
def inputs(spark, tmp_path):
    return write_inputs(tmp_path / "inputs", make_dimensions() | {"fact_calls": CALLS})


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())


def test_query_writes_its_result(spark, inputs, tmp_path):
    output_path = str(tmp_path / "totals")
    main(
        [
            "query",
            "daily_activity_totals",
            inputs,
            RUN_DATE,
            "--output",
            output_path,
            "--format=json",
        ]
    )
    assert values(spark.read.json(output_path), "calls") == [(4,)]
    with pytest.raises(SystemExit, match="no query called"):
        main(["query", "nonsense", inputs])


def test_pipeline_runs_end_to_end_from_warehouse_to_dashboard(spark, inputs, tmp_path):
    ranks_path, csv_path, table_path, rejects_path, site_path = (
        str(tmp_path / name) for name in "abcde"
    )
    main(["append", inputs, ranks_path, RUN_DATE])
    main(["export", inputs, csv_path, RUN_DATE, "--ranks", ranks_path, "--format=csv"])
    main(["ingest", csv_path, table_path, rejects_path])
    main(["publish", table_path, site_path, "--bundle=by_segment"])
    assert values(spark.read.json(f"{site_path}/facts"), "m", "rc", "c") == [
        ("2024-01", "R2", 4)
    ]


def test_merge_includes_only_rows_loaded_in_batch_window(spark, inputs, tmp_path):
    totals_path = str(tmp_path / "totals")
    batch_args = [
        "--loaded-since=2024-01-10",
        "--loaded-before=2024-01-11",
        "--batch=night-1",
    ]
    main(["merge", inputs, totals_path, *batch_args])
    assert values(spark.read.parquet(totals_path), "calls") == [(1,)]


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    (tmp_path / "fact_calls").mkdir()
    duplicated_calls = make_arrow_table(INPUTS["fact_calls"], CALLS * 2)
    pq.write_table(duplicated_calls, tmp_path / "fact_calls" / "first.parquet")
    main(["stream", "calls", str(tmp_path), str(tmp_path / "latest")])
    main(["snapshot", "calls", str(tmp_path / "latest"), str(tmp_path / "plain")])
    assert (
        values(spark.read.parquet(str(tmp_path / "plain")), "n_deliveries")
        == [(2,)] * 4
    )
    with pytest.raises(SystemExit, match="needs --inputs"):
        main(["stream", "ranks", str(tmp_path), str(tmp_path / "ranks")])


def test_store_supports_incremental_loads_and_sql_from_a_later_application(
    spark, inputs, tmp_path
):
    initial_inputs = write_inputs(
        tmp_path / "first", make_dimensions() | {"fact_calls": CALLS[:3]}
    )
    store_path = str(tmp_path / "store")
    output_path = str(tmp_path / "answer")
    main(["store", initial_inputs, store_path, "--run-date=2024-01-03", "--buckets=1"])
    batch_args = [
        "--loaded-since=2024-01-10",
        "--loaded-before=2024-01-11",
        "--batch=night-1",
    ]
    main(["load", inputs, store_path, RUN_DATE, *batch_args])
    statement = "SELECT calls, rank_calls FROM kpi_daily"
    main(
        [
            "sql",
            store_path,
            statement,
            "--database=unknown_so_far",
            "--output",
            output_path,
        ]
    )
    assert values(spark.read.parquet(output_path)) == [(4, 2)]


def test_trial_and_pseudonymisation_commands_run_on_kpi_export(spark, tmp_path):
    days = "2024-01-13", "2024-01-27"
    rows = [kpi_row(rep, day, 10 * rep, calls=1) for rep in (1, 2) for day in days]
    export_path = (
        write_inputs(tmp_path / "inputs", {"kpi_export": rows}) + "/kpi_export.parquet"
    )
    arms_path, pseudonymised_path, rotated_path, output_path = (
        str(tmp_path / name) for name in "abcd"
    )
    main(["assign", export_path, arms_path, "--seed=1", "--segments", "Coding"])
    main(["decide", export_path, arms_path, "--output", output_path])
    assert values(spark.read.parquet(output_path), "chance_sd", "p_value") == [(10, 1)]

    # These are dummy keys for testing only.
    for name in ("old", "new"):
        (tmp_path / name).write_text(f"the {name} key\n")
    old_key_path, new_key_path = (str(tmp_path / name) for name in ("old", "new"))
    main(["pseudonymise", export_path, pseudonymised_path, "--key-file", old_key_path])
    main(
        [
            "rotate",
            pseudonymised_path,
            rotated_path,
            "--key-file",
            old_key_path,
            "--new-key-file",
            new_key_path,
        ]
    )
    main(["reveal", rotated_path, "--key-file", new_key_path, "--output", output_path])
    assert values(spark.read.parquet(output_path), "rep_id", "revenue") == [
        (1, 20),
        (2, 40),
    ]
