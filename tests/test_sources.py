from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dialrank.operators.joins import union_by_name
from dialrank.sources import exports
from dialrank.sources.batch_log import BatchLog
from dialrank.sources.exports import (
    FORMATS,
    export_kpi,
    read_kpi_input,
    read_kpi_export,
    write_dataset,
)
from dialrank.sources.files import Location
from dialrank.sources.ledger import Ledger
from dialrank.sources.merging import BatchMerger
from dialrank.sources.schemas import INT, KPI, LONG, SchemaError, schema
from dialrank.sources.scratch import (
    get_application_folder,
    collect_via_scratch_table,
    materialize,
    get_shared_folder,
    temporary_scratch,
)
from dialrank.sources.tables import PartitionedTable
from dialrank.sources.warehouse import Warehouse
from tests.odd_tables import NAMES
from tests.support import (
    list_data_files,
    make_df,
    kpi_row,
    get_rewritten_partitions,
    setting,
    make_kpi_df,
    values,
)

COUNTS_SCHEMA = schema(week=INT, n=LONG)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="table dim_rep not found"):
        Warehouse.from_parquet(spark, str(tmp_path))["dim_rep"]


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"rep_id": ["1"], "rep_name": ["a"]}), tmp_path / "dim_rep.parquet"
    )
    expected_message = (
        "column rep_id is string, not bigint; column start_date is missing"
    )
    with pytest.raises(SchemaError, match=expected_message):
        Warehouse.from_parquet(spark, str(tmp_path))["dim_rep"]


def test_schema_is_enforced_for_catalog_tables_and_dataframes(spark):
    extra_column_df = make_df(
        spark,
        "note string, language_name string, language_id long",
        [("", "Polish", 7)],
    )
    extra_column_df.createOrReplaceTempView("sales_dim_language")
    assert values(Warehouse.from_catalog(spark, "sales_")["dim_language"]) == [
        (7, "Polish")
    ]
    with pytest.raises(SchemaError):
        Warehouse.from_frames({"dim_rep": extra_column_df})["dim_rep"]


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    # Synthetic names, each of which breaks a naive CSV writer or reader.
    names = [*NAMES, "a\r\nb", "\r", '""', "\\", 'a\\",b', "#hash", "null"]
    rows = [
        kpi_row(rep_id, revenue="-1234567890123456.78", rep_name=name)
        for rep_id, name in enumerate(names)
    ]
    kpi_df = make_kpi_df(spark, *rows, kpi_row(2**62, segment="", language_name=None))
    export_kpi(kpi_df, str(tmp_path), file_format)
    assert values(read_kpi_export(spark, str(tmp_path), file_format)) == values(kpi_df)


def test_export_is_sorted_by_date_across_files(spark, odd_folder, tmp_path):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        export_kpi(read_kpi_input(spark, odd_folder), str(tmp_path))
    files = sorted(tmp_path.glob("part-*"))
    dates = [
        date
        for file in files
        for date in pq.read_table(file)["activity_date"].to_pylist()
    ]
    assert len(files) > 1 and dates == sorted(dates)


def test_csv_export_limits_records_per_file_and_sorts_by_date(
    spark, tmp_path, monkeypatch
):
    assert exports.WRITE_OPTIONS["csv"]["maxRecordsPerFile"] <= 1_000_000
    monkeypatch.setitem(exports.WRITE_OPTIONS["csv"], "maxRecordsPerFile", 2)
    dates = [f"2024-03-0{n}" for n in range(1, 6)]
    export_kpi(
        make_kpi_df(spark, *(kpi_row(1, date) for date in reversed(dates))),
        str(tmp_path),
        "csv",
    )
    lines_per_file = [
        file.read_text().splitlines()[1:] for file in sorted(tmp_path.glob("part-*"))
    ]
    assert max(map(len, lines_per_file)) == 2
    assert [line[:10] for lines in lines_per_file for line in lines] == dates


def test_json_reader_allows_omitted_nulls_but_rejects_missing_columns(spark, tmp_path):
    record = dict.fromkeys(KPI.names)
    (tmp_path / "a.json").write_text(
        f"{json.dumps(record)}\n{json.dumps({'rep_id': 5})}\n"
    )
    assert values(read_kpi_export(spark, str(tmp_path), "json"), "rep_id") == [
        (None,),
        (5,),
    ]
    del record["calls"]
    (tmp_path / "b.json").write_text(json.dumps(record))
    with pytest.raises(SchemaError, match="column calls is missing in .*b.json"):
        read_kpi_export(spark, str(tmp_path), "json")


def write_csv(path: Path, **fields: str) -> str:
    path.write_bytes(f"{','.join(fields)}\r\n{','.join(fields.values())}\r\n".encode())
    return str(path)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    fields = dict.fromkeys(reversed(KPI.names), "")
    fields |= {"note": "x", "rep_id": "5", "upsales": "1.50"}
    kpi_df = read_kpi_export(
        spark, write_csv(tmp_path / "by_hand.csv", **fields), "csv"
    )
    assert kpi_df.columns == KPI.names
    assert values(kpi_df, "rep_id", "upsales", "segment") == [
        (5, Decimal("1.50"), None)
    ]


def test_read_kpi_export_supports_column_mapping(spark, tmp_path):
    fields = dict.fromkeys(KPI.names, "") | {"Agent No": "5"}
    del fields["rep_id"]
    path = write_csv(tmp_path / "foreign.csv", **fields)
    assert values(
        read_kpi_export(spark, path, "csv", {"rep_id": "Agent No"}), "rep_id"
    ) == [(5,)]
    with pytest.raises(ValueError, match="has no column agent"):
        read_kpi_export(spark, path, "csv", {"agent": "Agent No"})


def test_invalid_export_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="KPI export not found"):
        read_kpi_export(spark, str(tmp_path / "absent"), "csv")
    with pytest.raises(SchemaError, match="column calls is missing"):
        read_kpi_export(spark, write_csv(tmp_path / "narrow.csv", rep_id="5"), "csv")
    fields = dict.fromkeys(KPI.names, "") | {"calls": "many"}
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_kpi_export(
            spark, write_csv(tmp_path / "wordy.csv", **fields), "csv"
        ).collect()
    with pytest.raises(ValueError, match="unknown format"):
        read_kpi_export(spark, str(tmp_path), "xlsx")


@pytest.mark.parametrize(
    "name", ["notes.txt", ".git", "_draft.md", "fact_calls.parquet"]
)
def test_write_dataset_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError, match=name):
            write_dataset(spark.range(1), str(target))
    assert (tmp_path / name).read_text() == "keep me"


def test_scratch_uses_checkpoint_dir_with_shared_warehouse_fallback():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:/w"}
    )
    assert get_shared_folder(session) == "hdfs:/w/_scratch"
    session.conf["spark.sql.warehouse.dir"] = "file:/home/spark-warehouse"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:/shared"
    assert get_shared_folder(session) == "hdfs:/shared"


def test_temporary_scratch_removes_only_data_created_in_context(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch():
        assert materialize(outer_df) is outer_df
        inner_file = Location(spark, materialize(spark.range(3)).inputFiles()[0])
        assert inner_file.exists()
    assert not inner_file.exists() and outer_df.count() == 3


@pytest.mark.parametrize("size", [0, 5])
def test_collect_via_scratch_table_preserves_rows_and_cleans_up(
    spark, size, monkeypatch, tmp_path
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    expected = [(n, "é" * n or None, bytes(range(256)) * 2000 * n) for n in range(size)]
    df = make_df(spark, "n long, name string, content binary", expected).repartition(3)
    entries_before = get_application_folder(spark).names()
    assert sorted(collect_via_scratch_table(df)) == expected
    assert get_application_folder(spark).names() == entries_before and not any(
        tmp_path.iterdir()
    )


def test_ledger_records_each_step_once(spark, tmp_path):
    ledger = Ledger(Location(spark, str(tmp_path / "ledger")))
    assert ledger.steps() == [] and "load" not in ledger
    ledger.record("load", rows=3)
    assert ledger.steps() == ["load"] and ledger["load"] == {"rows": 3}
    with pytest.raises(FileExistsError):
        ledger.record("load")
    with pytest.raises(ValueError):
        ledger.record("../elsewhere")


@pytest.fixture
def table(spark, tmp_path):
    counts_table = PartitionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "week")
    counts_table.replace_all(make_df(spark, COUNTS_SCHEMA, [(1, 10), (2, 20), (3, 30)]))
    return counts_table


def add(stored, arrived):
    return union_by_name([stored, arrived]).groupBy("week").agg(F.sum("n").alias("n"))


def test_replace_slices_overwrites_or_clears_only_listed_partitions(
    spark, table, tmp_path
):
    files_before = list_data_files(tmp_path)
    table.replace_slices(
        make_df(spark, COUNTS_SCHEMA, [(2, 21), (4, 40)]), [1, 2, 4, 5]
    )
    assert values(table.read()) == [(2, 21), (3, 30), (4, 40)]
    assert values(table.read([3, 9])) == [(3, 30)]
    assert get_rewritten_partitions(files_before, tmp_path) == ["1", "2", "4"]


def test_batch_merge_is_idempotent_and_logs_changes(spark, table):
    merger = BatchMerger(table, keep=F.col("n") != 0, log=lambda df: df.filter("n = 0"))
    for _ in range(2):
        merger.merge("a", make_df(spark, COUNTS_SCHEMA, [(1, -10), (2, 1)]), add)
    assert values(table.read()) == [(2, 21), (3, 30)]
    assert values(merger.logged("a")) == [(1, 0)]


def test_retry_after_partial_overwrite_applies_batch_exactly_once(
    spark, table, monkeypatch
):
    batch_df = make_df(spark, COUNTS_SCHEMA, [(1, 1), (2, 2)])
    original_replace_slices = table.replace_slices

    def fail_after_partial_overwrite(df, partitions):
        original_replace_slices(df.filter("week = 1"), partitions)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "replace_slices", fail_after_partial_overwrite)
        BatchMerger(table).merge("first-try", batch_df, add)
    assert values(table.read()) == [(1, 11), (3, 30)]

    with pytest.raises(RuntimeError, match="first-try was stopped halfway"):
        BatchMerger(table).merge("next", batch_df, add)
    BatchMerger(table).merge("first-try", batch_df, add)
    BatchMerger(table).merge("next", batch_df, add)
    assert values(table.read()) == [(1, 12), (2, 24), (3, 30)]


@pytest.fixture
def log(spark, tmp_path):
    def sum_by_week(df):
        return df.groupBy("week").agg(F.sum("n").alias("n"))

    return BatchLog(
        spark, str(tmp_path), COUNTS_SCHEMA, "week", sum_by_week, compact_every=2
    )


def test_batch_log_append_is_idempotent(spark, log):
    for batch_id, n in [(0, 1), (1, 2), (1, 2)]:
        stored_df, partitions = log.append(
            batch_id, make_df(spark, COUNTS_SCHEMA, [(1, n)])
        )
    assert (values(stored_df), partitions) == ([(1, 2)], ["1"])
    assert values(log.read()) == [(1, 3)] and 1 in log and 2 not in log
    with pytest.raises(ValueError, match="comes after"):
        log.append(0, stored_df)


def test_compaction_limits_batch_folders_and_skips_unchanged_partitions(
    spark, log, tmp_path
):
    for batch_id in range(7):
        log.append(
            batch_id, make_df(spark, COUNTS_SCHEMA, [(1 if batch_id else 9, 10)])
        )
        if batch_id == 2:
            files_before = list_data_files(tmp_path / "settled")
    assert len(list((tmp_path / "recent").iterdir())) == 2
    assert get_rewritten_partitions(files_before, tmp_path / "settled") == ["1"]
    assert values(log.read()) == [(1, 60), (9, 10)] and log.slices() == ["1", "9"]
    assert values(log.parts([1])) == [(1, 10), (1, 50)]


def test_interrupted_compaction_blocks_reads_and_resumes_on_append(
    spark, log, monkeypatch
):
    original_replace_slices = PartitionedTable.replace_slices

    def fail_after_write(table, df, partitions):
        original_replace_slices(table, df, partitions)
        raise ConnectionError

    log.append(0, make_df(spark, COUNTS_SCHEMA, [(1, 1)]))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "replace_slices", fail_after_write)
        log.compact()
    with pytest.raises(RuntimeError, match="being compacted"):
        log.read()
    log.append(1, make_df(spark, COUNTS_SCHEMA, [(1, 2)]))
    assert values(log.read()) == [(1, 3)]
