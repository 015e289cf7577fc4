from __future__ import annotations

from datetime import datetime

import pytest

from dialrank.config import DEFAULT_PERIOD, Period
from dialrank.plans.daily_table import DailyTotalsTable
from dialrank.plans.rank_table import RankTable, require_keys
from dialrank.sources.schemas import RANK_HISTORY
from dialrank.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql_definition,
    list_data_files,
    parse_date,
    facts,
    make_df,
    get_rewritten_partitions,
    values,
    warehouse,
)

JUNE = parse_date("2024-06-01")
LATE_ARRIVAL = {"loaded_at": datetime(2024, 6, 1)}


@pytest.fixture
def odd(spark, odd_folder):
    return Warehouse.from_parquet(spark, odd_folder)


def test_rejects_rank_row_with_null_key(spark):
    null_key_row = {
        "rep_id": 1,
        "snapshot_date": parse_date("2024-03-17"),
        "segment_key": -1,
    }
    with pytest.raises(Exception, match="a rank row has a null key"):
        require_keys(make_df(spark, RANK_HISTORY, [null_key_row])).collect()


def test_backfill_fully_overwrites_existing_table(spark, tmp_path):
    table = RankTable(spark, str(tmp_path))
    inputs = warehouse(spark, fact_calls=facts(1, "2024-01-02"))
    table.backfill(inputs, Period(run_date=parse_date("2024-01-21")))
    table.backfill(inputs, Period(run_date=parse_date("2024-01-13")))
    assert values(table.read(), "snapshot_date") == [(parse_date("2024-01-07"),)]
    assert table.finished_sundays() == {
        parse_date("2023-12-31"): 1,
        parse_date("2024-01-07"): 1,
    }


def test_weekly_append_writes_only_its_snapshot_partition(
    spark, odd, odd_folder, tmp_path
):
    table = RankTable(spark, str(tmp_path))
    table.backfill(odd, Period(run_date=parse_date("2024-06-22")))
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        table.append(odd, parse_date("2024-06-26"))
    assert get_rewritten_partitions(files_before, tmp_path) == ["2024-06-23"]
    assert_matches_sql_definition(table.read(), odd_folder, "rank_history")


def test_resume_skips_completed_snapshots_and_overwrites_uncommitted_data(
    spark, odd, odd_folder, tmp_path
):
    table = RankTable(spark, str(tmp_path))
    table.resume(odd, DEFAULT_PERIOD, sundays_per_step=20, max_steps=1)
    completed_dates = DEFAULT_PERIOD.sundays[:20]
    pending_dates = DEFAULT_PERIOD.sundays[20:]
    uncommitted_df = table.read(completed_dates[:1]).drop("snapshot_date")
    uncommitted_df.write.parquet(str(tmp_path / f"snapshot_date={pending_dates[0]}"))
    files_before = list_data_files(tmp_path)

    RankTable(spark, str(tmp_path)).resume(odd, DEFAULT_PERIOD)
    assert get_rewritten_partitions(files_before, tmp_path) == [
        str(sunday) for sunday in pending_dates
    ]
    assert_matches_sql_definition(table.read(), odd_folder, "rank_history")
    run_by_snapshot = dict(values(table.summary(), "snapshot_date", "written_by_run"))
    assert run_by_snapshot == dict.fromkeys(completed_dates, 1) | dict.fromkeys(
        pending_dates, 2
    )


def test_late_arriving_order_restates_affected_snapshots_and_peer_ranks(
    spark, tmp_path
):
    period = Period(run_date=parse_date("2024-01-21"))
    table = RankTable(spark, str(tmp_path))
    inputs = warehouse(
        spark,
        fact_calls=facts(1, "2024-01-02", 5)
        + facts(2, "2024-01-02", 5)
        + facts(3, "2024-01-02", language_id=2)
        + facts(3, "2024-01-16", language_id=2, **LATE_ARRIVAL),
        fact_orders=facts(1, "2024-01-16", **LATE_ARRIVAL)
        + facts(4, "2024-01-16", **LATE_ARRIVAL),
    )
    table.backfill(inputs.loaded(before=JUNE), period)
    files_before = list_data_files(tmp_path)

    changes_df = table.restate(inputs, period, JUNE, "june")
    columns = ["rep_id", "change_kind", "old_rank_calls", "rank_calls"]
    expected = [
        (1, "rank", 1, 3),
        (2, "rank", 3, 1),
        (3, "counts", 2, 2),
        (4, "added", None, -1),
    ]
    assert values(changes_df, *columns) == expected
    assert get_rewritten_partitions(files_before, tmp_path) == ["2024-01-21"]

    restated_rows = values(table.read())
    assert values(table.restate(inputs, period, JUNE, "june"), *columns) == expected
    assert values(table.restate(inputs, period, JUNE, "once-more")) == []
    assert (
        values(table.restate(inputs, period, parse_date("2024-07-01"), "nothing-late"))
        == []
    )
    assert values(table.read()) == restated_rows


def test_restated_table_matches_full_backfill(spark, odd, odd_folder, tmp_path):
    table = RankTable(spark, str(tmp_path))
    table.backfill(odd.loaded(before=JUNE), DEFAULT_PERIOD)
    table.restate(odd, DEFAULT_PERIOD, JUNE, "june")
    assert_matches_sql_definition(table.read(), odd_folder, "rank_history")


def test_merge_inserts_updates_and_deletes_only_in_affected_partitions(spark, tmp_path):
    inputs = warehouse(
        spark,
        fact_calls=facts(1, "2024-03-01")
        + facts(None, "2024-03-02")
        + facts(None, "2024-03-02", **LATE_ARRIVAL)
        + facts(2, "2024-03-02")
        + facts(3, "2024-03-02", **LATE_ARRIVAL),
        fact_upsales=facts(4, "2024-03-03", upsales=5)
        + facts(4, "2024-03-03", upsales=-5, **LATE_ARRIVAL),
    )
    table = DailyTotalsTable(spark, str(tmp_path))
    table.rebuild(inputs.loaded(before=JUNE), DEFAULT_PERIOD)
    files_before = list_data_files(tmp_path)

    for _ in range(2):
        changes_df = table.merge_facts(
            inputs.loaded(since=JUNE), "june", DEFAULT_PERIOD
        )
        expected = [(None, "update", 2), (3, "insert", 1), (4, "delete", 0)]
        assert values(changes_df, "rep_id", "change_kind", "calls") == expected
        assert values(table.read(), "rep_id", "calls") == [
            (None, 2),
            (1, 1),
            (2, 1),
            (3, 1),
        ]
    assert get_rewritten_partitions(files_before, tmp_path) == [
        "2024-03-02",
        "2024-03-03",
    ]


def test_merged_totals_match_full_rebuild(spark, odd, odd_folder, tmp_path):
    table = DailyTotalsTable(spark, str(tmp_path), slice_by="rank_date")
    table.rebuild(odd.loaded(before=JUNE), DEFAULT_PERIOD)
    table.merge_facts(odd.loaded(since=JUNE), "june", DEFAULT_PERIOD)
    assert_matches_sql_definition(table.read(), odd_folder, "daily_activity_totals")
