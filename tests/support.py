"""Helpers for building small test inputs and comparing results with their SQL definitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from io import StringIO
from itertools import count
from math import isclose
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from dialrank.config import SEGMENT_KEYS, sunday_on_or_before
from dialrank.definitions import load_sql_definition
from dialrank.sources.schemas import INPUTS, KPI, WAREHOUSE
from dialrank.sources.warehouse import Warehouse

Record = dict[str, Any]

CODING = SEGMENT_KEYS["Coding"]
HEBREW = SEGMENT_KEYS["Hebrew Related"]
MUSIC, CHESS, UNCATEGORISED = 1, 2, 3
ENGLISH, SPANISH = 1, 2
QUALITY, FLAG_ONLY, TYPE_ONLY = 1, 2, 3
NEW, RENEWAL = 1, 2

_row_ids = count(1)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def make_arrow_table(
    schema: StructType, rows: Iterable[Record | Sequence[Any]]
) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    schema: StructType | str,
    rows: Iterable[Record | Sequence[Any]],
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_inputs(
    input_dir: Path, tables: Mapping[str, Iterable[Record | Sequence[Any]]]
) -> str:
    """Write every declared input to ``input_dir`` as Parquet. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUTS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def facts(rep_id: int | None, when: str, n: int = 1, **columns: Any) -> list[Record]:
    """Build ``n`` rows for any fact table.

    Defaults to qualifying Coding facts in English, loaded the next day.
    """
    activity_ts = datetime.fromisoformat(when)
    defaults = {
        **dict.fromkeys(
            ["call_counter", "lead_counter", "order_counter", "student_counter"], 1
        ),
        **dict.fromkeys(["order_type_id", "first_order_type_id"], NEW),
        "activity_ts": activity_ts,
        "loaded_at": activity_ts + timedelta(days=1),
        "rep_id": rep_id,
        "semester_key": CODING,
        "language_id": ENGLISH,
        "action_id": 3,
        "status_id": QUALITY,
    }
    id_columns = ["call_id", "lead_event_id", "order_id", "acquisition_id", "upsale_id"]
    return [
        dict.fromkeys(id_columns, next(_row_ids)) | defaults | columns for _ in range(n)
    ]


def make_dimensions() -> dict[str, list[Sequence[Any]]]:
    """Build the default dimension tables and a roster of reps 1 to 9 for the first half of 2024."""
    sundays = [parse_date("2023-12-31") + timedelta(weeks=week) for week in range(26)]
    other_semesters = [
        (MUSIC, "Music"),
        (CHESS, "Chess"),
        (UNCATEGORISED, None),
        (-1, None),
    ]
    return {
        "dim_semester": [(key, name) for name, key in SEGMENT_KEYS.items()]
        + other_semesters,
        "dim_lead_status": [
            (QUALITY, "Quality Lead", "Quality"),
            (FLAG_ONLY, "Quality Lead", "Recycled"),
            (TYPE_ONLY, None, "Quality"),
        ],
        "dim_order_type": [(NEW, "New"), (RENEWAL, "Renewal")],
        "dim_language": [(ENGLISH, "English"), (SPANISH, "Spanish")],
        "dim_rep": [
            (rep, f"rep {rep}", parse_date("2020-01-01")) for rep in range(1, 10)
        ],
        "roster": [(rep, sunday) for rep in range(1, 10) for sunday in sundays],
    }


def warehouse(
    spark: SparkSession, **tables: Iterable[Record | Sequence[Any]]
) -> Warehouse:
    """Build a Warehouse from ``tables``. Omitted dimensions use defaults; omitted facts are empty."""
    rows_by_table = make_dimensions() | tables
    return Warehouse(
        lambda name: make_df(spark, WAREHOUSE[name], rows_by_table.get(name, []))
    )


def kpi_row(
    rep_id: int = 1, when: str = "2024-03-05", revenue: Any = None, **columns: Any
) -> Record:
    """Build one KPI row, defaulting to Coding in English with no measures or ranks."""
    amount = None if revenue is None else Decimal(str(revenue))
    return {
        "activity_date": parse_date(when),
        "rank_date": sunday_on_or_before(parse_date(when)),
        "segment": "Coding",
        "language_name": "English",
        "rep_id": rep_id,
        "stat_revenue": amount,
        "actual_revenue": amount,
    } | columns


def make_kpi_df(spark: SparkSession, *rows: Record) -> DataFrame:
    return make_df(spark, KPI, rows)


def values(df: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sort_rows(tuple(row) for row in df.select(*(columns or "*")).collect())


def _sort_rows(rows: Iterable[tuple[Any, ...]]) -> list[tuple[Any, ...]]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query_sql(input_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUTS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_reference_rows(input_dir: str | Path, name: str) -> list[Record]:
    """Run the SQL definition ``name`` on the tables in ``input_dir`` and return its rows."""
    return query_sql(input_dir, load_sql_definition(name)).to_pylist()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Only floats use a tolerance."""
    assert _column_types(actual) == _column_types(expected)
    sort_columns = sorted(
        actual.column_names, key=lambda c: pa.types.is_floating(actual[c].type)
    )
    actual_rows, expected_rows = (
        _sort_rows(zip(*(table[column].to_pylist() for column in sort_columns)))
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{sort_columns}\n{actual_row}\n{expected_row}"


def _column_types(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _values_match(value: Any, wanted: Any) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted


def assert_matches_sql_definition(
    df: DataFrame, input_dir: str | Path, name: str
) -> None:
    assert_same_rows(df.toArrow(), query_sql(input_dir, load_sql_definition(name)))


def list_data_files(table_dir: Path) -> dict[str, set[str]]:
    """Return the data file names per partition. Spark generates new names on every rewrite."""
    return {
        p.name.split("=")[1]: {f.name for f in p.glob("part-*")}
        for p in table_dir.glob("*=*")
    }


def get_rewritten_partitions(
    files_before: Mapping[str, set[str]], table_dir: Path
) -> list[str]:
    return sorted(
        name
        for name, files in list_data_files(table_dir).items()
        if files_before.get(name) != files
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark session config value for the duration of the block."""
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
