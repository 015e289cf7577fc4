"""Lossless export and import of the KPI sheet as CSV, JSON Lines or Parquet."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dialrank.sources.checking import read_parquet, require_json_keys
from dialrank.sources.files import Location, create_overwrite_writer
from dialrank.sources.schemas import KPI, TEXT, check_schema, schema

_EXPORT_LABEL = "KPI export"
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Names may contain newlines, so CSV files are not splittable and must stay small.
WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, "maxRecordsPerFile": 1_000_000},
    "json": {"ignoreNullFields": False},
    "parquet": {},
}
FORMATS = tuple(WRITE_OPTIONS)


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )


def write_dataset(rows: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Overwrite the dataset at ``path``, writing strings unchanged and JSON nulls explicitly."""
    _check_format(file_format)
    create_overwrite_writer(rows, path).format(file_format).options(
        **WRITE_OPTIONS[file_format]
    ).save()


def read_json(spark: SparkSession, path: str, expected_schema: StructType) -> DataFrame:
    """Read JSON Lines with an explicit schema; a malformed record fails the job."""
    return spark.read.schema(expected_schema).option("mode", "FAILFAST").json(str(path))


def sort_by_date(kpi: DataFrame) -> DataFrame:
    """Sort the KPI sheet by date, then by rep so a high-volume day can span several partitions."""
    return kpi.select(KPI.names).orderBy("activity_date", "rep_id")


def export_kpi(kpi: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write the KPI sheet sorted by date, both within files and across files in name order."""
    write_dataset(sort_by_date(kpi), path, file_format)


def read_kpi_export(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    columns: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read a KPI export using the declared KPI schema.

    ``columns`` maps KPI column names to source column names where they differ, for example
    ``{"activity_date": "Day"}``. Every CSV or JSON file is checked for missing columns. For Parquet,
    only one file is checked; ``strict`` checks all of them, at the cost of column pruning.
    """
    _check_format(file_format)
    column_mapping = dict(zip(KPI.names, KPI.names)) | dict(columns or {})
    if unknown_columns := sorted(set(column_mapping) - set(KPI.names)):
        raise ValueError(f"the KPI sheet has no column {', '.join(unknown_columns)}")
    expected_schema = schema(
        **{column_mapping[column.name]: column.dataType for column in KPI}
    )

    Location(spark, path).require(_EXPORT_LABEL)
    if file_format == "parquet":
        df = read_parquet(spark, path, expected_schema, _EXPORT_LABEL, strict)
    elif file_format == "json":
        require_json_keys(spark, path, expected_schema, _EXPORT_LABEL)
        df = read_json(spark, path, expected_schema)
    else:
        df = _read_csv(spark, str(path), expected_schema)
    return df.selectExpr(
        *(f"`{source_name}` AS {name}" for name, source_name in column_mapping.items())
    )


def read_kpi_input(spark: SparkSession, folder: str) -> DataFrame:
    """Read the KPI export stored alongside the input tables in ``folder``."""
    return read_kpi_export(spark, f"{folder}/kpi_export.parquet")


def _read_csv(spark: SparkSession, path: str, expected_schema: StructType) -> DataFrame:
    """Read CSV by column name, allowing reordered or extra columns in manually created exports."""
    options = {**_CSV_DIALECT, "multiLine": True}
    header = spark.read.options(**options).csv(path).columns
    expected_types = {column.name: column.dataType for column in expected_schema}
    file_schema = schema(**{name: expected_types.get(name, TEXT) for name in header})
    check_schema(file_schema, expected_schema, f"{_EXPORT_LABEL} at {path}")
    # By default, a quoted empty string is read as null. With a nullValue that matches no real
    # string, only unquoted empty fields are.
    strict_options = {
        "nullValue": uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(file_schema).options(**options, **strict_options).csv(path)
