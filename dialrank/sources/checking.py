"""Schema validation for input files. By default, Spark reads a missing column as nulls."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from dialrank.sources.files import Location
from dialrank.sources.schemas import (
    AMOUNT,
    DATE,
    INT,
    LONG,
    TEXT,
    TIME,
    SchemaError,
    check_schema,
)

# Per-type sentinel values that mark a column as missing from a file. They never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    LONG: "-9223372036854775783L",
    INT: "-2147483629",
    AMOUNT: "-9999999999999999.37BD",
    TEXT: "'<column absent from file>'",
    DATE: "DATE '1601-02-03'",
    TIME: "TIMESTAMP_NTZ '1601-02-03 04:05:06.789012'",
}
_SCAN_ERROR_PATTERN = re.compile(
    r"\[USER_RAISED_EXCEPTION\] (.*: column .+ is missing in \S+)"
    r"|PARQUET_COLUMN_DATA_TYPE_MISMATCH\] (.*)"
)


def read_parquet(
    spark: SparkSession,
    path: str,
    expected_schema: StructType,
    label: str,
    strict: bool = False,
) -> DataFrame:
    """Read the expected columns and any partition columns, after validating one file's schema.

    With ``strict``, the other files are validated during the scan; see ``read_parquet_strict``.
    """
    location = Location(spark, path)
    location.require(label)
    if not _footer_matches_schema(location.first_data_file(), expected_schema):
        check_schema(
            spark.read.parquet(location.path).schema,
            expected_schema,
            f"{label} at {path}",
        )
    if strict:
        return read_parquet_strict(spark.read, location.path, expected_schema, label)
    return spark.read.schema(expected_schema).parquet(location.path)


def read_parquet_strict(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    expected_schema: StructType,
    label: str,
) -> DataFrame:
    """Read Parquet, failing the scan on the executors if any file lacks an expected column.

    Each column gets a sentinel default, as with ``ADD COLUMN ... DEFAULT``, to distinguish a
    missing column from a null value. ``schema_errors`` converts the failure to a ``SchemaError``.
    """
    fields = [
        StructField(
            c.name,
            c.dataType,
            metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[c.dataType]},
        )
        for c in expected_schema
    ]
    checks = {
        c.name: F.expr(f"`{c.name}` = {_MISSING_COLUMN_SENTINELS[c.dataType]}")
        for c in expected_schema
    }
    missing_column = F.coalesce(
        *(F.when(is_missing, name) for name, is_missing in checks.items())
    )
    message = F.format_string(
        f"{label}: column %s is missing in %s", missing_column, "_metadata.file_path"
    )
    df = reader.schema(StructType(fields)).parquet(path)
    df = df.where(
        F.when(missing_column.isNull(), True).otherwise(F.raise_error(message))
    )
    for name in expected_schema.names:
        df = df.withMetadata(name, {})
    return df


@contextmanager
def schema_errors() -> Iterator[None]:
    """Raise ``SchemaError`` if a scan in the block fails on a missing column or type mismatch."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := _SCAN_ERROR_PATTERN.search(str(error)):
            raise SchemaError(match[1] or match[2]) from error
        raise


def require_json_keys(
    spark: SparkSession, path: str, expected_schema: StructType, label: str
) -> None:
    """Raise ``SchemaError`` if an expected column is absent from all records of a JSON Lines file.

    Individual records may omit a key, since many writers encode null that way.
    """
    file_path = F.col("_metadata.file_path")
    keys = F.json_object_keys("value")
    records = spark.read.text(str(path)).select(
        file_path.alias("file"), keys.alias("keys")
    )
    missing_columns = (
        F.when(~F.bool_or(F.array_contains("keys", n)), n)
        for n in expected_schema.names
    )
    files = records.groupBy("file").agg(F.coalesce(*missing_columns).alias("missing"))
    if violation := files.where("missing IS NOT NULL").first():
        raise SchemaError(
            f"{label}: column {violation.missing} is missing in {violation.file}"
        )


def _footer_matches_schema(file: Location | None, expected_schema: StructType) -> bool:
    """Check the Parquet footer for the expected columns and types, avoiding a schema inference job."""
    trailer = file.tail(8) if file else b""
    if not trailer.endswith(b"PAR1"):
        return False
    footer = file.tail(len(trailer) + int.from_bytes(trailer[:4], "little"))
    actual_types = {
        field.name: field.type for field in pq.read_schema(pa.BufferReader(footer))
    }
    return all(
        actual_types.get(column.name) == to_arrow_type(column.dataType)
        for column in expected_schema
    )
