"""Run vectorised functions over a corpus on the executors, in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialrank.functions import ColumnOrName, as_column
from dialrank.llm import arrays
from dialrank.operators.groups import top_per_group
from dialrank.operators.tasks import Columns, distribute_package

_SLICE_SIZE = 1 << 20


def sanitize_utf8(column: ColumnOrName) -> Column:
    """Cast the column to a valid UTF-8 string, which Arrow requires but Spark does not enforce."""
    return F.make_valid_utf8(as_column(column).cast("string"))


def uniform(*columns: ColumnOrName) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def bottom_k_prefilter(
    random_value: Column, k: int, population_size: Column | int
) -> Column:
    """Return a predicate that keeps about the ``2 * k`` lowest values, for any population size."""
    return random_value * population_size < 2 * k + 100


def temp_column_name() -> str:
    """Return a unique column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def deduplicate_by_key(docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Drop rows with a null key and, for each key, keep the row whose text sorts first."""
    rank_col = temp_column_name()
    keyed_docs = docs.where(F.col(key_col).isNotNull())
    return top_per_group(
        keyed_docs, [key_col], [F.asc_nulls_last(text_col)], 1, rank_col
    ).drop(rank_col)


def with_arrow_columns(
    rows: DataFrame, compute: Callable[..., Columns], schema: str, *inputs: ColumnOrName
) -> DataFrame:
    """Add or replace the columns in ``schema`` by running ``compute`` as an Arrow UDF.

    ``compute`` receives one Arrow array per input and returns a value for each row. Only the inputs
    are sent to Python. The first input, a string or list column, determines how batches are sliced.
    """
    distribute_package(rows.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_batch(batch if isinstance(batch, tuple) else [batch]):
                yield pa.RecordBatch.from_pydict(
                    compute(*chunk), arrow_schema
                ).to_struct_array()

    # Wrap the UDF in a generator so it is evaluated once, even if a later filter uses its result.
    rename_map = {temp_column_name(): name for name in output_schema.names}
    result = rows.select(
        "*", F.inline(F.array(process_batches(*inputs))).alias(*rename_map)
    )
    return result.drop(*output_schema.names).withColumnsRenamed(rename_map)


def map_slices(
    rows: DataFrame, compute: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``compute`` to all columns of each batch slice. It may yield any number of rows."""
    distribute_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch.columns):
                for columns in compute(*chunk):
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def _split_batch(columns: Iterable[pa.Array]) -> Iterator[list[pa.Array]]:
    """Split a batch at row boundaries to bound working memory regardless of batch size."""
    first_column, *_ = columns
    if pa.types.is_primitive(first_column.type):
        yield list(columns)
        return
    length_fn = (
        pc.list_value_length
        if pa.types.is_nested(first_column.type)
        else pc.binary_length
    )
    for row_slice in arrays.iter_chunks(
        length_fn(first_column).fill_null(0).to_numpy(), _SLICE_SIZE
    ):
        yield [column[row_slice] for column in columns]
