"""Run Python on the executors, for the few steps that cannot be written as column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from contextlib import closing
from io import BytesIO
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialrank.sources.scratch import get_application_folder

Columns = Mapping[str, Any]

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_groups(
    rows: DataFrame,
    keys: Iterable[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each group as an Arrow table. The caller must bound the group size."""
    distribute_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(compute(group), arrow_schema)

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def distribute_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per context, unless it was submitted as an archive."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    target = get_application_folder(spark) / f"{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
    with closing(target.file_system.create(target.hadoop_path)) as stream:
        stream.write(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
    _contexts_with_package.add(spark.sparkContext)
