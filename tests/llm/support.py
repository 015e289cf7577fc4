"""Synthetic text generators and edge cases that every corpus operator must handle."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dialrank.sources.schemas import INT, LONG, TEXT, schema
from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
LABELS_SCHEMA = schema(doc_id=LONG, toxic=INT)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

SYLLABLES = {
    "aa": "ka lo mi ra tu ne shi po va de".split(),
    "bb": "sch ung keit ber ach ein lich ver tz ö".split(),
    "cc": "да ро ли ст во на же ку пр ый".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\x00b c d   e\x1cf\x85g",
    "İSTANBUL ǅ straße 👩‍👩‍👧 漢字かな é",
    "x" * 30_000,
    "la " * 25_000,
]


def words(rng: Random, n_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(rng: Random, n_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, n_words, language))


def make_document_row(
    doc_id: int | None, text: str | None, lang="aa", source="web"
) -> tuple[Any, ...]:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [make_document_row(*id_and_text) for id_and_text in enumerate(texts)],
    )


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return docs.withColumns({name: F.lit("clash") for name in names})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def write_corpus(
    folder: Path, docs: Iterable[Sequence[Any]], labels: Iterable[Sequence[Any]] = ()
) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), folder / "documents.parquet"
    )
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), folder / "labels.parquet")
    return str(folder)


def run_sql(folder: str | Path, table: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()
