from __future__ import annotations

from math import inf, nan
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from dialrank.definitions import load_sql_definition
from dialrank.llm import queries, search
from dialrank.llm.search import quantize_embeddings, top_k_search
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_df, get_query_plan, values


@pytest.mark.parametrize(("number", "exclude_self"), [("int", True), ("double", False)])
def test_sparse_search_over_many_shards_matches_brute_force(
    spark, number, exclude_self
):
    rng = Random(1)
    scale = 1 if number == "int" else 0.5
    vectors = {
        vec_id: {
            term: scale * rng.randint(-2, 2)
            for term in rng.sample(range(12), vec_id % 5)
        }
        for vec_id in range(-10, 110)
    }
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in vectors.items()
    ]
    rows += [
        rows[13],
        (None, [1], [9]),
        (200, None, None),
        (204, [1], [None]),
        (208, [1, 2], [9]),
    ]
    corpus_df = make_df(
        spark, f"vec_id long, terms array<int>, weights array<{number}>", rows
    )
    corpus_df = with_conflicting_columns(corpus_df, "score", "id", "shard")
    queries_df = corpus_df.filter("vec_id % 4 = 0")
    result_df = top_k_search(
        queries_df, corpus_df, 7, "vec_id", exclude_self, 999, block_bytes=600
    )

    expected = []
    for query_id in range(-8, 110, 4):
        scores = {
            vec_id: sum(
                weight * vector.get(term, 0)
                for term, weight in vectors[query_id].items()
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id or not exclude_self
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert values(result_df) == expected


@pytest.mark.parametrize("size", [0, 1, 8])
def test_edge_case_embeddings_match_sql_definition(spark, tmp_path, size):
    vectors = [[-0.001, 0.5], [1, None], None, [nan, 1], [inf, 1], [], [1], [2, 2]]
    columns = {
        "vec_id": pa.array(range(0, 25 * size, 25), pa.int64()),
        "embedding": pa.array(vectors[:size], pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    expected = run_sql(
        tmp_path, "embeddings", load_sql_definition("nearest_embeddings")
    )
    assert_same_rows(
        queries.nearest_embeddings(spark, str(tmp_path)).toArrow(), expected
    )


def test_sample_embeddings_match_sql_definition(spark, samples):
    expected = run_sql(
        samples / "sf0.01", "embeddings", load_sql_definition("nearest_embeddings")
    )
    assert_same_rows(
        queries.nearest_embeddings(spark, str(samples / "sf0.01")).toArrow(), expected
    )


def test_query_blocks_reuse_materialized_postings(spark, monkeypatch):
    plans, original_map_slices = [], search.map_slices

    def spy_map_slices(index_df, *args):
        plans.append(get_query_plan(index_df))
        return original_map_slices(index_df, *args)

    monkeypatch.setattr(search, "map_slices", spy_map_slices)
    vectors_df = quantize_embeddings(
        spark.range(6).selectExpr("id AS vec_id", "array(id, 1) AS embedding")
    )
    assert top_k_search(vectors_df, vectors_df, k=2, block_bytes=96).count() == 12
    assert len(plans) == 3 and len(set(plans)) == 1 and "Exchange" not in plans[0]


def test_score_overflowing_64_bits_raises(spark):
    def get_top_scores(*components):
        embeddings_df = make_df(
            spark, "vec_id long, embedding array<float>", enumerate(zip(components))
        )
        return values(
            top_k_search(
                quantize_embeddings(embeddings_df),
                quantize_embeddings(embeddings_df),
                k=1,
            ),
            "score",
        )

    assert get_top_scores(1.5e7, 1.0) == [(15_000_000 * 256 * 256,)] * 2
    with pytest.raises(PythonException, match="does not fit 64 bits"):
        get_top_scores(1.5e7, 1.5e7)
