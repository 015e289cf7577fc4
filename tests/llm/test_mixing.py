from __future__ import annotations

import pytest
from pytest import approx

from dialrank.llm.mixing import NestedTarget, sample_mix, plan_mix
from tests.support import make_df, values

TARGETS = {
    "source": {"big": 1, "small": 1, None: 1},
    "lang": {"en": 3, "de": 2},
    "topic": {0: 0.3, 1: 0.7, "absent": 5},
}


@pytest.fixture
def corpus(spark):
    """Build a corpus in which one source has half the rows and is skewed towards one language."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE id % 4 WHEN 0 THEN 'small' WHEN 1 THEN NULL ELSE 'big' END AS source",
        "if(id % 7 < if(id % 4 < 2, 3, 6), 'en', 'de') AS lang",
        "int(id % 11 < 6) AS topic",
        "10 + id % 13 AS n_tokens",
        "'clash' AS probability",
    )


def probabilities(plan):
    return [row[-1] for row in values(plan.cells)]


def test_mix_meets_all_targets_and_is_deterministic(corpus):
    plan = plan_mix(corpus, TARGETS, budget_share=0.4)
    result = sample_mix(corpus, plan).toPandas().fillna("none")
    budget = 0.4 * result.n_tokens.sum()
    target_shares = {"source": [1 / 3] * 3, "lang": [0.4, 0.6], "topic": [0.3, 0.7]}
    assert plan.largest_miss < 1e-6
    for column, shares in target_shares.items():
        expected = (result.n_tokens * result.probability).groupby(result[column]).sum()
        sampled = (result.n_tokens * result.selected).groupby(result[column]).sum()
        assert list(expected / budget) == approx(shares)
        assert list(sampled / budget) == approx(shares, abs=0.015)
    resampled = sample_mix(corpus.repartition(3), plan).where("selected")
    assert values(resampled, "doc_id") == [
        (doc_id,) for doc_id in sorted(result.doc_id[result.selected])
    ]


def test_raking_preserves_corpus_odds_ratios(corpus):
    plan = plan_mix(corpus, {"lang": 0.0, "topic": {0: 1, 1: 2}}, budget_share=0.2)
    de_0, de_1, en_0, en_1 = probabilities(plan)
    assert de_0 * en_1 == approx(de_1 * en_0)


@pytest.mark.parametrize("max_local_cells", [2, 3])
def test_undersized_stratum_is_fully_sampled_and_shortfall_is_logged(
    spark, caplog, max_local_cells
):
    rows = [("big", 990), ("small", 10), ("unwanted", 1000), ("big", None), ("big", -5)]
    docs = make_df(spark, "source string, n_tokens long", rows)
    plan = plan_mix(
        docs, {"source": {"big": 1, "small": 1}}, 0.1, max_local_cells=max_local_cells
    )
    assert probabilities(plan) == approx([100 / 990, 1, 0])
    assert plan.largest_miss == approx(0.45) and "misses a target by 45%" in caplog.text


@pytest.mark.parametrize("max_local_cells", [0, 100])
def test_probabilities_match_reference_raking(spark, max_local_cells):
    cells = {
        (None, "de"): 500,
        (None, "en"): 900,
        ("web", "de"): 1100,
        ("web", "en"): 2100,
    }
    targets, fitted = {
        "source": {None: 0.4, "web": 0.6},
        "lang": {"de": 0.5, "en": 0.5},
    }, dict(cells)
    for axis, shares in [*enumerate(targets.values())] * 50:
        marginals = {
            level: sum(n for cell, n in fitted.items() if cell[axis] == level)
            for level in shares
        }
        fitted = {
            cell: n * 1150 * shares[cell[axis]] / marginals[cell[axis]]
            for cell, n in fitted.items()
        }

    rows = [(*cell, n) for cell, n in cells.items()]
    docs = make_df(spark, "source string, lang string, n_tokens long", rows)
    plan = plan_mix(docs, targets, budget_share=0.25, max_local_cells=max_local_cells)
    assert probabilities(plan) == approx(
        [fitted[cell] / n for cell, n in cells.items()]
    )


def test_nested_target_allocates_parent_token_budget(spark):
    rows = [
        ("de", "de/0", 400),
        ("en", "en/0", 1000),
        ("en", "en/1", 180),
        ("en", "en/2", 20),
    ]
    docs = make_df(spark, "lang string, topic string, n_tokens long", rows)
    plan = plan_mix(
        docs, {"lang": 0.0, "topic": NestedTarget("lang", 0.0)}, budget_share=0.25
    )
    assert probabilities(plan) == approx([200 / 400, 90 / 1000, 90 / 180, 1])
