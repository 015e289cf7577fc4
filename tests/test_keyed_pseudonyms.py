"""Tests for keyed pseudonymization and key rotation. All keys are dummy test values."""

from __future__ import annotations

import json
import re

import numpy as np
import pytest
from pyspark.errors import PySparkException

from dialrank.functions.keyed import KeyedPseudonymizer
from dialrank.plans import queries
from dialrank.plans.keyed_bundle import KeyedBundle
from dialrank.reports.monthly import LIVE
from tests.support import (
    assert_matches_sql_definition,
    make_df,
    kpi_row,
    get_query_plan,
    make_kpi_df,
    values,
)

IDS = [-(2**63), -(2**32), *range(-1000, 1000), 2625, 11602, 2**32, 2**63 - 1]


def records(directory):
    return [
        json.loads(line)
        for f in directory.rglob("part-*")
        for line in f.read_text().splitlines()
    ]


def test_tokens_are_unique_reversible_and_uncorrelated_with_ids(spark):
    pseudonymizer, same_key, other_key = (
        KeyedPseudonymizer(spark, key) for key in ("one", "one", "ünö")
    )
    ids_df = make_df(spark, "id long", [(None,), *zip(IDS)])
    tokens_df = ids_df.withColumns(
        {"a": pseudonymizer.of("id"), "b": same_key.of("id"), "c": other_key.of("id")}
    )
    null_row, *rows = values(tokens_df.withColumn("back", same_key.rep_id("a")))
    _, tokens, same_key_tokens, other_key_tokens, recovered_ids = zip(*rows)
    assert (
        set(null_row) == {None}
        and tokens == same_key_tokens
        and list(recovered_ids) == IDS
    )
    assert len({*tokens, *other_key_tokens}) == 2 * len(IDS)
    assert all(re.fullmatch("Rep-[0-9A-F]{32}", token) for token in tokens)
    assert abs(np.corrcoef(np.argsort(tokens), np.arange(len(IDS)))[0, 1]) < 0.1
    assert (
        pseudonymizer._secret.hex() not in get_query_plan(tokens_df, "extended").lower()
    )


def test_key_rotation_preserves_per_rep_totals(spark, odd_folder, tmp_path):
    audit_df = queries.keyed_pseudonym_rotation(spark, odd_folder, str(tmp_path))
    for edition in ("old", "new"):
        edition_df = audit_df.filter(f"edition = '{edition}'").drop("edition")
        assert_matches_sql_definition(
            edition_df.drop("r"), odd_folder, "published_rep_totals"
        )
        published = records(tmp_path / edition / "facts")
        assert {tuple(record) for record in published} == {
            tuple(LIVE.short_keys.values())
        }
        assert sorted({(record["r"],) for record in published}) == values(
            edition_df, "r"
        )


def test_key_rotation_matches_publishing_with_new_key(spark, tmp_path):
    kpi_df = make_kpi_df(
        spark, *(kpi_row(rep, segment="Hebrew Related", calls=rep) for rep in range(40))
    )
    old_bundle = KeyedBundle(spark, str(tmp_path / "old"), "old", LIVE)
    old_bundle.publish(kpi_df)
    old_bundle.rotate(str(tmp_path / "rotated"), "new")
    KeyedBundle(spark, str(tmp_path / "direct"), "new", LIVE).publish(kpi_df)
    for dataset in ("facts", "meta", "retention"):
        rotated, direct = (
            [
                record | {"GeneratedAt": None}
                for record in records(tmp_path / name / dataset)
            ]
            for name in ("rotated", "direct")
        )
        assert rotated and rotated == direct

    with pytest.raises(PySparkException, match="was not made with this key"):
        KeyedBundle(spark, str(tmp_path / "old"), "guess", LIVE).rotate(
            str(tmp_path / "x"), "new"
        )
    assert not (tmp_path / "x").exists()
    for output_dir, key, error_pattern in [
        ("x", "", "empty"),
        ("x", "old", "differ"),
        ("old", "new", "place"),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            old_bundle.rotate(str(tmp_path / output_dir), key)
