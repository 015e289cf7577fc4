from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
from pytest import approx

from dialrank.definitions import load_sql_definition
from dialrank.llm import arrays, near_duplicates, queries, superminhash
from dialrank.llm.components import connected_components
from dialrank.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_document_row,
    run_sql,
    reference_connected_components,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, make_df, setting, values


def shingles(text, size):
    tokens = [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def overlapping_pairs(n_pairs, shared, own):
    """Generate consecutive pairs of random sets, each pair with ``shared`` elements in common."""
    random_integers = np.random.default_rng(1).integers
    elements = random_integers(0, 2**64, (n_pairs, 2, shared + own), np.uint64)
    elements[:, 1, :shared] = elements[:, 0, :shared]
    return elements.ravel(), np.arange(2 * n_pairs + 1) * (shared + own)


def test_shingle_set_sizes_match_brute_force():
    texts = [*EDGE_CASE_TEXTS, "A b a B a b", "É é É", "a b c d"]
    for size in (1, 2, 5):
        _, offsets = superminhash.shingle_sets(pa.array(texts), size)
        assert np.diff(offsets).tolist() == [
            len(shingles(text, size)) for text in texts
        ]


def test_early_termination_does_not_change_signatures():
    offsets = arrays.lengths_to_offsets([1, 0, 3, 40, 500])
    n_slots = 31
    elements = arrays.mix64(np.arange(offsets[-1]))
    first_slot, stride = superminhash.slot_permutations(elements, n_slots)
    expected = np.full((5, n_slots), superminhash.EMPTY)
    for rank in range(n_slots):
        indices = (
            arrays.offsets_to_row_indices(offsets),
            (first_slot + rank * stride) % n_slots,
        )
        np.minimum.at(
            expected, indices, superminhash.candidate_slot_values(elements, rank)
        )
    assert (
        superminhash.compute_signatures(elements, offsets, n_slots) == expected
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    signatures = superminhash.compute_signatures(
        *overlapping_pairs(2000, shared=20, own=10), slots=127
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 127


def test_pairs_at_similarity_threshold_share_a_band_key():
    for n_unique in (1, 20):
        keys = superminhash.band_keys(
            *overlapping_pairs(1500, 8 * n_unique, n_unique), bands=48, rows=7
        )
        assert (keys[::2] == keys[1::2]).any(axis=1).all()


def test_connected_components_handles_long_paths_and_high_degree_node(
    spark, split_groups
):
    rng = Random(2)
    path = rng.sample(range(-60, 60), 120)
    edges = [*zip(path[:70], path[1:70]), *zip(path[70:], path[71:]), (500, 500)]
    edges += [(300, neighbor) for neighbor in range(200, 300)] * 2
    rng.shuffle(edges)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "40"):
        components_df = connected_components(make_df(spark, "a long, b long", edges))
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert values(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_HUB_BLOCK", 5000)
    monkeypatch.setattr(near_duplicates, "_SEARCH_BLOCK", 10_000)
    monkeypatch.setattr(near_duplicates, "_FEW_BLOCKS", 1)
    rng = Random(3)

    def replace_random_words(tokens, n):
        positions = rng.sample(range(len(tokens)), n)
        return [
            f"new{rng.random()}" if i in positions else word
            for i, word in enumerate(tokens)
        ]

    original = words(rng, 100)
    chain = [words(rng, 100)]
    passage = words(rng, 40)
    for _ in range(30):
        chain.append(replace_random_words(chain[-1], 4))
    word_lists = [
        replace_random_words(original, rng.randrange(10)) for _ in range(150)
    ] + chain
    word_lists += [passage + words(rng, rng.randrange(2, 25)) for _ in range(60)]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "a b c d e",
        "A b  c d e f",
        "a b c d",
    ]
    rng.shuffle(texts)

    shingle_sets = [shingles(text, 2) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    expected = [
        (n, len(shingle_sets[n]), roots[n], roots[n] == n) for n in sorted([*roots, 7])
    ]

    rows = [
        make_document_row(*record)
        for record in [*enumerate(texts), (7, texts[7]), (None, "one")]
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "id", "component", "kept"
    )
    groups_df = find_near_duplicate_groups(docs_df, SimilarityConfig(shingle_words=2))
    assert values(groups_df) == [(None, 1, None, True), *expected]


def test_sample_documents_match_sql_definition(spark, samples):
    expected = run_sql(
        samples / "sf0.01", "documents", load_sql_definition("near_duplicates")
    )
    assert_same_rows(
        queries.near_duplicates(spark, str(samples / "sf0.01")).toArrow(), expected
    )


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_SEARCH_BLOCK", 10_000)
    tile_row_counts = []
    original_map_groups = near_duplicates.map_groups

    def spy_map_groups(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_map_groups(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    rng = Random(4)
    header = words(rng, 300)

    def count_searched_rows(n_pages):
        pages = [header + words(rng, 100) for _ in range(n_pages)]
        # Add ten pages, each sharing just enough body text with one other page to be a near duplicate.
        pages += [page[:358] + words(rng, 42) for page in pages[:10]]
        rows = [make_document_row(n, " ".join(page)) for n, page in enumerate(pages)]
        groups_df = find_near_duplicate_groups(
            make_df(spark, DOCUMENTS_SCHEMA, rows), SimilarityConfig(shingle_words=2)
        )
        dropped = values(groups_df.filter("NOT kept"), "doc_id", "component_id")
        assert dropped == [(n_pages + n, n) for n in range(10)]
        return tile_row_counts[-1]

    assert count_searched_rows(2000) < 2.6 * count_searched_rows(1000)


def test_key_with_two_texts_merges_groups_and_is_deduplicated(spark):
    texts_by_id = {1: ["a b c"], 2: ["x y z"], 3: ["a b c", "x y z"], 4: ["p q", "m n"]}
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            make_document_row(n, text)
            for n, texts in texts_by_id.items()
            for text in texts
        ],
    )
    assert (
        values(find_near_duplicate_groups(docs_df), "component_id")
        == [(1,)] * 4 + [(4,)] * 2
    )
    assert values(drop_near_duplicates(docs_df), "doc_id", "text") == [
        (1, "a b c"),
        (4, "m n"),
    ]
