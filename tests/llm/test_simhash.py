from __future__ import annotations

from random import Random

import numpy as np
import pytest
import xxhash

from dialrank.llm import queries
from dialrank.llm.corpus import read_table
from dialrank.llm.simhash import fingerprint_groups, simhash_groups
from dialrank.llm.vantage_tree import HALF_MASKS, VantageTree, find_near_pairs
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_document_row,
    collect_sorted,
    random_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import make_df, values


def reference_simhash(text):
    words = [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    is_near = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return set(map(tuple, np.argwhere(is_near).tolist()))


def make_clustered_fingerprints(seed):
    """Generate sparse and dense clusters, one varying only in the low 32 bits, and unrelated fingerprints."""
    rng = Random(seed)

    def make_cluster(size, bits, max_flips):
        center = rng.getrandbits(64)
        flips = (rng.sample(bits, rng.randint(0, max_flips)) for _ in range(size))
        return [
            center ^ sum(1 << bit for bit in flipped_bits) for flipped_bits in flips
        ]

    fingerprints = [
        fingerprint for _ in range(150) for fingerprint in make_cluster(6, range(64), 4)
    ]
    fingerprints += make_cluster(400, range(0, 64, 5), 8) + make_cluster(
        400, range(32), 7
    )
    return fingerprints + [rng.getrandbits(64) for _ in range(900)] + [0, 2**64 - 1]


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_near_pairs_from_both_trees_match_brute_force(max_distance):
    fingerprints = np.array(make_clustered_fingerprints(max_distance), np.uint64)
    batches = [
        pairs
        for mask in HALF_MASKS
        for pairs in find_near_pairs(fingerprints, fingerprints, mask, max_distance)
    ]
    actual = {
        pair
        for query_indices, match_indices in batches
        for pair in zip(query_indices.tolist(), match_indices.tolist())
    }
    assert actual == brute_force_near_pairs(fingerprints, max_distance)


def test_triangle_inequality_prunes_most_leaves():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 60_000, np.uint64)
    tree = VantageTree.fit(fingerprints, 10, HALF_MASKS[0], max_distance=3)
    assert len(tree.visits(fingerprints)[0]) < 0.02 * 2**10 * len(fingerprints)
    assert np.bincount(tree.homes(fingerprints)).max() < 4 * len(fingerprints) / 2**10


def test_tree_partitions_fingerprints_with_an_identical_half():
    fingerprints = np.random.default_rng(2).integers(0, 2**32, 20_000, np.uint64)
    tree = VantageTree.fit(fingerprints, 6, HALF_MASKS[1], max_distance=3)
    assert np.bincount(tree.homes(fingerprints)).max() < len(fingerprints) / 10


def test_groups_match_brute_force_when_skewed_shards_are_tiled(spark):
    fingerprints = make_clustered_fingerprints(7)
    fingerprints += [fingerprints[3]] * 1300
    roots = reference_connected_components(
        range(len(fingerprints)), brute_force_near_pairs(fingerprints)
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark,
        "doc_id long, fingerprint long",
        [*enumerate(signed_fingerprints), (-1, None)],
    )
    groups_df = fingerprint_groups(fingerprints_df, shard_size=150, max_sample=300)
    assert values(groups_df, "doc_id", "component_id") == [
        (-1, -1),
        *sorted(roots.items()),
    ]


def test_edge_case_documents_match_brute_force(spark):
    long_text = random_text(Random(1), 30_000)
    texts = [*EDGE_CASE_TEXTS, "ONE", "a b", "A  b\nc", "a b c", "a b c d", "É", "é"]
    texts += [long_text, long_text + " more"]
    fingerprints = [reference_simhash(text) for text in texts]
    roots = reference_connected_components(
        range(len(texts)), brute_force_near_pairs(fingerprints)
    )
    assert roots[1] == 0 and roots[texts.index(long_text) + 1] == texts.index(long_text)

    rows = [
        make_document_row(*record)
        for record in [*enumerate(texts), (3, "one"), (None, "one")]
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "id", "fingerprint", "component", "kept"
    )
    actual = [
        (n, fingerprint % 2**64, *rest)
        for n, fingerprint, *rest in collect_sorted(simhash_groups(docs_df))
    ]
    expected = [
        (n, fingerprints[n], roots[n], roots[n] == n) for n in sorted([*roots, 3])
    ]
    assert actual == [*expected, (None, fingerprints[3], None, True)]


def test_key_with_two_texts_merges_groups(spark):
    rows = [
        make_document_row(1, "a b c"),
        make_document_row(2, "x y z"),
        make_document_row(3, "a b c"),
        make_document_row(3, "x y z"),
    ]
    assert (
        values(simhash_groups(make_df(spark, DOCUMENTS_SCHEMA, rows)), "component_id")
        == [(1,)] * 4
    )


def test_sample_documents_match_brute_force(spark, samples):
    data_dir = str(samples / "sf0.01")
    doc_ids, texts = zip(
        *values(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    fingerprints = [reference_simhash(text) for text in texts]
    roots = reference_connected_components(
        range(len(doc_ids)), brute_force_near_pairs(fingerprints)
    )
    actual = values(queries.simhash_duplicates(spark, data_dir).drop("kept"))
    assert actual == [
        (doc_id, f"{fingerprints[n]:016x}", doc_ids[roots[n]])
        for n, doc_id in enumerate(doc_ids)
    ]
