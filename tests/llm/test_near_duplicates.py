"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from newsloom.llm import mixed_buckets, near_duplicates
from newsloom.llm.components import connected_components
from newsloom.llm.minhash import CirculantMinHash
from newsloom.llm.near_duplicates import cluster_near_duplicates
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    spaced_words,
)


def brute_force_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, width, percent):
    def get_shingles(text):
        words = spaced_words(lower_ascii(text))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    nodes = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    overlaps = [
        (a, b, len(x & y), len(x) + len(y)) for (a, x), (b, y) in combinations(nodes, 2)
    ]
    edges = [
        (a, b)
        for a, b, common, total in overlaps
        if 100 * common >= percent * (total - common)
    ]
    roots = brute_force_connected_components(dict(nodes), edges)
    return [
        (
            doc_id,
            len(shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(text, n_edits, rng, fresh_words=10**9):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(fresh_words)}"
    return " ".join(words)


def build_edge_case_corpus():
    rng = random.Random(1)
    base = generate_text(80, 1)
    passage = generate_text(40, 2)
    long_text = generate_text(60_000, 3)
    edit_chain = [generate_text(100, 4)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        long_text,
        apply_random_edits(long_text, 50, rng),
    ]
    texts += [base.upper(), base.replace(" ", "\n")]
    texts += [base] * 150 + [
        apply_random_edits(base, rng.randint(1, 5), rng, fresh_words=2)
        for _ in range(150)
    ]
    texts += [
        f"{passage} {generate_text(rng.randint(1, 12), 100 + n)}" for n in range(80)
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -5),
        (None, base),
        (None, None),
        (900, generate_text(9, 5)),
        (900, generate_text(9, 5)),
        (900, edit_chain[0]),
    ]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_components_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(near_duplicates, "_COMPARISONS_PER_TASK", 20)
    rows = build_edge_case_corpus()
    result_df = cluster_near_duplicates(
        documents(spark, rows), width, percent / 100, tile_shingles=2_000
    )
    assert_rows(result_df, brute_force_near_duplicates(rows, width, percent))


def test_threshold_is_inclusive_and_exact(spark):
    first = generate_text(20, 1).split()
    second = generate_text(100, 2).split()
    rows = list(
        enumerate(" ".join(words) for words in (first, first[:17], second, second[:84]))
    )
    result_df = cluster_near_duplicates(documents(spark, rows), width=1, threshold=0.85)
    assert_rows(
        result_df,
        [(0, 20, 0, True), (1, 17, 0, False), (2, 100, 2, True), (3, 84, 3, True)],
    )


def test_empty_input_has_no_components(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_shared_passage_alone_does_not_produce_candidates(spark):
    rows = [
        (n, n, [*range(70), *range(1000 * n, 1000 * n + 30)]) for n in range(1, 200)
    ]
    rows.append((500, 500, rows[0][2][:-1]))
    shingles_df = spark.createDataFrame(
        rows, "doc_id bigint, component bigint, shingles array<bigint>"
    )
    candidates_df = mixed_buckets._find_candidates(
        shingles_df.withColumn("version", shingles_df.doc_id), Fraction(4, 5)
    )
    assert sorted(row.doc_id for row in candidates_df.collect()) == [1, 500]


def test_incidental_shingle_overlaps_do_not_form_a_large_cluster(spark):
    rows = [(n, n, [*range(-7, 0), n, n + 1]) for n in range(100)]
    shingles_df = spark.createDataFrame(
        rows, "doc_id bigint, component bigint, shingles array<bigint>"
    )
    candidates_df = mixed_buckets._find_candidates(
        shingles_df.withColumn("version", shingles_df.doc_id), Fraction(4, 5)
    )
    assert_rows(
        candidates_df.select("cluster", "doc_id"),
        [(n, n + offset) for n in range(99) for offset in (0, 1)],
    )


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(bands=4, rows=3)
    shingles = np.random.default_rng(0).integers(-(2**63), 2**63, 3_000)
    initial_perm, circulant_perm = minhash.permutations
    expected = [
        np.roll(circulant_perm, -k)[initial_perm[minhash.elements(shingles)]].min()
        for k in range(12)
    ]
    assert minhash.signature(shingles).tolist() == expected


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    minhash = CirculantMinHash.for_threshold(0.8)
    rng = np.random.default_rng(1)
    unions = rng.integers(-(2**63), 2**63, (300, 100))
    left, right = (
        np.stack([minhash.signature(shingles) for shingles in side])
        for side in (unions[:, :90], unions[:, 10:])
    )
    band_collisions = minhash.buckets(left) == minhash.buckets(right)
    assert np.mean(left == right) == pytest.approx(0.8, abs=0.01)
    assert (
        band_collisions.mean() == pytest.approx(0.8**minhash.rows, abs=0.02)
        and band_collisions.any(axis=1).all()
    )


def test_connected_components_with_long_path_star_and_degenerate_edges(spark):
    nodes = random.Random(2).sample(range(-200, 200), 160)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], node) for node in nodes[51:]),
        (nodes[45], nodes[45]),
    ]
    expected = [
        (node, root)
        for node, root in brute_force_connected_components(nodes, edges).items()
        if node != root
    ]
    result_df = connected_components(
        spark.createDataFrame([*edges, *edges[:9], (None, 7)], "a bigint, b bigint")
    )
    assert sorted(collect_rows(result_df)) == sorted(expected)
