"""Tests for the Jaccard and cosine similarity joins and their shared connected components step."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from hearthcast.llm import queries, queries_sql
from hearthcast.llm.components import connected_components
from hearthcast.llm.embedding_dedup import (
    CrossPolytope,
    hadamard_transform,
    find_near_duplicate_vectors,
)
from hearthcast.llm.jaccard_join import LSHForest, cluster_by_jaccard
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    run_duckdb_query,
    reference_connected_components,
    sort_rows,
    prose,
    collect_results,
    table,
    split_words,
)

TEXT_COLUMNS = ("doc_id", "n_links", "class_id", "kept")
VECTOR_COLUMNS = ("vec_id", "n_links", "component_id", "kept")
VECTORS = "vec_id long, embedding array<double>"


def shingle_set(text: str) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: np.ndarray | float
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    noise = rng.standard_normal(unit_vectors.shape)
    noise -= np.vecdot(noise, unit_vectors)[:, None] * unit_vectors
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 999) for leaf in range(500, 900)),
        (7, 7),
        (3, 2),
        (2, 3),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        actual = connected_components(
            table(spark, edges, "a long, b long").select("a", "b")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = [
        (3, 2),
        *((node, 100) for node in range(101, 160)),
        *((node, 500) for node in [*range(501, 900), 999]),
    ]
    assert sorted(map(tuple, actual)) == expected


def test_text_clusters_match_brute_force_with_small_blocks(spark):
    rng, texts = random.Random(5), []
    for n_variants in (60, 12, 5, 3, 2, 2, 2, 1, 1):
        words = prose(rng, rng.randint(60, 150)).split()
        for _ in range(n_variants):
            variant = words.copy()
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                variant[rng.randrange(len(words))] = prose(rng, 1)
            texts.append(rng.choice([" ", "\n"]).join(variant))
            words = rng.choice([words, words, variant])
    # Boundary cases: a Jaccard similarity of 8/10 meets the threshold exactly, while 8/11 falls below it.
    texts += [" ".join(map(str, range(n_words))) for n_words in (12, 14, 15)]
    docs = dict(enumerate(rng.sample(texts, len(texts))))
    shingles = {doc_id: shingle_set(text) for doc_id, text in docs.items()}
    expected = reference_connected_components(
        shingles, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    assert (
        collect_results(
            cluster_by_jaccard(table(spark, docs.items()), block_items=7), *TEXT_COLUMNS
        )
        == expected
    )


def test_shortens_lsh_prefix_to_reach_target_recall(spark):
    docs = [
        (
            2 * pair_id + variant,
            " ".join(f"{pair_id}-{word}" for word in range(12 + 2 * variant)),
        )
        for pair_id in range(400)
        for variant in (0, 1)
    ]
    forest = LSHForest(trees=4)
    assert forest.chance(0.8, forest.depth) < 0.55
    clusters_df = cluster_by_jaccard(
        table(spark, docs), target_recall=0.97, forest=forest
    )
    link_counts = [
        n_links for _, n_links in collect_results(clusters_df, "doc_id", "n_links")
    ]
    assert max(link_counts) == 1 and np.mean(link_counts) > 0.95


def test_keeps_full_lsh_prefix_for_highly_similar_pairs():
    assert (
        LSHForest().longest_prefix(np.array([0.8, 0.95]), np.array([1, 1_000]), 0.9999)
        == 8
    )
    assert (
        LSHForest().longest_prefix(np.array([0.8, 0.95]), np.array([1_000, 1]), 0.9999)
        == 6
    )


def test_lsh_path_collision_rate_matches_expected_probability():
    texts = pa.array(
        " ".join(f"{pair_id}-{word}" for word in range(n_words))
        for pair_id in range(500)
        for n_words in (84, 104)
    )
    paths = np.array(LSHForest().paths(texts, 5).to_pylist())
    assert (paths[::2] == paths[1::2]).mean() == pytest.approx(0.8**8, rel=0.1)


def test_handles_edge_case_texts(spark):
    long_text = prose(random.Random(2), 300_000)
    docs = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, ""),
        (5, "a b"),
        (5, "a b"),
        (6, "a\tb "),
        (7, "a b c"),
    ]
    docs += [(8, long_text), (9, f"{long_text} more")]
    expected = [
        (None, 0, None, True),
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4, 7)),
    ]
    expected += [
        (5, 1, 5, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        (8, 1, 8, True),
        (9, 1, 8, False),
    ]
    assert collect_results(
        cluster_by_jaccard(table(spark, docs)), *TEXT_COLUMNS
    ) == sort_rows(expected)


def test_hadamard_transform_matches_matrix_product():
    matrix = np.array(
        [
            [(-1.0) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    columns = np.random.default_rng(0).standard_normal((16, 3))
    np.testing.assert_allclose(hadamard_transform(columns), matrix @ columns)


@pytest.mark.parametrize("width, rows", [(10, 100), (64, 10**4), (100, 10**9)])
def test_cross_polytope_lsh_reaches_target_recall_at_threshold(width, rows):
    rng = np.random.default_rng(9)
    lsh = CrossPolytope.tuned(width, rows, 0.95, 0.99, 4, seed=0)
    vectors = rng.standard_normal((400, width))
    query_keys, neighbour_keys = (
        lsh.keys(batch).reshape(400, -1, 4)
        for batch in (vectors, make_vectors_at_cosine(rng, vectors, 0.95))
    )
    assert (query_keys == neighbour_keys[..., :1]).any(axis=(1, 2)).mean() >= 0.975
    assert (query_keys[1:] == neighbour_keys[:-1, :, :1]).any(
        axis=(1, 2)
    ).mean() <= 0.05


def test_vector_clusters_match_brute_force_with_small_blocks(spark):
    rng = np.random.default_rng(4)
    centres = np.repeat(
        rng.standard_normal((40, 48)), [50, 10, *[3] * 18, *[1] * 20], axis=0
    )
    vectors = make_vectors_at_cosine(
        rng, centres, rng.uniform(0.96, 1, (len(centres), 1))
    )
    vectors = dict(
        enumerate(
            rng.permutation([*vectors, *vectors[:9], *vectors[:3], *(7 * vectors[-2:])])
        )
    )
    expected = reference_connected_components(
        vectors, lambda a, b: a @ b / math.sqrt((a @ a) * (b @ b)) >= 0.95
    )
    clusters_df = find_near_duplicate_vectors(
        table(spark, vectors.items(), VECTORS), target_recall=1 - 1e-7, block_items=9
    )
    assert collect_results(clusters_df, *VECTOR_COLUMNS) == expected


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    vectors = [
        *enumerate(invalid_vectors),
        (None, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300, 0.0]),
    ]
    vectors += [(22, [1e-300, 2e-300]), (23, [-1.0, -2.0])]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), None, 23)
    ]
    expected += [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
    ]
    assert collect_results(
        find_near_duplicate_vectors(table(spark, vectors, VECTORS)), *VECTOR_COLUMNS
    ) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert collect_results(cluster_by_jaccard(table(spark, [])), *TEXT_COLUMNS) == []
    assert (
        collect_results(
            find_near_duplicate_vectors(table(spark, [], VECTORS)), *VECTOR_COLUMNS
        )
        == []
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.near_duplicate_embeddings, queries_sql.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=["texts", "vectors"],
)
def test_queries_match_reference_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), run_duckdb_query(small_dir, sql))
