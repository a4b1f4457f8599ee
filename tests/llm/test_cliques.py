"""Tests that large near-duplicate clusters produce the same links as brute force without quadratic work."""

import random
from collections.abc import Callable

import numpy as np
import pytest

from hearthcast.llm.embedding_dedup import find_near_duplicate_vectors
from hearthcast.llm.jaccard_join import cluster_by_jaccard
from hearthcast.llm.links import Verifier
from tests.llm.helpers import (
    reference_connected_components,
    prose,
    collect_results,
    table,
)

VECTORS = "vec_id long, embedding array<double>"

# Recall must be close to 1: hundreds of pairs lie at the similarity threshold, and brute force finds them all.
NEAR_CERTAIN_PROBABILITY = 1 - 1e-9


@pytest.fixture
def most_tiles(monkeypatch) -> Callable[[range], int]:
    """Return a function that reports the maximum number of tiles any given ID was assigned to within one bucket."""
    tile_dfs, original_tiles = [], Verifier._tiles

    def record_tiles(*args):
        tile_dfs.append(original_tiles(*args))
        return tile_dfs[-1]

    def get_max_tile_count(ids: range) -> int:
        counts = (
            row
            for tiles_df in tile_dfs
            for row in tiles_df.groupBy("id", "bucket").count().collect()
        )
        return max(row["count"] for row in counts if row.id in ids)

    monkeypatch.setattr(Verifier, "_tiles", record_tiles)
    return get_max_tile_count


def test_large_text_cluster_with_duplicates_and_outliers(spark, most_tiles):
    rng = random.Random(5)
    original_words = prose(rng, 400).split()

    def replace_random_words(n_words: int) -> str:
        positions = set(rng.sample(range(len(original_words)), n_words))
        return " ".join(
            f"new{rng.random()}" if position in positions else word
            for position, word in enumerate(original_words)
        )

    # The smallest ID belongs to an outlier, which would make a poor pivot.
    texts = [
        replace_random_words(6),
        *(replace_random_words(1) for _ in range(200)),
        *map(replace_random_words, range(4, 13)),
    ]
    texts += [*texts[:4], prose(rng, 30)]
    shingles = {
        doc_id: set(zip(*(text.split()[shift:] for shift in range(5))))
        for doc_id, text in enumerate(texts)
    }
    expected = reference_connected_components(
        shingles, lambda a, b: len(a & b) / len(a | b) >= 0.8
    )

    clusters_df = cluster_by_jaccard(
        table(spark, enumerate(texts)),
        target_recall=NEAR_CERTAIN_PROBABILITY,
        block_items=20,
    )
    assert (
        collect_results(clusters_df, "doc_id", "n_links", "class_id", "kept")
        == expected
    )
    assert most_tiles(range(1, 201)) <= 2


def test_large_vector_clusters_with_duplicates_and_outliers(spark, most_tiles):
    rng = np.random.default_rng(5)
    centre_a, centre_b = rng.standard_normal((2, 32))
    vector_specs = [
        (centre_a, 0.25),
        *[(centre_a, 0.03)] * 200,
        *[(centre_b, 0.03)] * 100,
        *[(centre_a, 0.25), (centre_b, 0.5)] * 4,
    ]
    vectors = np.array(
        [
            centre + noise_scale * rng.standard_normal(32)
            for centre, noise_scale in vector_specs
        ]
    )
    vectors = np.vstack([vectors, vectors[:4]])
    unit_vectors = dict(
        enumerate(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    )

    clusters_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), VECTORS), block_items=20
    )
    actual = collect_results(clusters_df, "vec_id", "n_links", "component_id", "kept")
    assert actual == reference_connected_components(
        unit_vectors, lambda a, b: a @ b >= 0.95
    )
    assert most_tiles(range(1, 301)) <= 2


def test_adjacent_cliques_do_not_link_pairs_below_threshold(spark):
    angles = np.linspace(0, 0.9, 400)
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    clusters_df = find_near_duplicate_vectors(
        table(spark, enumerate(unit_vectors.tolist()), VECTORS),
        0.95,
        NEAR_CERTAIN_PROBABILITY,
        block_items=100,
    )
    actual = collect_results(clusters_df, "vec_id", "n_links", "component_id", "kept")
    assert actual == reference_connected_components(
        dict(enumerate(unit_vectors)), lambda a, b: a @ b >= 0.95
    )
