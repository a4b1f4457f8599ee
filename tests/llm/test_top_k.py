import math

import numpy as np
import pytest

from hearthcast.llm import queries, queries_sql, top_k
from hearthcast.llm.top_k import Block, search_block, top_inner_products
from tests.helpers import assert_same_rows
from tests.llm.helpers import run_duckdb_query, table

INTEGERS = "vec_id long, embedding array<long>"
DOUBLES = "vec_id long, embedding array<double>"


def reference_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scored = sorted(
            (-(vectors[query_id] @ vectors[vec_id]), vec_id)
            for vec_id in range(len(vectors))
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return rows


def search(
    spark, rows, schema: str, k: int, query_filter: str = "true", **options
) -> list[tuple]:
    vectors_df = table(spark, rows, schema)
    return sorted(
        map(
            tuple,
            top_inner_products(
                vectors_df.filter(query_filter), vectors_df, k, **options
            ).collect(),
        )
    )


@pytest.mark.parametrize("schema, unit", [(INTEGERS, 1), (DOUBLES, 0.25)])
def test_multi_block_search_matches_brute_force_including_ties(spark, schema, unit):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (400, 6)) * rng.integers(0, 6, (400, 1)) * unit
    vectors[::3] = vectors[1]
    actual = search(
        spark, enumerate(vectors), schema, 7, "vec_id % 4 = 0", block_values=6 * 40
    )
    assert actual == reference_top_k(vectors, range(0, 400, 4), 7)


def test_prunes_most_pairs_before_scoring(monkeypatch):
    rng = np.random.default_rng(2)
    scored_counts = []
    original_products = top_k._products
    vectors = rng.standard_normal((20_000, 16)) * rng.lognormal(0, 0.3, (20_000, 1))
    monkeypatch.setattr(
        top_k,
        "_products",
        lambda left, right: scored_counts.append(len(left))
        or original_products(left, right),
    )
    query_block, candidate_block = (
        Block.of(np.arange(n_rows), vectors[:n_rows], np.eye(16), 12)
        for n_rows in (10, len(vectors))
    )
    actual = search_block(
        query_block, np.full(10, -np.inf), candidate_block, 5, skip_same_id=True
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in reference_top_k(vectors, range(10), 5)
    }
    assert {(row["query_id"], row["vec_id"]) for row in actual.to_pylist()} == expected
    assert sum(scored_counts) < 0.02 * 10 * len(vectors)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-3.0]), (3, []), (None, [9.0, 9.0])]
    rows += [(4, None), (5, [1.0, None]), (6, [math.nan, 1.0]), (7, [-math.inf, 1.0])]
    expected = [
        (1, 1, 3, 0.0),
        (1, 2, 2, -3.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -3.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert search(spark, rows, DOUBLES, 5) == expected


def test_integer_scores_are_exact_and_saturate_at_int64_max(spark):
    rows = [(0, [2**31 + 1]), (1, [2**31 + 3]), (2, [2**40])]
    expected = [(0, 1, 2, 2**63 - 1), (0, 2, 1, (2**31 + 1) * (2**31 + 3))]
    assert search(spark, rows, INTEGERS, 2, "vec_id = 0") == expected


@pytest.mark.parametrize("rows", [[], [(1, [1])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert search(spark, rows, INTEGERS, 3) == []


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.best_inner_products(spark, small_dir),
        run_duckdb_query(small_dir, queries_sql.BEST_INNER_PRODUCTS),
    )
