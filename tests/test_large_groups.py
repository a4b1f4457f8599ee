"""Verify that operator code paths for large groups and lookups return the same results as the simple paths."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, repeat

from hearthcast.features.encoding import FeatureEncoder
from hearthcast.features.steps import FeatureSteps, fit_steps
from hearthcast.frames import from_records
from hearthcast.models.linear import sum_products
from hearthcast.operators import profiling
from hearthcast.operators.column_plan import ColumnPlan, PlannedField
from hearthcast.operators.matching import HomeMatcher
from hearthcast.operators.ranking import with_row_number
from hearthcast.operators.requests import filter_accepted
from hearthcast.operators.sizing import (
    MAX_INLINE_VALUES,
    broadcast_if_small,
    collect_settings,
)
from hearthcast.plans import features, features_sql, requests_sql
from hearthcast.plans.inputs import Inputs
from tests.helpers import Database, assert_same_rows, copy_tables_with_changes, records


@pytest.fixture(scope="module")
def skewed() -> list[dict]:
    rng = random.Random(5)
    groups = {
        "hot": [rng.lognormvariate(0, 6) * rng.choice([1, -1]) for _ in range(3_000)],
        "mostly zero": [0.0] * 900 + [-0.0] * 50 + [rng.random() for _ in range(400)],
        "far outlier": [1 + rng.random() * 1e-9 for _ in range(501)] + [1e300],
        "one value": [7.5] * 300,
        "single": [2.0],
        "pair": [1.0, None, 4.0],
        "no values": [None, None],
        None: [3.0, 1.0, 2.0, 10.0],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    ids = rng.sample(range(-(10**15), 10**15), len(pairs))
    return [
        {"id": row_id, "key": key, "x": value}
        for row_id, (key, value) in zip(ids, pairs)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("max_group_rows", [20, 1_000_000])
def test_row_numbers_are_ordered_and_contiguous(spark, skewed, keys, max_group_rows):
    df = from_records(spark, skewed, "id bigint, key string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered = records(
            with_row_number(df, keys, "id", "place", max_group_rows=max_group_rows)
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    row_numbers_by_key = defaultdict(list)
    for row in sorted(numbered, key=lambda row: row["id"]):
        row_numbers_by_key[tuple(row[key] for key in keys)].append(row["place"])
    assert len(numbered) == len(skewed)
    assert all(
        actual == list(range(len(actual))) for actual in row_numbers_by_key.values()
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    lookup_df = spark.range(1_000).withColumn("text", repeat(lit("x"), 100))

    def has_broadcast_hint(max_bytes: int) -> bool:
        return (
            "broadcast"
            in broadcast_if_small(lookup_df, "test", max_bytes)
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert has_broadcast_hint(200_000)
    assert not has_broadcast_hint(100_000)


def test_collect_settings_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="more than 10 rows"):
        collect_settings(spark.range(11), "the plan", max_rows=10)


def test_sum_products_is_independent_of_partitioning(spark):
    for partitions in (1, 11):
        df = spark.range(4, numPartitions=partitions).selectExpr(
            "array(double(id)) AS scaled",
            "10D AS label_kwh",
            "id % 2 AS fold",
            "2D AS weight",
        )
        even = [[4, 4, 40], [4, 8, 40], [40, 40, 400]]
        odd = [[4, 8, 40], [8, 20, 80], [40, 80, 400]]
        assert sum_products(df, width=1, n_folds=2).tolist() == [even, odd]


def test_high_cardinality_encodings_use_joins(spark, medium_dir, tmp_path):
    def increase_cardinality(homes: list[dict]) -> list[dict]:
        values = [None, *(f"kind {i}" for i in range(3 * MAX_INLINE_VALUES))]
        rng = random.Random(1)
        return [
            home | {name: rng.choice(values) for name in ("in_lighting", "in_windows")}
            for home in homes[::3]
        ]

    data_dir = copy_tables_with_changes(
        medium_dir, tmp_path / "tables", homes_2024=increase_cardinality
    )
    features_df = features.feature_matrix(spark, data_dir, str(tmp_path / "steps"))
    assert_same_rows(features_df, Database(data_dir).table(features_sql.FEATURE_MATRIX))
    code_lists = FeatureSteps.load(spark, str(tmp_path / "steps")).code_lists
    assert {source for source in code_lists if code_lists[source].stored} == {
        "binary:in_lighting",
        "target:in_windows",
    }


def test_multi_model_encoding_matches_single_model_encoding(spark):
    homes_df = spark.range(900).selectExpr(
        "id AS bldg_id",
        "if(id < 700, 'train', 'test') AS subset",
        "double(id % 17) AS label_kwh",
        "nullif(string(id % 3 + id div 800), '1') AS in_few",
        "nullif(string(id div 2), '5') AS in_many",
        "nullif(id % 5, 0) AS in_count",
        "int(NULL) AS in_blank",
    )
    plan = ColumnPlan(
        (PlannedField("in.few", "Binary", {}), PlannedField("in.many", "CatBoost", {}))
    )
    steps = [
        fit_steps(homes_df.filter("bldg_id < 50"), plan),
        fit_steps(homes_df, plan),
    ]

    def encode(encoder: FeatureEncoder, model_no: str) -> list:
        return (
            encoder.with_codes(homes_df, model_no)
            .orderBy("bldg_id")
            .select(encoder.scaled(True, model_no))
            .collect()
        )

    expected_by_model = [
        encode(FeatureEncoder([model_steps]), "0") for model_steps in steps
    ]
    assert encode(FeatureEncoder(steps), "int(bldg_id % 2)") == [
        expected_by_model[i % 2][i] for i in range(900)
    ]


def test_code_book_round_trip(spark):
    homes_df = spark.range(600).selectExpr(
        "id",
        "nullif(string(id % 300), '7') AS in_many",
        "elt(int(id % 4) + 1, '', 'None', 'a''b', NULL) AS in_few",
    )
    code_book_df = profiling.code_book(homes_df)
    values_by_code = {
        (row.column_name, row.code): row.value_text for row in code_book_df.collect()
    }
    encoded = records(profiling.apply_code_book(homes_df, code_book_df))
    decoded = [
        row
        | {
            name: values_by_code.get((name, row[name]))
            for name in ("in_many", "in_few")
        }
        for row in encoded
    ]
    assert sorted(decoded, key=lambda row: row["id"]) == records(homes_df)
    assert (
        min(row["in_few"] for row in encoded)
        == min(row["in_many"] for row in encoded)
        == -1
    )


def test_block_matching_handles_skewed_county(spark, medium_dir, medium_db):
    inputs = Inputs(spark, medium_dir)
    requests_df = filter_accepted(inputs.requests).withColumn(
        "num_samples", lit(10_000)
    )
    matcher = HomeMatcher(requests_df, inputs.baseline(), block_rows=12)
    assert_same_rows(matcher.mean_use(), medium_db.table(requests_sql.MATCHING_HOMES))
    broad_matcher = HomeMatcher(
        requests_df.filter("request_id % 9 = 0 AND size(facts) <= 1"),
        inputs.baseline(),
        block_rows=12,
    )
    pairs_sql = f"SELECT request_id, bldg_id FROM ({requests_sql.MATCHING_PAIRS}) SEMI JOIN asked USING (request_id)"
    expected = medium_db.table(pairs_sql, asked=broad_matcher.mean_use())
    assert len(expected) > 100
    assert_same_rows(
        broad_matcher.sample(seed=1).select("request_id", "bldg_id"), expected
    )
