"""Test model jobs on simulated homes for held-out accuracy and agreement with NumPy reference implementations."""

import csv
import json
from collections import Counter, defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hearthcast.domain import PERIODS
from hearthcast.models.saved import FittedModel
from hearthcast.plans import features, profiles, profiles_sql, quick_model
from tests.helpers import assert_same_rows, records

MIN_TEST_R2 = {
    "least_squares": 0.65,
    "ridge": 0.65,
    "lasso": 0.6,
    "elastic_net": 0.6,
    "boosted_trees": 0.6,
    "random_forest": 0.35,
    "adaboost_trees": 0.4,
    "adaboost_linear": 0.6,
}


def r2(y: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.mean((y - predicted) ** 2) / y.var()


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def load_trees(model_dir: Path) -> list[np.ndarray]:
    """Load each saved tree as an array with one row per node: feature, threshold, left child, right child, value."""
    trees = defaultdict(dict)
    for row in pq.read_table(model_dir / "trees/data").to_pylist():
        node, split = row["nodeData"], row["nodeData"]["split"]
        children = (
            node["id"] if child < 0 else child
            for child in (node["leftChild"], node["rightChild"])
        )
        threshold = sum(split["leftCategoriesOrThreshold"])
        trees[row["treeID"]][node["id"]] = (
            split["featureIndex"],
            threshold,
            *children,
            node["prediction"],
        )
    return [
        np.array([nodes[node_id] for node_id in sorted(nodes)])
        for _, nodes in sorted(trees.items())
    ]


def predict_tree(tree: np.ndarray, x: np.ndarray) -> np.ndarray:
    nodes = tree[np.zeros(len(x), int)]
    while (nodes[:, 0] >= 0).any():
        goes_left = x[np.arange(len(x)), nodes[:, 0].astype(int)] <= nodes[:, 1]
        nodes = tree[np.where(goes_left, nodes[:, 2], nodes[:, 3]).astype(int)]
    return nodes[:, 4]


@dataclass
class StudyArrays:
    x: np.ndarray
    y: np.ndarray
    ids: np.ndarray
    subset: np.ndarray


@pytest.fixture(scope="module")
def quick(spark, medium_dir, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("quick")
    return (
        records(quick_model.baseline_quick_model(spark, medium_dir, str(model_dir))),
        model_dir,
    )


def reference_ridge(x: np.ndarray, y: np.ndarray, alpha: float):
    augmented_x = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        augmented_x, np.append(y - y.mean(), np.zeros(x.shape[1]))
    )[0]
    return lambda rows: (rows - x.mean(axis=0)) @ weights + y.mean()


def test_quick_model_predicts_held_out_homes(quick):
    rows = [row for row in quick[0] if row["subset"] == "test"]
    model_dir = quick[1]
    y = column(rows, "label_kwh")
    predicted = column(rows, "predicted_kwh")
    assert r2(y, predicted) >= 0.5 and predicted.min() >= 0
    (scores,) = csv.DictReader((model_dir / "scores.csv").read_text().splitlines())
    assert float(scores["test_msle"]) == pytest.approx(
        np.mean((np.log1p(y) - np.log1p(predicted)) ** 2)
    )


def test_split_count_importance_matches_saved_trees(spark, quick):
    model = FittedModel.load(spark, str(quick[1]))
    assert [tree.depth for tree in model.regressor.trees.trees] == [2] * 50
    split_features = [
        int(feature)
        for tree in load_trees(quick[1])
        for feature in tree[:, 0]
        if feature >= 0
    ]
    counts = Counter(model.steps.features[feature].name for feature in split_features)
    top = sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:10]
    actual = quick_model.split_count_importance(spark, str(quick[1])).collect()
    assert list(map(tuple, actual)) == [
        (rank, *pair, counts.total()) for rank, pair in enumerate(top, start=1)
    ]


def test_what_if_changes_one_input_at_a_time(
    spark, medium_dir, medium_db, quick, tmp_path
):
    profiles.typical_home_profile(spark, medium_dir, str(tmp_path))
    rows = records(
        quick_model.what_if_typical_home(
            spark, medium_dir, str(quick[1]), str(tmp_path)
        )
    )
    scenarios_sql = f"""
        SELECT column_name, value_text, value_text = mode_value
        FROM ({profiles_sql.DATA_DICTIONARY})
        JOIN unnest(string_split(enumerations || '|Unlisted', '|')) AS tried(value_text) ON true
        JOIN ({profiles_sql.TYPICAL_HOME}) USING (column_name, column_type)
        WHERE column_type = 'category' AND column_name <> 'in_county'
    """
    expected = sorted(tuple(row.values()) for row in medium_db.records(scenarios_sql))
    assert sorted(tuple(row.values())[:3] for row in rows) == expected
    assert {row["change_kwh"] for row in rows if row["is_typical"]} == {0}

    top_scenario = max(rows, key=lambda row: row["change_kwh"])
    typical_df = profiles.load_typical_home(spark, str(tmp_path))
    scenario_df = typical_df.withColumn(
        top_scenario["column_name"], lit(top_scenario["value_text"])
    )
    assert top_scenario["change_kwh"] > 0
    assert (
        FittedModel.load(spark, str(quick[1]))
        .transform(scenario_df)
        .first()
        .predicted_kwh
        == top_scenario["predicted_kwh"]
    )


def test_future_period_changes_only_weather_features(spark, small_dir):
    current_df, future_df = (
        features.feature_matrix(spark, small_dir, year_range=period)
        for period in (None, "2080-2099")
    )
    rounded_dfs = (
        df.withColumn("scaled", F.round("scaled", 9)) for df in (future_df, current_df)
    )
    changed_features = {
        row.feature for row in next(rounded_dfs).subtract(next(rounded_dfs)).collect()
    }
    assert "avg_temp" in changed_features and not any(
        name.startswith("in_") for name in changed_features
    )


def test_drift_report_summarises_feature_matrix_per_period(spark, odd_dir, odd_db):
    drift_df = features.climate_feature_drift(spark, odd_dir)
    summary_sql = """
        SELECT feature, count(scaled) AS n_values, count(*) - n_values AS n_null,
               min(scaled) AS min_scaled, avg(scaled) AS mean_scaled, max(scaled) AS max_scaled,
               count(*) FILTER (scaled < -1e-6) AS n_below, count(*) FILTER (scaled > 1.000001) AS n_above
        FROM matrix GROUP BY feature
    """
    for period in (None, "2080-2099"):
        expected = odd_db.table(
            summary_sql,
            matrix=features.feature_matrix(spark, odd_dir, year_range=period),
        )
        assert_same_rows(
            drift_df.filter(col("year_range") == (period or "current")).drop(
                "year_range"
            ),
            expected,
        )
    assert {row.year_range for row in drift_df.collect()} == {"current", *PERIODS}
