"""Compare distributed model fits with single-node reference implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from hearthcast.features.encoding import FeatureEncoder
from hearthcast.features.steps import fit_scaling
from hearthcast.frames import from_records
from hearthcast.models import adaboost, ensembles, linear, training_rows
from hearthcast.models.adaboost import fit_adaboost_linear, fit_adaboost_trees
from hearthcast.models.branches import Bootstrap
from hearthcast.models.ensembles import fit_boosted_trees, fit_forest
from hearthcast.models.families import FAMILIES, MEASURE_TREES, configure_family
from hearthcast.models.regressors import (
    Regressor,
    StoredForest,
    load_regressor,
    save_regressor,
)
from hearthcast.models.search import search
from hearthcast.models.training_rows import TrainingDataset, Trial

N_HOMES = 600
MIN_LEAF_HOMES = 5
BOOSTING = {
    "n_trees": 12,
    "max_depth": 3,
    "learning_rate": 0.3,
    "row_share": 1.0,
    "feature_share": 1.0,
}
BOOSTING |= {"min_leaf_homes": MIN_LEAF_HOMES, "min_gain": 0.0}


@pytest.fixture(scope="module")
def data() -> tuple[np.ndarray, np.ndarray]:
    """Return features in [0, 1], including a duplicate and a constant column, and their labels."""
    rng = np.random.default_rng(2)
    x = np.column_stack(
        [rng.integers(0, size, N_HOMES) / (size - 1) for size in (2, 5, 9, 17)]
    )
    y = (
        300 * x[:, 0] * x[:, 1]
        + 200 * x[:, 2]
        - 90 * x[:, 3]
        + rng.normal(1_000, 25, N_HOMES)
    )
    return np.column_stack([x, x[:, 2], np.zeros(N_HOMES)]), y


@pytest.fixture
def rows_in(spark, data, monkeypatch):
    x, y = data
    columns = [f"in_{i}" for i in range(x.shape[1])]
    homes = [
        {"bldg_id": n, "subset": "train", "label_kwh": y[n], **dict(zip(columns, x[n]))}
        for n in range(N_HOMES)
    ]
    double_fields = ", ".join(f"{name} double" for name in ["label_kwh", *columns])
    df = from_records(spark, homes, f"bldg_id bigint, subset string, {double_fields}")

    def build_dataset(num_files: int, input_partitions: int = 1) -> TrainingDataset:
        monkeypatch.setattr(training_rows, "ROWS_PER_FILE", N_HOMES // num_files)
        encoder = FeatureEncoder([fit_scaling(df)])
        dataset = TrainingDataset(
            df.repartition(input_partitions),
            encoder,
            3,
            seed=1,
            fold=col("bldg_id") % 3,
        )
        assert len(dataset.of(0).inputFiles()) == num_files
        return dataset

    return build_dataset


@pytest.fixture
def predict(spark, tmp_path):
    """Return a function that saves and reloads a model, then computes its predictions."""

    def predict_after_reload(model: Regressor, x: np.ndarray) -> np.ndarray:
        save_regressor(spark, model, str(tmp_path))
        df = from_records(spark, ({"scaled": row} for row in x), "scaled array<double>")
        return (
            load_regressor(spark, str(tmp_path))
            .transform(df)
            .toArrow()["predicted_kwh"]
            .to_numpy()
        )

    return predict_after_reload


def reference_regression_tree(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, depth: int, min_leaf: int
) -> np.ndarray:
    """Return the fitted values of a greedy regression tree built by exhaustive split search."""

    def weighted_sse(mask: np.ndarray) -> float:
        return weight[mask] @ (y[mask] - np.average(y[mask], weights=weight[mask])) ** 2

    splits = (
        [values <= threshold for values in x.T for threshold in np.unique(values)]
        if depth
        else []
    )
    splits = [mask for mask in splits if min_leaf <= mask.sum() <= len(y) - min_leaf]
    fitted = np.full(len(y), np.average(y, weights=weight))
    if splits:
        best_split = min(
            splits, key=lambda mask: weighted_sse(mask) + weighted_sse(~mask)
        )
        for mask in (best_split, ~best_split):
            fitted[mask] = reference_regression_tree(
                x[mask], y[mask], weight[mask], depth - 1, min_leaf
            )
    return fitted


def reference_linear_regression(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    design = np.column_stack([np.ones(len(y)), x])
    sqrt_weight = np.sqrt(weight)
    return design @ np.linalg.lstsq(design * sqrt_weight[:, None], y * sqrt_weight)[0]


def reference_adaboost(
    fit, y: np.ndarray, n_rounds: int, learning_rate: float
) -> np.ndarray:
    weight, learners = np.full(len(y), 1 / len(y)), []
    for _ in range(n_rounds):
        fitted = fit(weight)
        loss = np.abs(fitted - y) / np.abs(fitted - y).max()
        if weight @ loss >= 0.5:
            break
        beta = weight @ loss / (1 - weight @ loss)
        learners.append((fitted, learning_rate * np.log(1 / beta)))
        weight = weight * beta ** (learning_rate * (1 - loss))
        weight /= weight.sum()

    def weighted_median(row: int) -> float:
        ordered = sorted(
            (fitted[row], learner_weight) for fitted, learner_weight in learners
        )
        cumulative_weights = np.cumsum(
            [learner_weight for _, learner_weight in ordered]
        )
        return ordered[np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)][
            0
        ]

    return np.array([weighted_median(row) for row in range(len(y))])


def test_boosted_trees_match_reference(rows_in, data, predict):
    dataset = rows_in(3)
    small_settings = BOOSTING | {"n_trees": 4, "max_depth": 2}
    for trial in (Trial(0, BOOSTING), Trial(0, small_settings, held_out=1)):
        x, y = (values[np.arange(N_HOMES) % 3 != trial.held_out] for values in data)
        expected = np.zeros(len(y))
        depth = trial.settings["max_depth"]
        # The first tree has weight 1, and the gradient of the squared error is twice the residual.
        for step in [1, *[2 * 0.3] * (trial.settings["n_trees"] - 1)]:
            expected += step * reference_regression_tree(
                x, y - expected, np.ones(len(y)), depth, MIN_LEAF_HOMES
            )
        np.testing.assert_allclose(
            predict(fit_boosted_trees(dataset, trial), x), expected, rtol=1e-5
        )


def test_boosted_trees_are_independent_of_input_partitioning(rows_in, data, predict):
    trial = Trial(0, BOOSTING | {"n_trees": 4, "row_share": 0.6, "feature_share": 0.7})
    first, second = (
        predict(fit_boosted_trees(rows_in(2, partitions), trial), data[0])
        for partitions in (1, 5)
    )
    np.testing.assert_allclose(first, second, rtol=1e-12)


def test_adaboost_tolerates_cache_eviction(spark, rows_in, data, predict, monkeypatch):
    dataset = rows_in(2)
    trial = Trial(0, {"n_rounds": 5, "learning_rate": 1.0})
    sum_products = adaboost.sum_products
    expected = predict(fit_adaboost_linear(dataset, trial), data[0])

    def evict_caches_and_sum(*args) -> np.ndarray:
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return sum_products(*args)

    monkeypatch.setattr(adaboost, "sum_products", evict_caches_and_sum)
    monkeypatch.setattr(adaboost, "ROUNDS_PER_STORED_COPY", 3)
    np.testing.assert_allclose(
        predict(fit_adaboost_linear(dataset, trial), data[0]), expected, rtol=1e-9
    )


@pytest.mark.parametrize("row_share", [1e-9, 0.002])
def test_forest_skips_trees_with_empty_samples(rows_in, data, predict, row_share):
    settings = {
        "n_trees": 20,
        "max_depth": 3,
        "min_leaf_homes": 1,
        "features_per_split": "sqrt",
    }
    forest = fit_forest(rows_in(1), Trial(0, settings | {"row_share": row_share}))
    assert predict(forest, data[0]).mean() == pytest.approx(data[1].mean(), rel=0.1)


@pytest.mark.parametrize("rows_per_task", [N_HOMES, 150])
def test_stored_forest_matches_reference_tree(
    spark, rows_in, data, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(ensembles, "MAX_NODES_IN_MEMORY", 0)
    monkeypatch.setattr(ensembles, "MAX_GROUP_ROWS", rows_per_task)
    settings = {
        "n_trees": 1,
        "max_depth": 6,
        "min_leaf_homes": 3,
        "features_per_split": "all",
        "row_share": 0.4,
    }
    dataset = rows_in(2)
    forest = fit_forest(dataset, Trial(0, settings))
    assert isinstance(forest, StoredForest) and (len(forest.crowns[0]) > 1) == (
        rows_per_task < N_HOMES
    )
    sampled_ids = [
        row.bldg_id
        for row in Bootstrap(0.4, dataset.seed)
        .sample(dataset.vectors_of(0), 0)
        .collect()
    ]
    assert (
        len(set(sampled_ids))
        < len(sampled_ids)
        == pytest.approx(0.4 * N_HOMES, rel=0.2)
    )
    x, y = (values[sampled_ids] for values in data)
    save_regressor(spark, forest, str(tmp_path))
    scored = (
        load_regressor(spark, str(tmp_path))
        .transform(dataset.vectors_of(0))
        .toArrow()
        .sort_by("bldg_id")
    )
    np.testing.assert_allclose(
        scored["predicted_kwh"].to_numpy()[sampled_ids],
        reference_regression_tree(x, y, np.ones(len(y)), 6, 3),
    )


def test_stored_forest_averages_tree_predictions(rows_in, data, predict, monkeypatch):
    monkeypatch.setattr(ensembles, "MAX_NODES_IN_MEMORY", 0)
    settings = {
        "n_trees": 3,
        "max_depth": 0,
        "min_leaf_homes": 1,
        "features_per_split": "sqrt",
        "row_share": 0.1,
    }
    dataset = rows_in(2)
    samples = (
        Bootstrap(0.1, dataset.seed).sample(dataset.vectors_of(0), tree)
        for tree in range(3)
    )
    means = [sample.agg(avg("label_kwh")).first()[0] for sample in samples]
    assert len(set(means)) == 3
    np.testing.assert_allclose(
        predict(fit_forest(dataset, Trial(0, settings)), data[0]), np.mean(means)
    )


@pytest.mark.parametrize("learner", ["trees", "linear"])
def test_adaboost_matches_reference(rows_in, data, predict, learner):
    x, y = data
    fit, reference_fit = {
        "trees": (
            fit_adaboost_trees,
            lambda weight: reference_regression_tree(x, y, weight, 3, 1),
        ),
        "linear": (
            fit_adaboost_linear,
            lambda weight: reference_linear_regression(x, y, weight),
        ),
    }[learner]
    dataset = rows_in(3)
    actual = {
        lr: predict(fit(dataset, Trial(0, {"n_rounds": 11, "learning_rate": lr})), x)
        for lr in (0.05, 1, 100)
    }
    for lr in (0.05, 1):
        np.testing.assert_allclose(
            actual[lr], reference_adaboost(reference_fit, y, 11, lr), rtol=1e-7
        )
    assert np.isfinite(actual[100]).all()


def test_least_squares_handles_collinear_features(rows_in, data, predict):
    (result,) = search(rows_in(3), configure_family("least_squares"))
    np.testing.assert_allclose(
        predict(result.model, data[0]),
        reference_linear_regression(*data, np.ones(N_HOMES)),
    )


@pytest.mark.parametrize(
    "alpha, l1_ratio",
    [(1e-4, 1), (0.5, 1), (15.0, 1), (100.0, 1), (0.3, 0.5), (100.0, 0.01)],
)
def test_regularised_fits_satisfy_kkt_conditions(data, alpha, l1_ratio):
    x, y = data
    moments = linear.Moments.of(linear.gram_matrix(x, y))
    l1 = alpha * l1_ratio
    l2 = alpha * (1 - l1_ratio)
    solutions = [
        linear.elastic_net(moments, [{"alpha": alpha, "l1_ratio": l1_ratio}]),
        linear.boosted(
            moments, [{"l1_penalty": l1, "l2_penalty": l2, "n_rounds": 100}]
        ),
    ]
    for (weights,) in solutions:
        model = moments.model(weights)
        weights = np.array(model.weights)
        negative_gradient = (
            x.T @ (y - x @ weights - model.intercept) / N_HOMES - l2 * weights
        )
        active = np.abs(weights) > 1e-9
        np.testing.assert_allclose(
            negative_gradient[active], l1 * np.sign(weights[active]), atol=1e-5
        )
        assert (np.abs(negative_gradient[~active]) <= l1 + 1e-5).all()


@pytest.mark.parametrize("name", FAMILIES)
def test_candidates_are_unique_and_within_search_space(name):
    family = configure_family(name)
    candidates = family.candidates(seed=1)
    assert len({tuple(candidate.values()) for candidate in candidates}) == (
        family.n_candidates if family.space else 1
    )
    assert all(
        candidate[setting] in values
        for candidate in candidates
        for setting, values in family.space.items()
    )


def test_production_searches_span_hyperparameter_ranges():
    tree_candidates, adaboost_candidates = (
        configure_family(name).candidates(seed=1)
        for name in (MEASURE_TREES, "adaboost_trees")
    )
    assert (len(tree_candidates), len(adaboost_candidates)) == (200, 50)
    assert {candidate["max_depth"] for candidate in tree_candidates} == set(
        range(3, 13)
    )
    learning_rates = [candidate["learning_rate"] for candidate in adaboost_candidates]
    assert min(learning_rates) < 0.001 and max(learning_rates) > 10


@pytest.mark.parametrize("name", FAMILIES)
def test_limiting_candidates_preserves_search_space(name):
    assert configure_family(name, candidates=2).space == FAMILIES[name].space
