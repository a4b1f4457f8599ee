"""Verify how often a hyperparameter search reads and copies its training data."""

import pytest

from hearthcast.features.encoding import FeatureEncoder
from hearthcast.features.steps import fit_scaling
from hearthcast.models.adaboost import fit_adaboost_trees
from hearthcast.models.regressors import PREDICTION, UNTRAINED, Linear, WeightedMedian
from hearthcast.models.search import (
    ErrorSums,
    ModelFamily,
    TrialResult,
    run_side_by_side,
    search,
)
from hearthcast.models.training_rows import TrainingDataset, Trial


@pytest.fixture(scope="module")
def rows(spark) -> TrainingDataset:
    df = spark.range(90).selectExpr(
        "id AS bldg_id", "'train' AS subset", "id % 20 AS in_a", "sqrt(id) AS label_kwh"
    )
    return TrainingDataset(df, FeatureEncoder([fit_scaling(df)]), 3, seed=1)


def test_decoded_vectors_are_cached_during_fits_then_unpersisted(rows):
    def is_cached(trial: Trial) -> bool:
        return (
            "InMemoryRelation"
            in rows.fitted_by(trial)._jdf.queryExecution().optimizedPlan().toString()
        )

    def fit(_: TrainingDataset, trial: Trial):
        assert is_cached(trial)
        return UNTRAINED

    trials = [Trial(0, {}, held_out) for held_out in range(3)]
    assert sum(result.unseen.n for result in run_side_by_side(fit, rows, trials)) == 90
    assert not is_cached(trials[0])


def test_adaboost_trees_do_not_persist_features_per_learner(rows, monkeypatch):
    df_class = type(rows.of(0))
    persisted_columns = set()
    original_persist = df_class.persist

    def persist_spy(df):
        persisted_columns.update(df.columns)
        return original_persist(df)

    monkeypatch.setattr(df_class, "persist", persist_spy)
    fit_adaboost_trees(rows, Trial(0, {"n_rounds": 2, "learning_rate": 0.1}))
    assert persisted_columns == {"weight", "miss"}


@pytest.mark.parametrize(
    "cores, errors, waves",
    [(8, [3.0, 1.0], [8]), (2, [3.0, 1.0], [6, 1]), (8, [3.0, 1.0, 2.0], [9, 1])],
)
def test_refit_runs_alongside_cross_validation_only_with_enough_cores(
    rows, monkeypatch, cores, errors, waves
):
    batch_sizes = []

    def make_result(trial: Trial) -> TrialResult:
        error = trial.settings["error"]
        return (
            TrialResult(Linear(error, []))
            if trial.held_out is None
            else TrialResult(unseen=ErrorSums(1, error))
        )

    def run_trials(_: TrainingDataset, trials: list[Trial]) -> list[TrialResult]:
        batch_sizes.append(len(trials))
        return list(map(make_result, trials))

    monkeypatch.setattr(type(rows.spark.sparkContext), "defaultParallelism", cores)
    (result,) = search(
        rows, ModelFamily("constant", {"error": errors}, len(errors), run_trials)
    )
    assert (result.settings, result.model, batch_sizes) == (
        {"error": 1.0},
        Linear(1.0, []),
        waves,
    )


@pytest.mark.parametrize("votes", [[1.0, 1.0, 1.0, 1.0], [0.3, 2.0, 0.9, 1.1]])
def test_weighted_median_of_linear_models_matches_sql_without_interpreted_aggregate(
    spark, votes
):
    learners = [
        Linear(0.1, [0.7, 0.0]),
        Linear(3.0, [-0.3, 0.1]),
        Linear(0.1, [0.7, 0.0]),
        Linear(-2.0, [0.2, 0.9]),
    ]
    model = WeightedMedian(learners, votes)
    homes_df = spark.range(60).selectExpr("array(id % 7, sqrt(id)) AS scaled")
    scored_df = model.transform(homes_df)
    assert (
        "aggregate(" not in scored_df._jdf.queryExecution().optimizedPlan().toString()
    )
    actual, expected = zip(*scored_df.selectExpr(PREDICTION, model.sql()).collect())
    assert actual == expected
