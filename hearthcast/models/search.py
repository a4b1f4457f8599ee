"""Random search over a model family's hyperparameters, scored by cross-validation."""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, product
from statistics import fmean, pstdev
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, var_pop

from hearthcast.models.regressors import PREDICTION, UNTRAINED, Regressor
from hearthcast.models.training_rows import TrainingDataset, Trial
from hearthcast.session import MAX_CONCURRENT_ACTIONS, map_concurrently


@dataclass(frozen=True)
class ErrorSums:
    """The row count and sums of squares needed to compute RMSE and R2."""

    n: int = 0
    squared_error: float = 0.0
    squared_deviation: float = 0.0

    @property
    def rmse(self) -> float | None:
        return math.sqrt(self.squared_error / self.n) if self.n else None

    @property
    def r2(self) -> float | None:
        return (
            1 - self.squared_error / self.squared_deviation
            if self.squared_deviation
            else None
        )


class TrialResult(NamedTuple):
    """A trial's model if fitted on all rows, otherwise its training (``seen``) and held-out (``unseen``) errors."""

    model: Regressor = UNTRAINED
    seen: ErrorSums = ErrorSums()
    unseen: ErrorSums = ErrorSums()


@dataclass(frozen=True)
class ModelFamily:
    """A model type with its hyperparameter search space and the function that runs its trials."""

    name: str
    space: Mapping[str, Sequence]
    n_candidates: int
    run: Callable[[TrainingDataset, Sequence[Trial]], list[TrialResult]]

    def candidates(self, seed: int) -> list[dict[str, Any]]:
        """Sample ``n_candidates`` distinct grid points, or return the full grid in order if it is no larger."""
        shape = [len(values) for values in self.space.values()]
        points = range(math.prod(shape))
        if len(points) > self.n_candidates:
            points = random.Random(seed).sample(points, self.n_candidates)
        return [
            {
                name: values[index]
                for (name, values), index in zip(
                    self.space.items(), np.unravel_index(point, shape)
                )
            }
            for point in points
        ]


@dataclass(frozen=True)
class SearchResult:
    """The best hyperparameters, the model refitted with them on all rows, and one record per candidate."""

    settings: Mapping[str, Any]
    model: Regressor
    table: list[dict[str, Any]]


def run_side_by_side(
    fit: Callable[[TrainingDataset, Trial], Regressor],
    rows: TrainingDataset,
    trials: Sequence[Trial],
) -> list[TrialResult]:
    """Fit trials independently with bounded concurrency. Each fold's model is scored immediately, then discarded."""
    residual = col("label_kwh") - col(PREDICTION)
    aggs = count("*"), F.sum(residual * residual), var_pop("label_kwh") * count("*")

    def run_trial(index: int) -> TrialResult:
        trial = trials[index]
        if not rows.labels(trial):
            return TrialResult()
        with rows.cached(trial.group):
            model = fit(rows, trial)
            if trial.held_out is None:
                return TrialResult(model)
            errors = (
                model.transform(rows.vectors_of(trial.group))
                .groupBy(trial.learns_from())
                .agg(*aggs)
                .collect()
            )
        return TrialResult(
            **{
                "seen" if is_train else "unseen": ErrorSums(*values)
                for is_train, *values in errors
            }
        )

    return list(map_concurrently(rows.spark, range(len(trials)), run_trial).values())


def search(rows: TrainingDataset, family: ModelFamily) -> list[SearchResult]:
    """For each group, select the candidate with the lowest mean RMSE on the held-out folds and refit it on all rows.

    A group with no training rows gets a model that predicts 0. If there is spare capacity, every candidate is
    speculatively refitted on all rows during cross-validation, which avoids a separate refit step at the end.
    """
    groups = range(len(rows.widths))
    candidates = family.candidates(rows.seed)
    trials = [Trial(*args) for args in product(groups, candidates, range(rows.n_folds))]
    speculative = [Trial(*args) for args in product(groups, candidates)]
    if (
        len(trials + speculative) > MAX_CONCURRENT_ACTIONS
        or not rows.leave_cores_idle()
    ):
        speculative = []
    results = family.run(rows, trials + speculative)
    scores = map(_aggregate_fold_scores, batched(results[: len(trials)], rows.n_folds))
    tables = [
        [
            {"candidate_no": index, **settings, **next(scores)}
            for index, settings in enumerate(candidates)
        ]
        for _ in groups
    ]
    best = [
        Trial(group, candidates[_rank_candidates(tables[group])]) for group in groups
    ]
    refits = (
        [results[len(trials) + speculative.index(t)] for t in best]
        if speculative
        else family.run(rows, best)
    )
    return [
        SearchResult(trial.settings, refit.model, table)
        for trial, refit, table in zip(best, refits, tables)
    ]


def _aggregate_fold_scores(folds: Sequence[TrialResult]) -> dict[str, float | None]:
    """Aggregate a candidate's scores across folds. A score is None if it is undefined in any fold."""

    def aggregate(statistic: Callable, scores: list[float | None]) -> float | None:
        return None if None in scores else statistic(scores)

    return {
        "mean_test_rmse": aggregate(fmean, [fold.unseen.rmse for fold in folds]),
        "std_test_rmse": aggregate(pstdev, [fold.unseen.rmse for fold in folds]),
        "mean_test_r2": aggregate(fmean, [fold.unseen.r2 for fold in folds]),
        "mean_train_rmse": aggregate(fmean, [fold.seen.rmse for fold in folds]),
        "mean_train_r2": aggregate(fmean, [fold.seen.r2 for fold in folds]),
    }


def _rank_candidates(records: list[dict[str, Any]]) -> int:
    """Add ``rank_no`` to each record in place and return the best ``candidate_no``."""
    ranked = sorted(
        records,
        key=lambda record: (
            record["mean_test_rmse"] is None,
            record["mean_test_rmse"] or 0.0,
        ),
    )
    for rank_no, record in enumerate(ranked, start=1):
        record["rank_no"] = rank_no
    return ranked[0]["candidate_no"]
