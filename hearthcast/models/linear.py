"""Least squares, ridge, lasso, elastic net and boosted linear models.

The Gram matrix of the features and label is a sufficient statistic for all of these models. A single
pass computes it per fold, and every candidate and fold is then solved and scored from these small
matrices. A full search therefore takes one scan, and the refit takes another.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hearthcast.models.regressors import Linear
from hearthcast.models.search import ErrorSums, TrialResult
from hearthcast.models.training_rows import TrainingDataset, Trial
from hearthcast.session import distribute_package

MAX_CHECKS = 200
STEPS_PER_CHECK = 100
TOLERANCE = 1e-5
BOOSTING_LEARNING_RATE = 0.5

# A variance below this fraction of the mean square is treated as floating-point error.
ROUNDING_TOLERANCE = 1e-13


def gram_matrix(
    x: np.ndarray, y: np.ndarray, sample_weight: np.ndarray | None = None
) -> np.ndarray:
    """Return the Gram matrix of the columns ``[1, x, y]``, optionally weighted by row."""
    augmented = np.column_stack([np.ones(len(y)), x, y])
    return (
        augmented.T if sample_weight is None else augmented.T * sample_weight
    ) @ augmented


def sum_products(rows: DataFrame, width: int, n_folds: int) -> np.ndarray:
    """Compute each fold's ``gram_matrix``, weighted by ``weight``, by summing per-partition matrices element-wise."""
    shape = (n_folds, width + 2, width + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grams = np.zeros(shape)
        for batch in batches:
            x = batch["scaled"].flatten().to_numpy().reshape(len(batch), width)
            y, folds, weight = (
                batch[name].to_numpy() for name in ("label_kwh", "fold", "weight")
            )
            grams += [
                gram_matrix(x[mask], y[mask], weight[mask])
                for mask in (folds == k for k in range(n_folds))
            ]
        yield pa.record_batch({"cell": np.arange(grams.size), "value": grams.ravel()})

    distribute_package(rows.sparkSession)
    cells_df = (
        rows.mapInArrow(aggregate_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    return cells_df.toArrow().sort_by("cell")[1].to_numpy().reshape(shape)


@dataclass(frozen=True)
class Moments:
    """Means and covariances of the label and the non-constant features, selected by the ``varying`` mask."""

    n: float
    varying: np.ndarray
    mean_x: np.ndarray
    mean_y: float
    xx: np.ndarray
    xy: np.ndarray
    yy: float

    @classmethod
    def of(cls, gram: np.ndarray) -> "Moments":
        raw = gram / gram[0, 0]
        covariance = (raw - np.outer(raw[0], raw[0]))[1:-1]
        varying = np.diag(covariance[:, 1:-1]) > ROUNDING_TOLERANCE * np.diag(raw)[1:-1]
        xx = covariance[:, 1:-1][np.ix_(varying, varying)]
        yy = max(raw[-1, -1] - raw[0, -1] ** 2, 0.0)
        return cls(
            gram[0, 0],
            varying,
            raw[0, 1:-1][varying],
            raw[0, -1],
            xx,
            covariance[varying, -1],
            yy,
        )

    @property
    def spread(self) -> np.ndarray:
        return np.sqrt(np.diag(self.xx))

    @property
    def correlation(self) -> np.ndarray:
        return self.xx / self.spread / self.spread[:, None]

    def model(self, weights: np.ndarray) -> Linear:
        """Build a model from the weights of the non-constant features, deriving the intercept from the means."""
        all_weights = np.zeros(len(self.varying))
        all_weights[self.varying] = weights
        return Linear(float(self.mean_y - self.mean_x @ weights), all_weights.tolist())


Solver = Callable[[Moments, Sequence[Mapping]], Sequence[np.ndarray]]


def fit_linear(
    solve: Solver, rows: TrainingDataset, trials: Sequence[Trial]
) -> list[TrialResult]:
    """Run the trials with one scan per group. ``solve`` returns the weights for several candidates at once."""
    indices_by_split = defaultdict(list)
    for index, trial in enumerate(trials):
        if rows.labels(trial):
            indices_by_split[trial.group, trial.held_out].append(index)

    @cache
    def compute_fold_grams(group: int) -> tuple[float, np.ndarray]:
        # Subtract the minimum label so that constant labels give errors and deviations of exactly 0.
        min_label = rows.labels(Trial(group, {})).low
        shifted_df = rows.of(group).withColumns(
            {"label_kwh": col("label_kwh") - min_label, "weight": lit(1.0)}
        )
        return min_label, sum_products(shifted_df, rows.widths[group], rows.n_folds)

    results = [TrialResult()] * len(trials)
    for (group, held_out), indices in indices_by_split.items():
        min_label, fold_grams = compute_fold_grams(group)
        is_train = np.arange(rows.n_folds) != held_out
        train_gram = fold_grams[is_train].sum(axis=0)
        test_gram = fold_grams[~is_train].sum(axis=0)
        moments = Moments.of(train_gram)
        for index, weights in zip(
            indices, solve(moments, [trials[index].settings for index in indices])
        ):
            fitted = moments.model(weights)
            model = Linear(fitted.intercept + min_label, fitted.weights)
            results[index] = TrialResult(
                model,
                _compute_errors(fitted, train_gram),
                _compute_errors(fitted, test_gram),
            )
    return results


def _compute_errors(model: Linear, gram: np.ndarray) -> ErrorSums:
    n = int(gram[0, 0])
    residual_coefs = np.array([model.intercept, *model.weights, -1.0])
    sum_squares = residual_coefs @ gram @ residual_coefs, gram[-1, -1] - gram[
        0, -1
    ] ** 2 / max(n, 1)
    return ErrorSums(
        n,
        *(
            float(value) if value > ROUNDING_TOLERANCE * gram[-1, -1] else 0.0
            for value in sum_squares
        )
    )


def least_squares(
    moments: Moments, settings: Sequence[Mapping] = ({},)
) -> list[np.ndarray]:
    """Solve ordinary least squares. The minimum-norm solution splits weight across collinear features."""
    standardised_weights = np.linalg.lstsq(
        moments.correlation, moments.xy / moments.spread, rcond=1e-12
    )[0]
    return [standardised_weights / moments.spread] * len(settings)


def ridge(moments: Moments, settings: Sequence[Mapping]) -> list[np.ndarray]:
    """Minimise the sum of squared errors plus ``alpha`` times the sum of squared weights."""
    identity = np.eye(len(moments.xy))
    return [
        np.linalg.solve(moments.xx + params["alpha"] / moments.n * identity, moments.xy)
        for params in settings
    ]


def _soft_threshold(value: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    return value - np.clip(value, -threshold, threshold)


def elastic_net(moments: Moments, settings: Sequence[Mapping]) -> np.ndarray:
    """Minimise half the mean squared error plus ``alpha`` times a mix of the L1 and half the L2 penalty.

    Without an ``l1_ratio`` this is the lasso. A ridge fit of comparable strength provides a warm start
    that handles nearly collinear features. The accelerated proximal gradient method (FISTA) of Beck and
    Teboulle (2009) then refines the weights, vectorised over all candidates.
    """
    alpha = np.array([[params["alpha"]] for params in settings])
    l1 = alpha * np.array([[params.get("l1_ratio", 1.0)] for params in settings])
    l2 = alpha - l1
    step = 1 / (
        np.linalg.eigvalsh(moments.correlation).max(initial=1.0) * np.diag(moments.xx)
    )
    threshold, damping = step * l1, 1 + step * l2

    def objective(w: np.ndarray) -> np.ndarray:
        return moments.yy / 2 + (
            w * (w @ moments.xx / 2 - moments.xy + l2 * w / 2) + l1 * np.abs(w)
        ).sum(axis=1)

    ridge_alphas = moments.n * (l2 + l1 / (math.sqrt(moments.yy) or 1.0))
    weights = lookahead = np.array(
        ridge(moments, [{"alpha": strength} for strength in ridge_alphas.ravel()])
    )
    momentum_steps = np.zeros((len(settings), 1))
    for _ in range(MAX_CHECKS):
        prev_objective = objective(weights)
        for _ in range(STEPS_PER_CHECK):
            updated = (
                _soft_threshold(
                    lookahead + step * (moments.xy - lookahead @ moments.xx), threshold
                )
                / damping
            )
            is_descent = ((updated - lookahead) / step * (updated - weights)).sum(
                axis=1, keepdims=True
            ) > 0
            momentum_steps = (momentum_steps + 1) * is_descent
            weights, lookahead = updated, updated + momentum_steps / (
                momentum_steps + 3
            ) * (updated - weights)
        if (
            prev_objective - objective(weights) <= TOLERANCE * np.abs(prev_objective)
        ).all():
            break
    return weights


def boosted(moments: Moments, settings: Sequence[Mapping]) -> np.ndarray:
    """Boost with ``n_rounds`` of coordinate descent, moving each weight partway to its penalised optimum."""
    l1 = np.array([params["l1_penalty"] for params in settings])
    l2 = np.array([params["l2_penalty"] for params in settings])
    n_rounds = np.array([params["n_rounds"] for params in settings])
    weights = np.zeros((len(moments.xy), len(settings)))
    for iteration in range(n_rounds.max()):
        learning_rate = BOOSTING_LEARNING_RATE * (iteration < n_rounds)
        for feature, variance in enumerate(np.diag(moments.xx)):
            residual_cov = (
                moments.xy[feature]
                - moments.xx[feature] @ weights
                + variance * weights[feature]
            )
            weights[feature] += learning_rate * (
                _soft_threshold(residual_cov, l1) / (variance + l2) - weights[feature]
            )
    return weights.T
