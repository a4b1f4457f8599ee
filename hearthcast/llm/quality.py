"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training needs only the
normal equations, which each partition accumulates independently. Accumulating them per fold gives every example
an out-of-fold score, and isotonic regression on those scores calibrates them to probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from hearthcast.llm.arrays import list_array_to_matrix, matrix_to_list_array
from hearthcast.llm.examples import clean_labels, join_labelled_texts, sample_labels
from hearthcast.llm.frames import store, sum_arrays, make_text_udf, text_or_empty
from hearthcast.llm.text_statistics import STATISTICS, compute_text_statistics

FOLDS = 4
CALIBRATION_STEPS = 500

# Lower bound on the standard deviation, so a near-constant statistic cannot dominate the distance between texts.
MIN_SPREAD = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner products approximate ``exp(-distance**2 / (2 * bandwidth**2))``.

    Distance is measured after scaling each statistic by its standard deviation.
    """

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, n_features: int, bandwidth: float, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(stddevs), n_features)) / (
            bandwidth * stddevs[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the features of each row, with a trailing 1 for the intercept."""
        features = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        scores = self.features(compute_text_statistics(texts)) @ self.weights
        return pa.array(np.interp(scores, self.ridge_scores, self.probabilities))

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add the probability that each row's full text is high quality, in a single pass without a shuffle.

        A null text is scored as an empty string, and identical texts get identical scores.
        """
        return docs.withColumn(
            score_col,
            make_text_udf(docs.sparkSession, self.predict, "double")(
                text_or_empty(text_col)
            ),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    n_features: int = 256,
    bandwidth: float = 5.0,
    penalty: float = 1e-4,
    max_examples: int = 1_000_000,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on documents labelled 1 (high quality) or 0, downsampling to ``max_examples`` if needed.

    Null, conflicting and unmatched labels are ignored; a duplicate document counts once per occurrence. If the
    examples have only one class, the model always predicts that class; with no examples, it always predicts 0.5.
    """
    sampled_labels = sample_labels(
        clean_labels(labels, label_col, id_col), max_examples, seed
    )
    statistics_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: matrix_to_list_array(compute_text_statistics(texts)),
        "array<double>",
    )
    # Assign folds by text hash so that duplicate examples cannot leak across folds.
    examples = join_labelled_texts(docs, sampled_labels, id_col, text_col).select(
        statistics_udf("text").alias("statistics"),
        "label",
        pmod(xxhash64("text"), lit(FOLDS)).alias("fold"),
    )
    examples = store(examples.hint("rebalance"), "quality-examples")

    stddev_exprs = (
        stddev_pop(col("statistics")[index]) for index in range(len(STATISTICS))
    )
    n_examples, *stddevs = examples.agg(count("*"), *stddev_exprs).first()
    features = FourierFeatures.draw(
        np.fmax(np.array(stddevs, float), MIN_SPREAD), n_features, bandwidth, seed
    )
    if not n_examples:
        return QualityModel(
            features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )

    fold_equations = _normal_equations(examples, features)
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total_equations - fold, penalty) for fold in fold_equations]
    )
    return QualityModel(
        features,
        _solve_ridge(total_equations, penalty),
        *_calibrate(examples, features, out_of_fold_weights),
    )


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the augmented matrix ``[Z'Z | Z'y]`` for each fold."""
    n_weights = len(features.phases) + 1

    def compute_batch_equations(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.column_stack(
            [
                features(list_array_to_matrix(batch["statistics"], len(STATISTICS))),
                batch["label"].to_numpy(),
            ]
        )
        folds = (rows[batch["fold"].to_numpy() == fold] for fold in range(FOLDS))
        return np.array([fold[:, :-1].T @ fold for fold in folds])

    return sum_arrays(
        examples, compute_batch_equations, (FOLDS, n_weights, n_weights + 1)
    )


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    gram = equations[:, :-1]
    moments = equations[:, -1]
    n_examples = gram[-1, -1]
    if not n_examples:
        return np.zeros(len(gram))
    return np.linalg.solve(
        gram + np.diag(np.append(np.full(len(gram) - 1, penalty * n_examples), 0)),
        moments,
    )


def _calibrate(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve mapping out-of-fold ridge scores to the fraction of positive examples."""

    @arrow_udf("double")
    def ridge_score(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        return pa.array(
            np.vecdot(
                features(list_array_to_matrix(statistics, len(STATISTICS))),
                out_of_fold_weights[fold.to_numpy()],
            )
        )

    binned_score = (
        F.round(ridge_score("statistics", "fold") * CALIBRATION_STEPS)
        / CALIBRATION_STEPS
    )
    calibration_bins = (
        examples.select(binned_score.alias("features"), "label")
        .groupBy("features")
        .agg(avg("label").alias("label"), count("*").cast("double").alias("weight"))
    )
    calibrator = IsotonicRegression(weightCol="weight").fit(
        store(calibration_bins.hint("rebalance"), "calibration")
    )
    return calibrator.boundaries.toArray(), np.clip(
        calibrator.predictions.toArray(), 0, 1
    )
