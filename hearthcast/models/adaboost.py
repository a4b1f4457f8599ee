"""AdaBoost.R2 with linear loss (Drucker, 1997), which Spark ML lacks, using Spark ML trees or linear base learners."""

import math
import sys
from collections.abc import Callable

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, log

from hearthcast.frames import with_split_codegen
from hearthcast.models.linear import Moments, least_squares, sum_products
from hearthcast.models.regressors import Formula, WeightedMedian, tree_to_sql_model
from hearthcast.models.training_rows import TrainingDataset, Trial
from hearthcast.sources.storage import materialize

TREE_DEPTH = 3

# Sample weights are materialized at this interval, so losing an executor recomputes at most this many cheap steps.
ROUNDS_PER_STORED_COPY = 10


def fit_adaboost_trees(rows: TrainingDataset, trial: Trial) -> WeightedMedian:
    """Boost trees of depth 3. Hyperparameters: ``n_rounds`` and ``learning_rate``.

    Re-evaluating a few shallow trees is cheaper than caching the weighted rows, so all trials share one copy.
    """
    learner = DecisionTreeRegressor(
        labelCol="label_kwh", weightCol="weight", maxDepth=TREE_DEPTH, seed=rows.seed
    )
    label_stats = rows.labels(trial)

    def fit_base_model(weighted_df: DataFrame) -> Formula:
        return tree_to_sql_model(
            learner.fit(weighted_df), label_stats.low, label_stats.high
        )

    return _boost(rows.fitted_by(trial), trial, fit_base_model, cache_weights=False)


def fit_adaboost_linear(rows: TrainingDataset, trial: Trial) -> WeightedMedian:
    """Boost weighted least-squares models. Hyperparameters: ``n_rounds`` and ``learning_rate``."""

    def fit_base_model(weighted_df: DataFrame) -> Formula:
        moments = Moments.of(
            sum_products(weighted_df, rows.widths[trial.group], rows.n_folds).sum(
                axis=0
            )
        )
        return moments.model(least_squares(moments)[0])

    return _boost(
        rows.fitted_by(trial).select("scaled", "label_kwh", "fold"),
        trial,
        fit_base_model,
        cache_weights=True,
    )


def _boost(
    train_df: DataFrame,
    trial: Trial,
    fit_base_model: Callable[[DataFrame], Formula],
    cache_weights: bool,
) -> WeightedMedian:
    train_df = cached_df = weighted_df = train_df.withColumn("weight", lit(1.0))
    weight = col("weight")
    models = []
    model_weights = []
    has_underflow = False
    for round_no in range(1, trial.settings["n_rounds"] + 1):
        model = fit_base_model(weighted_df)
        abs_error = F.abs(expr(model.sql()) - col("label_kwh"))
        errors_df = weighted_df.withColumn("miss", with_split_codegen(abs_error))
        should_materialize = (
            round_no % ROUNDS_PER_STORED_COPY == 0
            and round_no < trial.settings["n_rounds"]
        )
        keep_all_columns = should_materialize or cache_weights
        errors_df = (
            errors_df if keep_all_columns else errors_df.select("weight", "miss")
        )
        errors_df = (
            materialize(errors_df, "weights")
            if should_materialize
            else errors_df.persist()
        )
        mean_error, max_error = errors_df.agg(
            expr("sum(weight * miss) / sum(weight)"), F.max("miss")
        ).collect()[0]
        cached_df.unpersist()
        cached_df = errors_df
        if keep_all_columns:
            train_df = errors_df
            weight = col("weight")
            abs_error = col("miss")

        loss = mean_error / max_error if max_error else 0.0
        should_continue = 0 < loss < 0.5
        if loss < 0.5 or not models:
            models.append(model)
            model_weights.append(
                trial.settings["learning_rate"] * math.log((1 - loss) / loss)
                if should_continue
                else 1.0
            )
        if not should_continue:
            break

        # Down-weight rows that the model predicts well. Scale the maximum weight to 1 so they cannot all underflow.
        log_weight = log("weight") + model_weights[-1] * col("miss") / max_error
        min_log_weight, max_log_weight = errors_df.agg(
            F.min(log_weight), F.max(log_weight)
        ).collect()[0]
        weight = exp(
            log(weight) + model_weights[-1] * abs_error / max_error - max_log_weight
        )
        weighted_df = train_df.withColumn("weight", with_split_codegen(weight))
        has_underflow |= min_log_weight - max_log_weight < math.log(sys.float_info.min)
        if has_underflow:
            weighted_df = weighted_df.filter("weight > 0")
    cached_df.unpersist()
    return WeightedMedian(models, model_weights)
