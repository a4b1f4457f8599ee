"""Gradient-boosted trees and random forests, trained with Spark ML wherever the model fits in memory."""

import math

from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from hearthcast.models.branches import (
    LEAF,
    Bootstrap,
    TopTree,
    find_split_thresholds,
    grow_subtrees,
)
from hearthcast.models.regressors import (
    PREDICTION,
    UNTRAINED,
    BoostedTrees,
    Forest,
    Formula,
    Linear,
    Split,
    StoredForest,
    tree_to_sql_model,
)
from hearthcast.models.training_rows import TrainingDataset, Trial
from hearthcast.operators.sizing import MAX_GROUP_ROWS, get_max_group_size
from hearthcast.session import map_concurrently
from hearthcast.sources.storage import new_scratch_path, write_table

# Spark ML keeps the entire forest on the driver and ships it to the tasks on every iteration.
MAX_NODES_IN_MEMORY = 250_000


def _shared_parameters(rows: TrainingDataset, trial: Trial) -> dict:
    return {
        "labelCol": "label_kwh",
        "predictionCol": PREDICTION,
        "maxDepth": trial.settings["max_depth"],
        "minInstancesPerNode": trial.settings["min_leaf_homes"],
        "subsamplingRate": trial.settings["row_share"],
        "seed": rows.seed,
    }


def fit_boosted_trees(rows: TrainingDataset, trial: Trial) -> BoostedTrees:
    """Fit ``n_trees`` gradient-boosted trees with squared error loss and the given ``learning_rate``.

    Each tree samples a ``row_share`` fraction of the rows and is limited to ``max_depth``. Each split considers a
    ``feature_share`` fraction of the features, must leave at least ``min_leaf_homes`` rows per child, and must reduce
    the variance by ``min_gain`` times the overall label variance, which makes the setting independent of label scale.
    """
    estimator = GBTRegressor(
        maxIter=trial.settings["n_trees"],
        stepSize=trial.settings["learning_rate"],
        featureSubsetStrategy=str(float(trial.settings["feature_share"])),
        minInfoGain=trial.settings["min_gain"] * rows.labels(trial).variance,
        **_shared_parameters(rows, trial),
    )
    return BoostedTrees(estimator.fit(rows.fitted_by(trial)))


def fit_forest(rows: TrainingDataset, trial: Trial) -> Forest | StoredForest | Linear:
    """Fit a random forest of ``n_trees``, each on a ``row_share`` fraction of the rows sampled with replacement.

    Also uses ``max_depth``, ``min_leaf_homes`` and ``features_per_split``. Trees with an empty sample are
    excluded; if every sample is empty, the model predicts the mean label. The size of a deep tree scales with the
    row count, so a forest that might not fit in memory is stored as a table.
    """
    settings = trial.settings
    stats = rows.labels(trial)
    max_leaves = min(
        2 ** settings["max_depth"],
        stats.n * settings["row_share"] / settings["min_leaf_homes"],
    )
    if 2 * max_leaves * settings["n_trees"] > MAX_NODES_IN_MEMORY:
        return _fit_stored_forest(rows, trial)
    forest = _build_forest_estimator(rows, trial).fit(rows.fitted_by(trial))
    zero_vector = Vectors.zeros(forest.numFeatures)
    n_fitted = sum(
        tree.numNodes > 1 or tree.predict(zero_vector) != 0 for tree in forest.trees
    )
    return (
        Forest(forest, forest.getNumTrees / n_fitted, stats.low, stats.high)
        if n_fitted
        else Linear(stats.mean, [])
    )


def _build_forest_estimator(
    rows: TrainingDataset, trial: Trial
) -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=trial.settings["n_trees"],
        featureSubsetStrategy=trial.settings["features_per_split"],
        bootstrap=True,
        **_shared_parameters(rows, trial),
    )


def _fit_stored_forest(rows: TrainingDataset, trial: Trial) -> StoredForest:
    train_df = rows.fitted_by(trial)
    stats = rows.labels(trial)
    path = new_scratch_path(rows.spark, "forest")
    bootstrap = Bootstrap(trial.settings["row_share"], rows.seed)
    tree_ids = range(trial.settings["n_trees"])
    top_trees = list(
        map_concurrently(
            rows.spark,
            tree_ids,
            lambda tree: _fit_top_tree(rows, trial, bootstrap, tree),
        ).values()
    )
    thresholds = find_split_thresholds(train_df, stats.n, rows.seed)
    write_table(
        grow_subtrees(train_df, top_trees, thresholds, bootstrap, trial.settings), path
    )
    return StoredForest(path, top_trees, thresholds, stats.low, stats.high)


def _fit_top_tree(
    rows: TrainingDataset, trial: Trial, bootstrap: Bootstrap, tree: int
) -> TopTree:
    """Fit enough top levels of a tree to partition its sample into groups that each fit in a single task."""
    stats = rows.labels(trial)
    max_depth = trial.settings["max_depth"]
    min_depth = math.ceil(math.log2(stats.n * bootstrap.share / MAX_GROUP_ROWS))
    if min_depth <= 0:
        return _to_node_list(UNTRAINED)
    sample_df = bootstrap.sample(rows.fitted_by(trial), tree)
    depth = min_depth + 1
    overrides = {
        "numTrees": 1,
        "bootstrap": False,
        "subsamplingRate": 1.0,
        "seed": rows.seed + tree,
        "leafCol": "leaf",
    }
    while True:
        depth = min(2 * depth, max_depth)
        model = (
            _build_forest_estimator(rows, trial)
            .setParams(maxDepth=depth, **overrides)
            .fit(sample_df)
        )
        if (
            depth == max_depth
            or get_max_group_size(model.transform(sample_df), ["leaf"])
            <= MAX_GROUP_ROWS
        ):
            return _to_node_list(
                tree_to_sql_model(model.trees[0], stats.low, stats.high)
            )


def _to_node_list(root: Formula) -> TopTree:
    nodes, queue = [], [(root, 0)]
    for node, depth in queue:
        if isinstance(node, Split):
            nodes.append([node.feature, node.threshold, len(queue), depth])
            queue += [(node.up_to, depth + 1), (node.above, depth + 1)]
        else:
            nodes.append([LEAF, 0.0, 0, depth])
    return nodes
