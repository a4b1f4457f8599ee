"""Subtrees of a random forest that is too large for one machine, stored as a table of nodes.

A tree's first levels, its top tree, route each row to one subtree (``branch``). Rows are shuffled by tree and subtree,
and one task trains or scores each subtree. Features are shuffled as one-byte bin indices: the number of split
thresholds below the value.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    monotonically_increasing_id,
)

from hearthcast.frames import array_of, with_split_codegen
from hearthcast.functions.randomness import uniform, uniform_sql
from hearthcast.operators.sizing import spread
from hearthcast.session import distribute_package
from hearthcast.sources.storage import materialize

# A subtree's nodes are packed as NODE_DTYPE records, one chunk per row.
NODES_SCHEMA = "tree int, branch int, first_node int, nodes binary"
NODE_DTYPE = np.dtype(
    [("feature", "<i4"), ("cut", "u1"), ("child", "<i4"), ("kwh", "<f8")]
)
NODES_PER_CHUNK = 256
LEAF = -1

# Match Spark ML's defaults, so a subtree has the same split granularity as its top tree.
BINS, ROWS_FOR_CUTS = 32, 10_000

# Per node: the feature index or LEAF, the threshold, the left child index (the right child is next), and the depth.
TopTree = list[list[float]]


@dataclass(frozen=True)
class Bootstrap:
    """Poisson bootstrap (sampling with replacement). A home's sample count per tree is derived from its id."""

    share: float
    seed: int

    @property
    def bounds(self) -> list[float]:
        """Poisson CDF values. A home's sample count is the number of these at or below its uniform draw."""
        return list(
            accumulate(
                math.exp(-self.share) * self.share**n / math.factorial(n)
                for n in range(18)
            )
        )

    def chance_sql(self, tree_id: int) -> str:
        return uniform_sql(self.seed, "'bootstrap'", "bldg_id", str(tree_id))

    def sample(self, train_df: DataFrame, tree_id: int) -> DataFrame:
        sampled_df = train_df.withColumn(
            "chance", expr(self.chance_sql(tree_id))
        ).filter(col("chance") >= self.bounds[0])
        sample_count = expr(
            " + ".join(f"int(chance >= {bound!r}D)" for bound in self.bounds)
        )
        return sampled_df.withColumn(
            "chance", explode(array_repeat("chance", sample_count))
        ).drop("chance")


def find_split_thresholds(
    train_df: DataFrame, n_rows: int, seed: int
) -> list[list[float]]:
    """Return candidate thresholds per feature: midpoints between distinct values, only at quantiles if too many."""

    def compute_thresholds(values: np.ndarray) -> list[float]:
        distinct = np.unique(values)
        midpoints = (distinct[:-1] + distinct[1:]) / 2
        if len(distinct) > BINS:
            midpoints = midpoints[
                np.isin(
                    distinct[:-1],
                    np.quantile(values, np.arange(1, BINS) / BINS, method="lower"),
                )
            ]
        return midpoints.tolist()

    sample = (
        train_df.filter(uniform(seed, "'cuts'", "bldg_id") * n_rows < ROWS_FOR_CUTS)
        .select("scaled")
        .toArrow()
    )
    return [
        compute_thresholds(values)
        for values in _flatten_to_numpy(sample["scaled"]).reshape(len(sample), -1).T
    ]


def grow_subtrees(
    train_df: DataFrame,
    top_trees: Sequence[TopTree],
    thresholds: list[list[float]],
    bootstrap: Bootstrap,
    settings: Mapping,
) -> DataFrame:
    """Grow a subtree under each top-tree leaf from the bootstrap rows routed to it, and return the node table."""
    width = len(thresholds)
    strategy = settings["features_per_split"]
    subset_sizes = {
        "sqrt": math.sqrt(width),
        "log2": math.log2(width),
        "onethird": width / 3,
        "all": width,
    }
    subset_size = (
        subset_sizes[strategy]
        if strategy in subset_sizes
        else int(strategy) if strategy.isdigit() else float(strategy) * width
    )
    max_features = max(math.ceil(subset_size), 1)

    def route_to_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, bins = _bin_features(batch, thresholds)
            bootstrap_counts = np.searchsorted(
                bootstrap.bounds, _flatten_to_numpy(batch["chances"]), "right"
            ).reshape(len(x), len(top_trees))
            for tree_id, sample_counts in enumerate(bootstrap_counts.T.astype(np.int8)):
                columns = {
                    "label_kwh": batch["label_kwh"].to_numpy(),
                    "times": sample_counts,
                }
                yield _group_by_subtree(
                    tree_id,
                    top_trees[tree_id],
                    x,
                    bins,
                    np.flatnonzero(sample_counts),
                    columns,
                )

    def fit_subtree(packed_rows: pa.Table) -> pa.Table:
        tree_id = packed_rows["tree"][0].as_py()
        subtree_id = packed_rows["branch"][0].as_py()
        bins = _unpack_bins(packed_rows, width)
        y = _flatten_to_numpy(packed_rows["label_kwh"])
        sample_counts = _flatten_to_numpy(packed_rows["times"])
        # Sum in label order, so floating-point rounding doesn't depend on the input row order.
        order = np.lexsort((sample_counts, y))
        rng = np.random.default_rng([bootstrap.seed % 2**64, tree_id, subtree_id])
        remaining_depth = settings["max_depth"] - top_trees[tree_id][subtree_id][-1]
        nodes = _grow_subtree(
            bins[order],
            y[order],
            sample_counts[order],
            remaining_depth,
            settings["min_leaf_homes"],
            max_features,
            rng,
        )
        chunk_starts = np.arange(0, len(nodes), NODES_PER_CHUNK, dtype=np.int32)
        key_columns = {
            "tree": np.full_like(chunk_starts, tree_id),
            "branch": np.full_like(chunk_starts, subtree_id),
            "first_node": chunk_starts,
        }
        return pa.table(
            key_columns
            | {
                "nodes": [
                    chunk.tobytes() for chunk in np.split(nodes, chunk_starts[1:])
                ]
            }
        )

    distribute_package(train_df.sparkSession)
    uniform_draws = with_split_codegen(
        array_of(map(bootstrap.chance_sql, range(len(top_trees))), "double")
    )
    return (
        train_df.select(
            "scaled", col("label_kwh").cast("double"), uniform_draws.alias("chances")
        )
        .mapInArrow(
            route_to_subtrees,
            "tree int, branch int, bins binary, label_kwh array<double>, times array<tinyint>",
        )
        .groupBy("tree", "branch")
        .applyInArrow(fit_subtree, NODES_SCHEMA)
    )


def with_forest_prediction(
    df: DataFrame,
    nodes_df: DataFrame,
    top_trees: Sequence[TopTree],
    thresholds: list[list[float]],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the mean of all trees' predictions for each row's ``scaled`` features."""

    def route_to_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            (x, bins), ids = _bin_features(batch, thresholds), batch["_row"].to_numpy()
            for tree_id, top_tree in enumerate(top_trees):
                packed_rows = _group_by_subtree(
                    tree_id, top_tree, x, bins, np.arange(len(x)), {"ids": ids}
                )
                yield packed_rows.append_column(
                    "batch", pa.repeat(ids[0], len(packed_rows))
                )

    def predict_subtree(packed_rows: pa.Table, subtree: pa.Table) -> pa.Table:
        if not (len(packed_rows) and len(subtree)):
            empty_predictions = pa.array([], pa.list_(pa.float64()))
            return (
                packed_rows.select(["batch", "tree", "ids"])
                .slice(0, 0)
                .append_column("kwh", empty_predictions)
            )
        bins = _unpack_bins(packed_rows, len(thresholds))
        nodes = np.frombuffer(
            b"".join(subtree.sort_by("first_node")["nodes"].to_pylist()), NODE_DTYPE
        )
        leaves = _find_leaves(
            bins,
            np.arange(len(bins)),
            *(nodes[field].copy() for field in ("feature", "cut", "child")),
        )
        offsets = np.cumsum(
            [0, *packed_rows["ids"].combine_chunks().value_lengths().to_numpy()],
            dtype=np.int32,
        )
        predictions = pa.ListArray.from_arrays(offsets, nodes["kwh"][leaves])
        return packed_rows.select(["batch", "tree", "ids"]).append_column(
            "kwh", predictions
        )

    def average_predictions(predictions: pa.Table) -> pa.Table:
        predictions = predictions.sort_by("tree")
        ids, row_idx, n_trees = np.unique(
            _flatten_to_numpy(predictions["ids"]),
            return_inverse=True,
            return_counts=True,
        )
        return pa.table(
            {
                "_row": ids,
                output_col: np.bincount(row_idx, _flatten_to_numpy(predictions["kwh"]))
                / n_trees,
            }
        )

    distribute_package(df.sparkSession)
    indexed_df = materialize(
        df.drop(output_col, "features").withColumn(
            "_row", monotonically_increasing_id()
        ),
        "to-score",
    )
    # Sort within partitions so that a retried task produces the same batches.
    predictions_df = (
        spread(indexed_df.select("_row", "scaled"))
        .sortWithinPartitions("_row")
        .mapInArrow(
            route_to_subtrees,
            "tree int, branch int, bins binary, ids array<bigint>, batch bigint",
        )
        .groupBy("tree", "branch")
        .cogroup(nodes_df.groupBy("tree", "branch"))
        .applyInArrow(
            predict_subtree,
            "batch bigint, tree int, ids array<bigint>, kwh array<double>",
        )
        .groupBy("batch")
        .applyInArrow(average_predictions, f"_row bigint, {output_col} double")
    )
    return indexed_df.join(predictions_df, "_row", "left").drop("_row")


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        (lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists)
        .flatten()
        .to_numpy()
    )


def _bin_features(
    batch: pa.RecordBatch, thresholds: list[list[float]]
) -> tuple[np.ndarray, np.ndarray]:
    x = _flatten_to_numpy(batch["scaled"]).reshape(len(batch), len(thresholds))
    return x, np.column_stack(
        [
            np.searchsorted(edges, values).astype(np.uint8)
            for edges, values in zip(thresholds, x.T)
        ]
    )


def _unpack_bins(packed_rows: pa.Table, width: int) -> np.ndarray:
    return np.concatenate(
        [
            np.frombuffer(bins, np.uint8).reshape(-1, width)
            for bins in packed_rows["bins"].to_pylist()
        ]
    )


def _group_by_subtree(
    tree_id: int,
    top_tree: TopTree,
    x: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    columns: Mapping[str, np.ndarray],
) -> pa.RecordBatch:
    """Pack the rows' bins and ``columns`` values into one record for each subtree they are routed to."""
    leaves = _find_leaves(x, rows, *map(np.array, list(zip(*top_tree))[:3]))
    rows, (subtree_ids, sizes) = rows[np.argsort(leaves, kind="stable")], np.unique(
        leaves, return_counts=True
    )
    offsets = np.cumsum([0, *sizes], dtype=np.int32)
    packed_bins = pa.array(
        [bins[rows[start:end]].tobytes() for start, end in zip(offsets, offsets[1:])],
        pa.binary(),
    )
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[rows])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {
            "tree": np.full_like(subtree_ids, tree_id),
            "branch": subtree_ids,
            "bins": packed_bins,
            **list_columns,
        }
    )


def _find_leaves(
    x: np.ndarray,
    rows: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    left_child: np.ndarray,
) -> np.ndarray:
    """Traverse the tree and return the leaf index for each of the given rows of ``x``."""
    node = np.zeros(len(rows), np.int32)
    active = np.arange(len(rows))
    while len(active := active[feature[node[active]] != LEAF]):
        current = node[active]
        node[active] = left_child[current] + ~(
            x[rows[active], feature[current]] <= threshold[current]
        )
    return node


def _grow_subtree(
    bins: np.ndarray,
    y: np.ndarray,
    sample_counts: np.ndarray,
    max_depth: int,
    min_samples_leaf: int,
    max_features: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Grow a subtree level by level, splitting each node on the best of ``max_features`` random features, if any has gain."""
    rows = np.arange(len(y))
    node = np.zeros(len(y), np.int64)
    level_size = 1
    n_nodes = 0
    levels = []
    while level_size:
        n_nodes = n_nodes + level_size
        weight = sample_counts[rows].astype(float)
        node_counts = np.bincount(node, weight)
        mean = np.bincount(node, weight * y[rows]) / node_counts
        weighted_residuals = weight * (y[rows] - mean[node])
        # The gain must exceed the floating-point noise of a node whose labels are all equal.
        feature = np.full(level_size, LEAF, np.int32)
        threshold = np.zeros(level_size, np.int32)
        best_gain = (1e-10 * mean) ** 2
        feature_subsets = rng.random((level_size, bins.shape[1]), np.float32).argsort()[
            :, : max_features * (len(levels) < max_depth)
        ]
        for candidate in feature_subsets.T:
            hist_idx = node * BINS + bins[rows, candidate[node]]
            histogram = np.bincount(hist_idx, weight)
            nonempty = np.flatnonzero(histogram)
            node_idx, bin_idx = np.divmod(nonempty, BINS)
            node_starts = np.flatnonzero(np.diff(node_idx, prepend=-1))
            sums = np.array(
                [
                    histogram[nonempty],
                    np.bincount(hist_idx, weighted_residuals)[nonempty],
                ]
            )
            cumulative = sums.cumsum(axis=1)
            n_left, left_residual = (
                cumulative - (cumulative - sums)[:, node_starts[node_idx]]
            )
            n_right = node_counts[node_idx] - n_left
            gain = (
                left_residual**2
                / np.maximum(n_left * n_right, 1)
                * (np.minimum(n_left, n_right) >= min_samples_leaf)
            )
            max_gain = np.maximum.reduceat(gain, node_starts)
            split_bin = np.minimum.reduceat(
                np.where(gain == max_gain[node_idx], bin_idx, BINS), node_starts
            )
            improved = max_gain > best_gain
            feature[improved], threshold[improved], best_gain[improved] = (
                candidate[improved],
                split_bin[improved],
                max_gain[improved],
            )
        is_split = feature != LEAF
        left_child = 2 * (np.cumsum(is_split) - 1)
        levels.append((feature, threshold, (n_nodes + left_child) * is_split, mean))
        rows = rows[is_split[node]]
        node = node[is_split[node]]
        node = left_child[node] + (bins[rows, feature[node]] > threshold[node])
        level_size = 2 * int(is_split.sum())
    return np.rec.fromarrays(
        [np.concatenate(field) for field in zip(*levels)], NODE_DTYPE
    )
