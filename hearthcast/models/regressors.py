"""Fitted models. Each adds a ``predicted_kwh`` column to a DataFrame with the ``scaled`` feature array.

Inference runs entirely in the JVM, except for the stored forest and the weighted median of linear models.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, greatest, least, lit

from hearthcast.frames import with_split_codegen
from hearthcast.models.branches import NODES_SCHEMA, TopTree, with_forest_prediction
from hearthcast.session import distribute_package
from hearthcast.sources.storage import read_text, write_table, write_text

PREDICTION = "predicted_kwh"
MODEL_FILE = "model.json"
TREES_FOLDER = "trees"


def _predict_with_trees(model: Model, df: DataFrame) -> DataFrame:
    """Apply a Spark ML model, adding a temporary ``features`` vector if needed. Training rows already have one."""
    if "features" in df.columns:
        return model.transform(df)
    return model.transform(with_feature_vectors(df)).drop("features")


def with_feature_vectors(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector column that Spark ML expects."""
    return df.withColumn("features", array_to_vector("scaled"))


class Formula(ABC):
    """A model small enough to be evaluated as a single SQL expression."""

    @abstractmethod
    def sql(self) -> str: ...

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTION, with_split_codegen(expr(self.sql())))


@dataclass(frozen=True)
class Linear(Formula):
    """A linear model. Predicts a constant if ``weights`` is empty."""

    intercept: float
    weights: list[float]

    def sql(self) -> str:
        terms = (
            f"{weight!r}D * get(scaled, {feature})"
            for feature, weight in enumerate(self.weights)
            if weight
        )
        return f"({' + '.join([f'{self.intercept!r}D', *terms])})"


@dataclass(frozen=True)
class Split(Formula):
    feature: int
    threshold: float
    up_to: Formula
    above: Formula

    def sql(self) -> str:
        return f"if(get(scaled, {self.feature}) <= {self.threshold!r}D, {self.up_to.sql()}, {self.above.sql()})"


def tree_to_sql_model(
    tree: DecisionTreeRegressionModel, low: float, high: float
) -> Formula:
    """Convert a shallow Spark ML tree to a SQL model, so an ensemble needs only one projection and one file.

    Leaf values are clipped to ``[low, high]``, since rounding error can push them out of range.
    """

    def parse_node(lines: Iterator[str]) -> Formula:
        tokens = next(lines).split()
        if tokens[0] == "Predict:":
            return Linear(min(max(float(tokens[1]), low), high), [])
        left = parse_node(lines)
        _ = next(lines)
        right = parse_node(lines)
        return Split(int(tokens[2]), float(tokens[4].rstrip(")")), left, right)

    return parse_node(iter(tree.toDebugString.splitlines()[1:]))


@dataclass(frozen=True)
class WeightedMedian(Formula):
    members: list[Formula]
    votes: list[float]

    def sql(self) -> str:
        structs = (
            f"struct({model.sql()} AS kwh, {vote!r}D AS votes)"
            for model, vote in zip(self.members, self.votes)
        )
        return f"""aggregate(
            sort_array(array({", ".join(structs)})),
            struct(0D AS kwh, 0D AS votes),
            (so_far, next) -> if(
                so_far.votes >= {sum(self.votes) / 2!r}D, so_far, struct(next.kwh, so_far.votes + next.votes AS votes)
            )
        ).kwh"""

    def transform(self, df: DataFrame) -> DataFrame:
        """Score linear members in an Arrow UDF; with ``sql``, Spark would interpret a term per member and feature."""
        if not all(
            isinstance(member, Linear) and member.weights for member in self.members
        ):
            return super().transform(df)
        intercepts = np.array([member.intercept for member in self.members])
        weights = np.array([member.weights for member in self.members]).T
        votes = np.array(self.votes)
        half_total = sum(self.votes) / 2

        @arrow_udf("double")
        def weighted_median(scaled: pa.Array) -> pa.Array:
            x = scaled.flatten().to_numpy().reshape(len(scaled), len(weights))
            kwh = np.tile(intercepts, (len(x), 1))
            row_indices = np.arange(len(x))
            # Accumulate one feature at a time, because a matrix product would round differently across batches.
            for values, feature_weights in zip(x.T, weights):
                kwh += np.multiply(
                    values[:, None],
                    feature_weights,
                    out=np.zeros_like(kwh),
                    where=feature_weights != 0,
                )
            order = np.lexsort((np.broadcast_to(votes, kwh.shape), kwh))
            return pa.array(
                kwh[
                    row_indices,
                    order[
                        row_indices,
                        (votes[order].cumsum(axis=1) >= half_total).argmax(axis=1),
                    ],
                ]
            )

        distribute_package(df.sparkSession)
        return df.withColumn(PREDICTION, weighted_median("scaled"))


@dataclass(frozen=True)
class BoostedTrees:
    trees: GBTRegressionModel

    def transform(self, df: DataFrame) -> DataFrame:
        return _predict_with_trees(self.trees, df)


@dataclass(frozen=True)
class Forest:
    """A forest averaged over trees with a non-empty sample. The others predict 0, which ``scale`` corrects for."""

    trees: RandomForestRegressionModel
    scale: float
    low: float
    high: float

    def transform(self, df: DataFrame) -> DataFrame:
        clipped_mean = least(
            greatest(col(PREDICTION) * self.scale, lit(self.low)), lit(self.high)
        )
        return _predict_with_trees(self.trees, df).withColumn(PREDICTION, clipped_mean)


@dataclass(frozen=True)
class StoredForest:
    """A forest too large for one machine. Top levels stay in memory; all other nodes are in the table at ``path``."""

    path: str
    crowns: list[TopTree]
    cuts: list[list[float]]
    low: float
    high: float

    def nodes(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(NODES_SCHEMA).parquet(self.path)

    def transform(self, df: DataFrame) -> DataFrame:
        scored_df = with_forest_prediction(
            df, self.nodes(df.sparkSession), self.crowns, self.cuts, PREDICTION
        )
        return scored_df.withColumn(
            PREDICTION, least(greatest(PREDICTION, lit(self.low)), lit(self.high))
        )


Regressor = Formula | BoostedTrees | Forest | StoredForest
UNTRAINED = Linear(0.0, [])
_CUSTOM_MODEL_TYPES = Linear, Split, WeightedMedian, BoostedTrees, Forest, StoredForest
_MODEL_TYPES_BY_NAME = {
    cls.__name__: cls
    for cls in (*_CUSTOM_MODEL_TYPES, GBTRegressionModel, RandomForestRegressionModel)
}


def save_regressor(spark: SparkSession, regressor: Regressor, folder: str) -> None:
    """Write any trees first, using the native format for Spark ML models, then write the JSON model metadata."""

    def serialize(obj: object) -> dict:
        if isinstance(obj, MLWritable):
            obj.write().overwrite().save(f"{folder}/{TREES_FOLDER}")
            return {"kind": type(obj).__name__}
        metadata = {"kind": type(obj).__name__, **vars(obj)}
        if (
            isinstance(obj, StoredForest)
            and metadata.pop("path") != f"{folder}/{TREES_FOLDER}"
        ):
            write_table(obj.nodes(spark), f"{folder}/{TREES_FOLDER}")
        return metadata

    write_text(
        spark, f"{folder}/{MODEL_FILE}", json.dumps(regressor, default=serialize)
    )


def load_regressor(spark: SparkSession, folder: str) -> Regressor:
    def deserialize(metadata: dict) -> object:
        cls = _MODEL_TYPES_BY_NAME[metadata.pop("kind")]
        if cls is StoredForest:
            return cls(f"{folder}/{TREES_FOLDER}", **metadata)
        return (
            cls.load(f"{folder}/{TREES_FOLDER}")
            if issubclass(cls, MLWritable)
            else cls(**metadata)
        )

    return json.loads(
        read_text(spark, f"{folder}/{MODEL_FILE}"), object_hook=deserialize
    )
