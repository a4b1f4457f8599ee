"""Connected components, in an array and in a table."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from hearthcast.llm.frames import map_batches, store, materialize_with_metrics

_BATCHES_PER_CONTRACTION = 50


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Given the smallest node that each node reaches, the same after adding the edges from ``left`` to ``right``."""
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((above := roots[roots]) != roots).any():
            roots = above
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges in two columns of ids: ``id`` and ``component``, the smallest id it reaches, where that isn't itself.

    Tasks first shrink their own edges to stars. Then each round hooks every node to its smallest neighbour, lets it
    jump to that one's parent, and moves its other edges up (Liu and Tarjan, 2019). Chains halve from round to round,
    and no node's edges are ever gathered.
    """
    edges = edges.toDF("high", "low").filter(col("high") != col("low")).distinct()
    edges = store(map_batches(edges, _contract_edges, "high long, low long"), "edges")
    high = col("high")
    low = col("low")
    parent = col("parent")
    while True:
        parents = store(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        hooked = low == parent
        target = coalesce("above", "low")
        moved = (
            edges.join(parents, "high")
            .join(parents.toDF("low", "above"), "low", "left")
            .groupBy(
                when(hooked, high).otherwise(greatest(parent, target)).alias("high"),
                least(parent, target).alias("low"),
            )
            .agg(F.max(~hooked | col("above").isNotNull()).alias("moved"))
        )
        moved, totals = materialize_with_metrics(
            moved, "edges", moves=count_if("moved")
        )
        edges = moved.filter(high != low).drop("moved")
        if not totals["moves"]:
            return edges.toDF("id", "component")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(group)
        ids, ends = np.unique(
            np.concatenate([side.to_numpy() for side in edges.columns]),
            return_inverse=True,
        )
        smallest = ids[merge_roots(np.arange(len(ids)), *ends.reshape(2, -1))]
        yield pa.record_batch(
            {"high": ids[smallest < ids], "low": smallest[smallest < ids]}
        )
