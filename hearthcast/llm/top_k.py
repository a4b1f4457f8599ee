"""Exact top-k maximum inner product search, using norm ordering and Cauchy-Schwarz pruning.

Candidates are range-partitioned into blocks by descending norm. Searching the first block gives each query a score
threshold, and the query is then sent only to blocks whose norms are large enough to reach it. Within a block,
vectors are rotated onto the candidates' singular vectors, so the leading coordinates account for most of an inner
product. A pair is pruned if that partial sum plus the product of the residual norms is below the threshold (Li et
al., "FEXIPRO", 2017); the remaining pairs are scored on the original components. Only the rotation matrix and one
norm per block are broadcast, and each task holds one query block and one candidate block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from hearthcast.llm.arrays import list_array_to_matrix, ranges, run_offsets
from hearthcast.llm.frames import column, store, materialize_with_metrics, sum_arrays
from hearthcast.llm.vectors import is_valid_vector
from hearthcast.operators.sizing import estimate_num_partitions

# Bounds are widened by this fraction of the product of the norms, so rounding never prunes a top-k match or a tie.
TOLERANCE = 1e-9

MIN_BLOCK_ROWS = 1_000
_QUERY_STEP = 512
_CANDIDATE_STEP = 2_048
_PAIR_STEP = 16_384


@dataclass(frozen=True)
class Block:
    """Vectors sorted by descending norm, with their leading rotated coordinates and residual norms."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    heads: np.ndarray
    residuals: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, n_leading: int
    ) -> "Block":
        rotated = vectors.astype(float) @ rotation
        norms = np.linalg.norm(rotated, axis=1)
        residuals = np.linalg.norm(rotated[:, n_leading:], axis=1)
        return cls(ids, vectors, norms, rotated[:, :n_leading], residuals)[
            np.lexsort((ids, -norms))
        ]

    def __getitem__(self, rows: slice | np.ndarray) -> "Block":
        return Block(*(values[rows] for values in vars(self).values()))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_same_id: bool = True,
    leading_energy: float = 0.8,
    block_values: int = 2_000_000,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Ties are broken by ascending id. If both sides hold integers, the score is an exact long that saturates on
    overflow; otherwise it is a double. Rows with a null id or vector, or with null or non-finite components, are
    dropped. Duplicate ids are deduplicated by keeping the smallest vector. Shorter vectors are zero-padded.

    The partial sums cover the directions that account for ``leading_energy`` of the candidates' squared norm. Each
    block holds at most roughly ``block_values`` components. Neither setting affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    element_types = (
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    )
    value_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, n_queries, query_width = _select_valid_vectors(
        queries, id_col, vector_col, value_type
    )
    candidates, n_candidates, candidate_width = _select_valid_vectors(
        candidates, id_col, vector_col, value_type
    )
    if not n_queries or not n_candidates:
        return spark.createDataFrame(
            [], f"query_id long, rank int, vec_id long, score {value_type}"
        )

    width = max(query_width, candidate_width, 1)
    block_rows = max(block_values // width, 1)
    n_query_blocks = math.ceil(n_queries / block_rows)
    queries = queries.withColumn(
        "query_block", pmod(xxhash64("id"), lit(n_query_blocks)).cast("int")
    )
    n_blocks = estimate_num_partitions(spark, n_candidates, MIN_BLOCK_ROWS, block_rows)
    candidates, block_ids, max_norms = _bucket_by_norm(candidates, n_blocks)
    rotation, n_leading = _compute_singular_vectors(candidates, width, leading_energy)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        query_table = query_table.sort_by("id")
        query_block, candidate_block = (
            Block.of(
                table["id"].to_numpy(),
                list_array_to_matrix(table["vector"], width),
                rotation,
                n_leading,
            )
            for table in (query_table, candidate_table)
        )
        thresholds = query_table["floor"].to_numpy()[
            np.searchsorted(query_table["id"].to_numpy(), query_block.ids)
        ]
        chunks = (
            slice(start, start + _QUERY_STEP)
            for start in range(0, max(len(thresholds), 1), _QUERY_STEP)
        )
        return pa.concat_tables(
            search_block(
                query_block[chunk], thresholds[chunk], candidate_block, k, skip_same_id
            )
            for chunk in chunks
        )

    def search(query_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
        candidate_df = candidate_df.withColumn(
            "query_block", explode(sequence(lit(0), lit(n_query_blocks - 1)))
        )
        tiles = query_df.groupBy("query_block", "block").cogroup(
            candidate_df.groupBy("query_block", "block")
        )
        return tiles.applyInArrow(
            search_tile, f"query_id long, vec_id long, score {value_type}"
        )

    @arrow_udf("int")
    def find_last_block_to_search(threshold: pa.Array, norm: pa.Array) -> pa.Array:
        with np.errstate(divide="ignore", invalid="ignore"):
            min_norm = np.where(
                threshold.to_numpy() > 0,
                threshold.to_numpy() / norm.to_numpy() * (1 - TOLERANCE),
                0,
            )
        return pa.array(
            block_ids[
                np.maximum(np.searchsorted(-max_norms, -min_norm, "right") - 1, 0)
            ]
        )

    first_block = lit(int(block_ids[0]))
    no_threshold = lit(-math.inf)
    initial_matches = search(
        queries.withColumns({"floor": no_threshold, "block": first_block}),
        candidates.filter(col("block") == first_block),
    )
    initial_matches = store(initial_matches, "first-block")
    thresholds = initial_matches.groupBy(col("query_id").alias("id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    routed_queries = (
        queries.join(thresholds, "id", "left")
        .withColumn("floor", coalesce(col("floor").cast("double"), no_threshold))
        .withColumn(
            "block",
            explode(sequence(first_block, find_last_block_to_search("floor", "norm"))),
        )
    )
    is_later_block = col("block") > first_block
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        initial_matches.union(
            search(
                routed_queries.filter(is_later_block), candidates.filter(is_later_block)
            )
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def search_block(
    queries: Block,
    thresholds: np.ndarray,
    candidates: Block,
    k: int,
    skip_same_id: bool,
) -> pa.Table:
    """Return each query's top ``k`` in one block, pruning candidates whose upper bound is below its threshold."""
    thresholds = thresholds.copy()
    query_idx = np.empty(0, np.int64)
    vec_id = np.empty(0, np.int64)
    score = np.empty(0, queries.vectors.dtype)
    start, chunk_size = 0, 4 * k
    while start < len(candidates.ids):
        chunk = candidates[start : start + chunk_size]
        start = start + chunk_size
        chunk_size = min(2 * chunk_size, _CANDIDATE_STEP)
        norm_bounds = queries.norms * chunk.norms[0]
        active = np.flatnonzero(norm_bounds * (1 + TOLERANCE) >= thresholds)
        if not len(active):
            break
        pair_bounds = queries.heads[active] @ chunk.heads.T + np.outer(
            queries.residuals[active], chunk.residuals
        )
        query_rows, chunk_rows = np.nonzero(
            pair_bounds >= (thresholds - TOLERANCE * norm_bounds)[active, None]
        )
        query_rows = active[query_rows]
        if skip_same_id:
            ids_differ = queries.ids[query_rows] != chunk.ids[chunk_rows]
            query_rows, chunk_rows = query_rows[ids_differ], chunk_rows[ids_differ]

        pair_slices = (
            slice(offset, offset + _PAIR_STEP)
            for offset in range(0, len(query_rows), _PAIR_STEP)
        )
        products = (
            _products(
                queries.vectors[query_rows[pairs]], chunk.vectors[chunk_rows[pairs]]
            )
            for pairs in pair_slices
        )
        query_idx = np.append(query_idx, query_rows)
        vec_id = np.append(vec_id, chunk.ids[chunk_rows])
        score = np.concatenate([score, *products])
        order = np.lexsort((vec_id, -score, query_idx))
        rank = ranges(0, np.diff(run_offsets(query_idx[order])))
        kth, top_k = order[rank == k - 1], order[rank < k]
        thresholds[query_idx[kth]] = np.maximum(thresholds[query_idx[kth]], score[kth])
        query_idx = query_idx[top_k]
        vec_id = vec_id[top_k]
        score = score[top_k]
    return pa.table(
        {"query_id": queries.ids[query_idx], "vec_id": vec_id, "score": score}
    )


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products. Integer results saturate on overflow."""
    products = (left * right).sum(axis=1)
    if products.dtype.kind == "f":
        return products
    approx = np.vecdot(left.astype(float), right.astype(float))
    return np.where(
        np.abs(approx) < 2.0**63,
        products,
        np.sign(approx).astype(np.int64) * np.iinfo(np.int64).max,
    )


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, value_type: str
) -> tuple[DataFrame, int, int]:
    """Return the valid, deduplicated rows (``id``, ``vector``, ``norm``), their count and their maximum dimension."""
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    valid_df = (
        df.select(
            column(id_col).cast("long"), column(vector_col).cast(f"array<{value_type}>")
        )
        .toDF("id", "vector")
        .filter(col("id").isNotNull() & is_valid_vector(col("vector")))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("norm", sqrt(squared_norm))
    )
    valid_df, metrics = materialize_with_metrics(
        valid_df, "vectors", rows=count("*"), width=F.max(size("vector"))
    )
    return valid_df, metrics["rows"], metrics["width"]


def _bucket_by_norm(
    candidates: DataFrame, n_blocks: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the candidates with a ``block`` column, the block ids and each block's maximum norm. Ids break ties."""
    bucketed_df = candidates.repartitionByRange(
        n_blocks, desc("norm"), "id"
    ).withColumn("block", spark_partition_id())
    bucketed_df = store(bucketed_df, "blocks")
    max_norms = (
        bucketed_df.groupBy("block").agg(F.max("norm")).toArrow().sort_by("block")
    )
    return bucketed_df, max_norms[0].to_numpy(), max_norms[1].to_numpy()


def _compute_singular_vectors(
    candidates: DataFrame, width: int, leading_energy: float
) -> tuple[np.ndarray, int]:
    """Return right singular vectors as columns, by descending singular value, and how many cover ``leading_energy``."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        vectors = list_array_to_matrix(batch["vector"], width).astype(float)
        return vectors.T @ vectors

    rotation, energy, _ = np.linalg.svd(
        sum_arrays(candidates.select("vector"), compute_gram_matrix, (width, width))
    )
    return (
        rotation,
        int(np.searchsorted(np.cumsum(energy), leading_energy * energy.sum())) + 1,
    )
