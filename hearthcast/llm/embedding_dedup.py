"""Near-duplicate detection for embeddings using cross-polytope LSH (Andoni et al., 2015).

Each vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed to the nearest
signed axis. A bucket key combines several hashes, with more for larger datasets, so unrelated vectors rarely collide.
Multi-probe lookup also checks each vector's next closest buckets. The number of hash tables is derived from the target
recall at the similarity threshold, and every candidate pair is verified in double precision.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, exists, lit, size

from hearthcast.llm.arrays import (
    GOLDEN_GAMMA,
    list_array_to_matrix,
    matrix_to_list_array,
    mix64,
)
from hearthcast.llm.cliques import Similarity, find_cliques
from hearthcast.llm.frames import column, fingerprint, alias_columns, store
from hearthcast.llm.links import (
    BLOCK_ITEMS,
    Verifier,
    group_by_fingerprint,
    assign_duplicate_groups,
)
from hearthcast.llm.vectors import is_valid_vector
from hearthcast.session import distribute_package

# Below this dimension, Hadamard rotations are a poor approximation of random rotations.
MIN_ROTATED_WIDTH = 64
MIN_HASHES = 3
_AXES_PER_HASH = 3
_SIMULATED_PAIRS = 4_000
_VALUES_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class CrossPolytope:
    width: int
    hashes: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        width: int,
        num_rows: int,
        threshold: float,
        target_recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytope":
        """Tune LSH so that most probes are empty and simulated pairs at the threshold reach the target recall."""
        num_vertices = 2 * _rotated_width(width)
        num_hashes = max(
            MIN_HASHES, math.ceil(math.log(max(num_rows, 1) * probes, num_vertices))
        )
        single_table_lsh = cls(
            width, num_hashes, 1, min(probes, _AXES_PER_HASH**num_hashes), seed
        )
        queries, noise = np.random.default_rng(seed).standard_normal(
            (2, _SIMULATED_PAIRS, num_vertices // 2)
        )
        queries = _normalize_rows(queries)
        orthogonal = _normalize_rows(
            noise - np.vecdot(noise, queries)[:, None] * queries
        )
        neighbors = threshold * queries + math.sqrt(1 - threshold**2) * orthogonal
        collisions = (
            (single_table_lsh.keys(queries) == single_table_lsh.keys(neighbors)[:, :1])
            .any(axis=1)
            .sum()
        )
        collision_prob = (
            max(collisions - 2 * math.sqrt(collisions), 1) / _SIMULATED_PAIRS
        )
        return replace(
            single_table_lsh,
            tables=math.ceil(math.log1p(-target_recall) / math.log1p(-collision_prob)),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket keys by table: the home bucket, then the other probes in likelihood order."""
        shape = (self.hashes, 3, _rotated_width(self.width), self.tables, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        padded = np.zeros((shape[2], 1, len(vectors)), np.float32)
        padded[: vectors.shape[1], 0] = _normalize_rows(vectors).T
        keys = mix64(np.arange(1, self.tables + 1, dtype=np.uint64))[None, :, None]
        costs = np.zeros(keys.shape, np.float32)
        for diagonals in signs:
            rotated = padded
            for diagonal in diagonals:
                rotated = hadamard_transform(rotated * diagonal)
            vertices, margins = _nearest_vertices(rotated.T)
            keys = mix64(
                keys[..., None] + vertices[..., None, :] * GOLDEN_GAMMA
            ).reshape(len(vectors), self.tables, -1)
            costs = (costs[..., None] + margins[..., None, :]).reshape(keys.shape)
            top_probes = np.argsort(costs, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, top_probes, -1)
            costs = np.take_along_axis(costs, top_probes, -1)
        return keys.reshape(len(vectors), -1).view(np.int64)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    target_recall: float = 0.999,
    probes: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    seed: int = 0,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Link each vector pair with cosine similarity >= ``threshold``, with probability at least ``target_recall``.

    Adds ``n_links`` (directly linked vectors, including exact duplicates), ``component_id`` (the minimum id in the
    connected component) and ``kept`` (whether the vector has that id). Pairs below the threshold are never linked.

    All input rows are returned. Rows with a null id, or a vector that is null, empty, all zeros or contains null or
    non-finite values, have no links and are kept. Rows with the same id are treated as one vector and get the same
    result. Shorter vectors are zero-padded.
    """
    if not 0 < threshold <= 1 or not 0 < target_recall < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and target_recall between 0 and 1"
        )
    vector = column(vector_col)
    valid_df = vectors.filter(
        is_valid_vector(vector) & exists(vector, lambda x: x != 0)
    )
    rows, items = group_by_fingerprint(
        valid_df.select(
            column(id_col).cast("long").alias("id"),
            *alias_columns(fingerprint(vector)),
            vector.alias("content"),
        )
    )
    num_rows, width = rows.agg(
        count("*"), coalesce(F.max(size("content")), lit(1))
    ).first()
    lsh = CrossPolytope.tuned(width, num_rows, threshold, target_recall, probes, seed)
    chunk_size = max(_VALUES_PER_CHUNK // (width * lsh.tables), 16)

    @arrow_udf("array<long>")
    def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield matrix_to_list_array(
                    lsh.keys(
                        list_array_to_matrix(
                            batch[start : start + chunk_size], width
                        ).astype(float)
                    )
                )

    distribute_package(vectors.sparkSession)
    items = store(
        items.withColumns(
            {"keys": compute_buckets("content"), "bytes": lit(8 * width)}
        ),
        "hashed-vectors",
    )
    verifier = Verifier(
        partial(cosine_of, width=width), threshold, lsh.probes, block_items
    )
    home_buckets = F.filter("keys", lambda _, index: index % lsh.probes == 0)
    cliques = find_cliques(
        items,
        home_buckets,
        verifier.prepare,
        closeness=math.cos(math.acos(threshold) / 2),
    )
    return assign_duplicate_groups(
        vectors,
        id_col,
        "component_id",
        rows,
        items,
        cliques,
        verifier.verify(items, cliques),
    )


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    source = np.array(values, order="C")
    target = np.empty(values.shape, values.dtype)
    for level in range(len(values).bit_length() - 1):
        source_blocks = source.reshape(1 << level, 2, -1)
        target_blocks = target.reshape(1 << level, 2, -1)
        np.add(source_blocks[:, 0], source_blocks[:, 1], out=target_blocks[:, 0])
        np.subtract(source_blocks[:, 0], source_blocks[:, 1], out=target_blocks[:, 1])
        source, target = target, source
    return source


def cosine_of(vectors: pa.Array, width: int) -> Similarity:
    """Return a function that computes cosine similarity for pairs of indices into ``vectors``."""
    matrix = _rescale_rows(list_array_to_matrix(vectors, width).astype(float))
    squared_norms = np.vecdot(matrix, matrix)
    chunk_size = max(_VALUES_PER_CHUNK // width, 1)

    def compute_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(left), chunk_size)
        )
        dot_products = np.concatenate(
            [np.vecdot(matrix[left[chunk]], matrix[right[chunk]]) for chunk in chunks]
        )
        return dot_products / np.sqrt(squared_norms[left] * squared_norms[right])

    return compute_similarity


def _nearest_vertices(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest signed axes, closest first, and each one's squared margin relative to the closest."""
    magnitudes = np.abs(rotated, order="C")
    vertices = []
    top_magnitudes = []
    for _ in range(_AXES_PER_HASH):
        axis = magnitudes.argmax(axis=-1, keepdims=True)
        vertices.append(2 * axis + (np.take_along_axis(rotated, axis, -1) < 0))
        top_magnitudes.append(np.take_along_axis(magnitudes, axis, -1))
        np.put_along_axis(magnitudes, axis, -1, -1)
    return (
        np.concatenate(vertices, -1).astype(np.uint64),
        (top_magnitudes[0] - np.concatenate(top_magnitudes, -1)) ** 2,
    )


def _rotated_width(width: int) -> int:
    return max(1 << (width - 1).bit_length(), MIN_ROTATED_WIDTH)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row losslessly by a power of two to avoid overflow and underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
