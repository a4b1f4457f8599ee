"""Seeded pseudorandom functions that are deterministic in a row's key.

Unlike ``rand()``, these return the same result regardless of row order, partitioning or task
retries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from hearthcast.session import distribute_package

SHUFFLE_ROUNDS = 64


def uniform_sql(seed: int, *key_exprs: str) -> str:
    """Return SQL for a uniform value in [0, 1), drawn independently for each distinct key."""
    return f"shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(key_exprs)}), 11) / {2**53}D"


def uniform(seed: int, *key_exprs: str) -> Column:
    """Return ``uniform_sql`` as a column expression."""
    return expr(uniform_sql(seed, *key_exprs))


def splitmix64(keys: np.ndarray, step: np.ndarray | int) -> np.ndarray:
    """Return the ``step``-th 64-bit output of SplitMix64 (Steele et al., 2014) seeded with each key."""
    mixed = keys + np.array(step, np.uint64, ndmin=1) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _swap_or_not(positions: pa.Array, sizes: pa.Array, keys: pa.Array) -> pa.Array:
    index, size, key = (
        column.to_numpy().astype(np.uint64) for column in (positions, sizes, keys)
    )
    for round_index in range(SHUFFLE_ROUNDS):
        round_key = splitmix64(key, round_index)
        partner = (round_key % size + size - index) % size
        index = np.where(
            splitmix64(round_key, np.maximum(index, partner)) & 1, partner, index
        )
    return pa.array(index.astype(np.int64))


def permute_index(
    spark: SparkSession, position: Column | str, size: Column | str, shuffle_key: Column
) -> Column:
    """Map ``position`` through the random permutation of ``0 .. size-1`` determined by a bigint key.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). Each row's index is computed
    independently, so sampling without replacement requires no sorting or grouping.
    """
    distribute_package(spark)
    return arrow_udf(_swap_or_not, "bigint")(position, size, shuffle_key)
