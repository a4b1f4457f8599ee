"""Spark helpers shared by the operators: materialization, text UDFs, and joining results back to input rows.

Each operator works on a narrow projection of its input with internal column names, then adds its results to the
original rows. The input may therefore have any extra columns; those named like an output column are overwritten.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from hearthcast.functions.text import quoted
from hearthcast.llm.arrays import slice_by_size
from hearthcast.operators.sizing import broadcast_if_small
from hearthcast.session import distribute_package
from hearthcast.sources.storage import materialize

# Process texts in slices of this size to bound worker memory regardless of the Arrow batch size.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 3_000_000
MAX_BROADCAST_BYTES = 64 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Reference a column by its exact name, treating dots literally."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing nulls with an empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def fingerprint(value: Column) -> dict[str, Column]:
    """Return two hashes that together identify a value, so duplicates can be grouped without shuffling the value."""
    return {"print_a": xxhash64(value), "print_b": xxhash64(lit(1), value)}


def row_keys(id_col: str, text_col: str) -> dict[str, Column]:
    """Return the join keys that match a result to its input row. The text hash distinguishes rows with the same id."""
    return {"doc_id": column(id_col).cast("long"), "version": F.hash(column(text_col))}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in columns.items()]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, etc. so they can be written regardless of their original names."""
    return df.toDF(*(f"c{position}" for position in range(len(df.columns))))


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage so it survives executor loss, and clean up its shuffle files."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize the small side of a join. Broadcast it if its measured size allows, to avoid a shuffle."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return broadcast_if_small(df, label, MAX_BROADCAST_BYTES)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = store(df.observe(observation, *alias_columns(metrics)), label)
    return materialized_df, observation.get


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to workers and cap the Arrow batch size for long texts, unless a limit is already set."""
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library available on the workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield size-bounded slices of ``texts``, then release unused memory, since workers are reused across tasks."""
    yield from slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes
    )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to row slices bounded by the size of ``text``. Each slice may produce any number of rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], slice_bytes):
                yield func(batch[row_slice])

    return map_batches(df, process_batches, schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that computes one value per text, processing its input in size-bounded slices."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, slice_bytes):
                yield func(texts[row_slice])

    prepare_workers(spark)
    # The UDF is deterministic, but marking it otherwise stops the optimizer from re-evaluating it for each reference.
    return arrow_udf(process_batches, return_type).asNondeterministic()


def join_results(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    results_df: DataFrame,
    get_outputs: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results_df`` to ``df`` and add output columns computed from the matching result row.

    ``join_keys`` maps key columns of ``results_df`` to expressions over ``df``. ``get_outputs`` receives the
    matching row as a struct, which is null if there is no match.
    """
    key_col = unique_column_name(df, "keys")
    result_col = unique_column_name(df, "found")
    joined_df = df.withColumn(key_col, struct(*alias_columns(join_keys))).join(
        results_df.select(struct("*").alias(result_col)),
        [col(key_col)[key] == col(result_col)[key] for key in join_keys],
        "left",
    )
    return joined_df.withColumns(get_outputs(col(result_col))).drop(key_col, result_col)


def sum_arrays(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``func(batch)`` element-wise over all batches, first within each partition and then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(func, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    sums = (
        map_batches(df, sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total
