"""Helpers for streaming Parquet files from a directory and processing them in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthcast.sources.storage import short_lived_scratch
from hearthcast.sources.tables import SCHEMAS

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamOptions:
    """Options for running a streaming query.

    Unless ``follow`` is set, the query stops after processing all available data. ``state_partitions``
    defaults to the session's shuffle partition count and cannot change after the query's first run.
    """

    files_per_batch: int = 1_000
    follow: bool = False
    state_partitions: int | None = None


def read_file_stream(
    spark: SparkSession, stream_dir: str, table_name: str, options: StreamOptions
) -> DataFrame:
    """Read an input table as a stream of the Parquet files arriving in ``stream_dir``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", options.files_per_batch)
        .parquet(stream_dir)
    )


def run_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    output_mode: str,
    options: StreamOptions,
) -> None:
    """Run a streaming query, calling ``batch_handler`` with each micro-batch and its batch ID.

    Offsets and state are checkpointed in ``checkpoint_dir``, so a restart resumes where the last run stopped.
    An interrupted batch is replayed on restart, so ``batch_handler`` must be idempotent.
    """
    spark = stream_df.sparkSession

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.foreachBatch(process_batch_with_cleanup)

    # A query copies the session config on start, so the override can be reverted right afterwards.
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, options.state_partitions or original_partitions)
    try:
        query = (
            writer if options.follow else writer.trigger(availableNow=True)
        ).start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()
