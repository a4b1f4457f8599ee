"""Size guards for collect and broadcast operations, and partition sizing helpers."""

import math

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id
from pyspark.sql.types import AtomicType, StringType, StructField

from hearthcast.functions.text import quoted
from hearthcast.sources.storage import materialize

MAX_BROADCAST_BYTES = 128 * 1024 * 1024
MAX_SETTINGS_ROWS = 20_000

# Maximum column cardinality for using a literal map lookup instead of a join.
MAX_INLINE_VALUES = 128

# Maximum rows per group that a single task should sort or hold in memory.
MAX_GROUP_ROWS = 250_000


def collect_settings(
    df: DataFrame, description: str, max_rows: int = MAX_SETTINGS_ROWS
) -> list[Row]:
    """Collect a config table used to build queries, such as the column plan. Raise if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"{description} has more than {max_rows} rows, too many to build a query from"
        )
    return rows


def materialize_with_size(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its estimated in-memory size in bytes."""
    observation = Observation()
    row_bytes = " + ".join(_byte_size_expr(field) for field in df.schema)
    materialized = materialize(
        df.observe(observation, expr(f"sum({row_bytes}) AS bytes")), label
    )
    return materialized, observation.get["bytes"] or 0


def broadcast_if_small(
    df: DataFrame, label: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize the small side of a join and add a broadcast hint if it fits within ``max_bytes``.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    materialized, size_bytes = materialize_with_size(df, label)
    return broadcast(materialized) if size_bytes <= max_bytes else materialized


def _byte_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType
    ):
        return "8L"
    return f"8L + coalesce(octet_length(CAST({quoted(field.name)} AS string)), 0)"


def get_max_group_size(df: DataFrame, keys: list[str]) -> int:
    """Return the row count of the largest group."""
    return df.groupBy(*keys).count().agg(F.max("count")).collect()[0][0] or 0


def parallelism(sc: SparkContext) -> int:
    """Return the task count that saturates the cluster, including executors that dynamic allocation may add."""
    if sc.master.startswith("local"):
        return sc.defaultParallelism
    return max(
        sc.defaultParallelism,
        int(sc.getConf().get("spark.sql.shuffle.partitions", "200")),
    )


def estimate_num_partitions(
    spark: SparkSession, rows: int, least_rows: int, most_rows: int
) -> int:
    """Return a partition count that uses every core, subject to the minimum and maximum rows per partition."""
    cores = parallelism(spark.sparkContext)
    return max(1, min(cores, rows // least_rows), math.ceil(rows / most_rows))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if any partition has at least twice the mean rows per core.

    Use before expensive per-row work. A high partition count doesn't rule out skew: filters or large row groups can
    leave most partitions empty. Rows are therefore counted per partition, which reads only the filter columns.
    """
    cores = parallelism(df.sparkSession.sparkContext)
    if 2 * df.rdd.getNumPartitions() <= cores:
        return df.repartition(cores)
    partition_sizes = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    return (
        df.repartition(cores)
        if total_rows and max_partition_rows * cores >= 2 * total_rows
        else df
    )
