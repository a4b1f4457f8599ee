"""Skew-tolerant row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from hearthcast.operators.sizing import (
    MAX_GROUP_ROWS,
    broadcast_if_small,
    get_max_group_size,
)
from hearthcast.sources.storage import materialize


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    output_column: str,
    group_size_bound: int | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a zero-based row number per group, ascending by ``order_by``, which must be unique within the group.

    A window sorts an entire group in one task, so it is used only if every group is small. Otherwise
    the rows are range-partitioned, which spreads a skewed group over many tasks. Each partition is
    numbered locally, then offset by the group's row count in the preceding partitions. Pass
    ``group_size_bound`` if an upper bound on the group size is already known.
    """
    if group_size_bound is None:
        group_size_bound = get_max_group_size(df, list(keys))
    if group_size_bound <= max_group_rows:
        return df.withColumn(
            output_column,
            row_number()
            .over(Window.partitionBy(*keys).orderBy(order_by))
            .cast("bigint")
            - 1,
        )

    partitioned = materialize(
        df.repartitionByRange(*keys, order_by)
        .sortWithinPartitions(*keys, order_by)
        .withColumns(
            {"_task": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "numbered",
    ).withColumn("_group", struct(lit(0), *keys))
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_group", "_task")
        .agg(F.min("_serial").alias("start"), count("*").alias("rows"))
        .select(
            "_group",
            "_task",
            (
                coalesce(F.sum("rows").over(preceding_window), lit(0)) - col("start")
            ).alias("_shift"),
        )
    )
    return partitioned.join(
        broadcast_if_small(offsets, "stretches"), ["_group", "_task"]
    ).select(*df.columns, (col("_serial") + col("_shift")).alias(output_column))
