"""The data lake table of simulated homes, partitioned as ``release=<release>/state=<state>/measure=<measure>``.

Partition values are also stored in the data files, because a partition path can't distinguish "" from null
or a string code from a number.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hearthcast.frames import union_releases
from hearthcast.session import map_concurrently
from hearthcast.sources.storage import read_text, write_text

SCHEMA_FILE = "_schema.ddl"


def publish_homes(
    homes_by_release: Mapping[str, DataFrame], folder: str, state: str | None = None
) -> None:
    """Overwrite the given releases in the lake, or only their partitions for ``state``.

    Rebalancing keeps the file count per partition low while still spreading a large state over many tasks.
    """
    if state is not None and not state.isalnum():
        raise ValueError(f"not a state code: {state!r}")

    def publish_release(release: str) -> None:
        df = homes_by_release[release].withColumns(
            {"release_code": lit(release), "measure": col("measure_code")}
        )
        if state is None:
            df = df.withColumn("state", col("in_state"))
            partition_columns = ["state", "measure"]
            subpath = ""
        else:
            df = df.filter(col("in_state") == state)
            partition_columns = ["measure"]
            subpath = f"/state={state}"
        writer = (
            df.hint("rebalance", *partition_columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.parquet(
            f"{folder}/release={release}{subpath}", partitionBy=partition_columns
        )

    all_homes = union_releases(homes_by_release)
    map_concurrently(all_homes.sparkSession, homes_by_release, publish_release)
    write_text(
        all_homes.sparkSession, f"{folder}/{SCHEMA_FILE}", all_homes.schema.toDDL()
    )


def read_lake(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Read the published homes, pruning to a single state's partitions if ``state`` is given."""
    schema = StructType.fromDDL(read_text(spark, f"{folder}/{SCHEMA_FILE}"))
    data_columns = schema.names.copy()
    for partition_column in ("release", "state", "measure"):
        schema.add(partition_column, "string")
    homes = spark.read.schema(schema).parquet(folder)
    return (homes if state is None else homes.filter(col("state") == state)).select(
        *data_columns
    )
