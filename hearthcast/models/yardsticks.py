"""Group-mean baselines that a trained model should outperform."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, explode, lit

from hearthcast.operators.homes import is_training
from hearthcast.operators.sizing import broadcast_if_small


def with_group_means(
    df: DataFrame, label_col: str, groupings: dict[str, Sequence[str]]
) -> DataFrame:
    """Add one column per named grouping with the mean training label of each row's group.

    Null keys are matched like any other value, and groups with no training rows get null. All groupings are
    computed in a single scan.
    """
    join_keys = {
        name: array(lit(name), *columns) for name, columns in groupings.items()
    }
    exploded_df = df.filter(is_training()).select(
        explode(array(*join_keys.values())).alias("_group"), label_col
    )
    means_df = broadcast_if_small(
        exploded_df.groupBy("_group").agg(avg(label_col).alias("_mean")), "group-means"
    )
    for name, join_key in join_keys.items():
        df = (
            df.withColumn("_group", join_key)
            .join(means_df, "_group", "left")
            .withColumnRenamed("_mean", name)
        )
    return df.drop("_group")
