"""Helpers for creating, unioning and unpivoting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, forall, lit, posexplode, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from hearthcast.functions.text import quoted, sql_text


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as search scores. Uses Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_releases(dfs_by_release: Mapping[str, DataFrame]) -> DataFrame:
    """Union one DataFrame per release, adding ``release_code`` as the first column."""
    return union_all(
        df.select(lit(release).alias("release_code"), "*")
        for release, df in dfs_by_release.items()
    )


def input_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith("in_")]


def result_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith("out_")]


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def array_of(expressions: Iterable[str], element_type: str) -> Column:
    """Build an array from SQL expressions, typed even if empty. Wide arrays are far cheaper to build as SQL."""
    return expr(f"CAST(array({', '.join(expressions)}) AS array<{element_type}>)")


def with_split_codegen(expression: Column) -> Column:
    """Make Spark split an expression's generated code into small methods, without changing its value.

    Whole-stage code generation would emit a single method too large for the JVM to compile. Spark excludes
    projections containing a lambda from it, so the expression is wrapped in an always-true lambda condition.
    """
    return when(forall(array(), lambda _: lit(True)), expression)


def string_array(values: Iterable[str]) -> Column:
    """Build an array of string literals."""
    return array_of(map(sql_text, values), "string")


def cells(
    columns: Sequence[str], data_type: str = "string", value_name: str = "value_text"
) -> Column:
    """Unpivot ``columns`` into one row each, containing the column's ``position`` in ``columns`` and its value."""
    values = array_of(
        (f"CAST({quoted(name)} AS {data_type})" for name in columns), data_type
    )
    return posexplode(values).alias("position", value_name)


def map_positions_to_names(
    df: DataFrame, columns: Sequence[str], name_col: str = "column_name"
) -> DataFrame:
    """Replace the ``position`` produced by ``cells`` with the corresponding column name."""
    return df.withColumn(
        "position", string_array(columns)[col("position")]
    ).withColumnRenamed("position", name_col)


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each value per column, including nulls. Returns ``column_name``, ``value_text`` and ``n_homes``.

    All columns are counted in a single scan. Each task pre-aggregates its rows before the shuffle, so
    frequent values cause no skew.
    """
    counts_df = (
        df.select(*by, cells(columns))
        .groupBy(*by, "position", "value_text")
        .agg(count("*").alias("n_homes"))
    )
    return map_positions_to_names(counts_df, columns)
