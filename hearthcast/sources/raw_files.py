"""Readers for the raw source files. Each returns the columns of the corresponding input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    nullif,
    parse_url,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    try_url_decode,
)
from pyspark.sql.types import StructType

from hearthcast.frames import union_all
from hearthcast.sources.storage import as_uri
from hearthcast.sources.tables import SCHEMAS
from hearthcast.sources.text_files import read_csv

_SERIES_SCHEMA = "sourcekey string, series_title string, price double"
PRICE_FILE_SCHEMAS = {
    "electricity": "state_name string, price double",
    "natural_gas": _SERIES_SCHEMA,
    "fuel_oil": _SERIES_SCHEMA,
    "propane": _SERIES_SCHEMA,
}

# Maps ``tract_lookup`` columns to their names in the raw census tract list, where the two differ.
RAW_TRACT_COLUMNS = {
    "state_code": "state_abbreviation",
    "county_gisjoin": "nhgis_2010_county_gisjoin",
}


def read_tract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``tract_lookup`` from CSV as strings, matching columns by header name. Empty PUMA values become null."""
    raw_df = read_csv(spark, path, enforceSchema=False)
    column_mapping = {
        RAW_TRACT_COLUMNS.get(name, name): name
        for name in StructType.fromDDL(SCHEMAS["tract_lookup"]).names
    }
    if missing_columns := [
        name for name in column_mapping if name not in raw_df.columns
    ]:
        raise ValueError(
            f"the tract list {path} lacks the column {', '.join(missing_columns)}"
        )
    puma_columns = {
        name: nullif(name, lit("")) for name in ("puma_gisjoin", "puma_name")
    }
    return (
        raw_df.select(*column_mapping)
        .toDF(*column_mapping.values())
        .withColumns(puma_columns)
    )


def read_weather_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``weather_hours`` from ``state_code=<state>/gisjoin=<county>/*.csv``."""
    return read_csv(spark, folder, SCHEMAS["weather_hours"], multiLine=False)


def read_price_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``fuel_prices`` from one ``<fuel>.csv`` per fuel."""
    return union_all(
        read_csv(spark, f"{folder}/{fuel}.csv", schema).select(
            lit(fuel).alias("fuel"), "*"
        )
        for fuel, schema in PRICE_FILE_SCHEMAS.items()
    ).select("fuel", "state_name", "sourcekey", "series_title", "price")


def _url_decode_path(path: Column) -> Column:
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)


def relative_file_path(
    spark: SparkSession, folder: str, uri_column: str = "_metadata.file_path"
) -> Column:
    """Return the path of each row's source file, relative to ``folder``.

    Characters that a file system disallows in names may be percent-encoded, such as ``%3A`` for a colon.
    """
    path = parse_url(uri_column, lit("PATH"))
    return _url_decode_path(
        _url_decode_path(substr(path, lit(len(as_uri(spark, folder).path) + 2)))
    )


def read_whole_text_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively read each non-empty matching file as a row of relative ``file_path``, ``modified_at`` and ``text``."""
    return spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern
    ).select(
        relative_file_path(spark, folder).alias("file_path"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("value").alias("text"),
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode ``text`` into ``line_no`` and ``line_text``. Reading whole files gives line numbers without a sort."""
    lines = split(regexp_replace("text", r"\r?\n\z", ""), r"\r?\n")
    numbered_lines = files.select(
        "*", posexplode(lines).alias("line_no", "line_text")
    ).drop("text")
    return numbered_lines.withColumn("line_no", col("line_no").cast("bigint") + 1)


def read_epw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``epw_lines``, without ``state_code``, from EPW files (one year of hourly data each).

    A file's ``delivered_at`` is its modification time.
    """
    return _explode_lines(
        read_whole_text_files(spark, folder, "*.epw").withColumnRenamed(
            "modified_at", "delivered_at"
        )
    )


def read_trait_files(spark: SparkSession, folder: str, names: str) -> DataFrame:
    """Read ``trait_lines`` from the tab-separated files in ``<release>/`` whose names match a glob."""
    path_parts = split("file_path", "/", 2)
    files = read_whole_text_files(spark, folder, names).filter(size(path_parts) == 2)
    names = get(path_parts, 1).alias("file_name"), get(path_parts, 0).alias(
        "release_code"
    )
    return _explode_lines(files.select(*names, "text"))
