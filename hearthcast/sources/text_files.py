"""Readers and writers for lossless round trips of CSV tables and JSON documents."""

import csv
import io
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    from_json,
    map_from_entries,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from hearthcast.sources.storage import write_text

# Escape quotes by doubling them and preserve whitespace. Null is written as an empty field, the empty string as "".
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> None:
    df.write.mode(mode).options(**CSV_DIALECT).partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType | None = None, **options
) -> DataFrame:
    """Read CSV with the given schema, or as string columns. Strings such as "None" and "" are never parsed as null."""
    reader_options = {**CSV_DIALECT, "multiLine": True, "nullValue": "\0", **options}
    return spark.read.options(**reader_options).csv(path, schema)


def write_csv_file(
    spark: SparkSession, path: str, records: Sequence[Mapping[str, object]]
) -> None:
    """Write a small set of records, such as model scores, to a single CSV file at exactly ``path``."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(records[0]), lineterminator="\n")
    writer.writeheader()
    writer.writerows(records)
    write_text(spark, path, buffer.getvalue())


@dataclass(frozen=True)
class ResultsFile:
    """A CSV table that stores each appended row in its own named part file.

    Each row is persisted immediately. Appending under the same name again overwrites that row.
    """

    spark: SparkSession
    path: str
    schema: str

    def append(self, name: str, record: Mapping[str, object]) -> None:
        columns = StructType.fromDDL(self.schema).names
        write_csv_file(
            self.spark,
            f"{self.path}/part-{name}.csv",
            [{column: record.get(column) for column in columns}],
        )

    def read(self) -> DataFrame:
        return read_csv(self.spark, self.path, self.schema)


def to_json(value: Column) -> Column:
    """Serialize a column to a JSON string, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def json_object(key: str, value: Column | str) -> Column:
    """Aggregate rows into a map with one entry per row, sorted by key."""
    return map_from_entries(sort_array(collect_list(struct(key, value))))


def write_json_document(lookup_df: DataFrame, document: Column, path: str) -> None:
    """Aggregate a lookup table into a single JSON document, for clients that fetch the entire table."""
    lookup_df.agg(to_json(document)).write.mode("overwrite").text(path)


def read_json_object(spark: SparkSession, path: str, value_type: str) -> DataFrame:
    """Read a JSON object as a DataFrame with ``key`` and ``value`` columns."""
    document = from_json("value", f"map<string, {value_type}>")
    return spark.read.text(path, wholetext=True).select(explode(document))
