"""Test helpers for comparing results and writing modified copies of the input tables."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.odd_tables import TABLES


class Database:
    """An in-process DuckDB database with the input tables registered as views."""

    def __init__(self, data_dir: str):
        self._connection = duckdb.connect()
        for name in TABLES:
            self._connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )

    def table(self, sql: str, **dataframes: DataFrame) -> pa.Table:
        for name, df in dataframes.items():
            self._connection.register(name, df.toArrow())
        return self._connection.sql(sql).to_arrow_table()

    def records(self, sql: str, **dataframes: DataFrame) -> list[dict]:
        return self.table(sql, **dataframes).to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def to_sorted_records(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [repr(row[name]) for name in sort_columns],
        )

    for actual_row, expected_row in zip(
        to_sorted_records(actual), to_sorted_records(expected)
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return actual == expected


def assert_binomial_count(count: int, trials: int, probability: float) -> None:
    """Assert that ``count`` is within five standard deviations of the binomial mean, plus a small margin."""
    assert (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 4
    )


def copy_tables_with_changes(
    source_dir: str,
    target_dir: Path,
    **transforms: Callable[[list[dict]], Iterable[dict]],
) -> str:
    """Copy the input tables, applying each transform to the rows of the table with the same name."""
    target_dir.mkdir(exist_ok=True)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in transforms:
            table = pa.Table.from_pylist(
                list(transforms[name](table.to_pylist())), table.schema
            )
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def write_round_robin_files(
    table: pa.Table, output_dir: Path, partition_ids: Iterable[int], of: int
) -> None:
    """Split rows round-robin into ``of`` partitions and write one file for each of ``partition_ids``, rows reversed."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for partition_id in partition_ids:
        pq.write_table(
            table.take(list(range(partition_id, len(table), of))[::-1]),
            output_dir / f"part-{partition_id}.parquet",
        )


def write_shuffled_tables(source_dir: str, target_dir: Path) -> str:
    """Copy each input table with its rows reordered and split across several files."""
    for name in TABLES:
        write_round_robin_files(
            pq.read_table(f"{source_dir}/{name}.parquet"),
            target_dir / f"{name}.parquet",
            range(3),
            of=3,
        )
    return str(target_dir)


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))
