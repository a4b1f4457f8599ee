"""Small test corpora and brute-force reference implementations. All texts in these tests are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hearthcast.frames import from_records

# Column names that the operators use internally or that need quoting.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "keys",
    "_keys",
    "_found",
    "_cut",
    "place",
    "version",
    "label",
    "print_a",
    "size",
    "c0",
    "a.b",
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a three-partition DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    column_names = StructType.fromDDL(schema).names
    df = from_records(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    ).repartition(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted tuples, asserting that ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, repr(row)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(chance: random.Random, n_words: int) -> str:
    syllables = [
        "an",
        "the",
        "or",
        "ing",
        "ré",
        "ti",
        "st",
        "ou",
        "ßa",
        "ly",
        "nd",
        "wh",
    ]
    return " ".join(
        "".join(chance.choices(syllables, k=chance.randint(1, 3)))
        for _ in range(n_words)
    )


def reference_connected_components(
    items: Mapping[int, object], is_linked: Callable[[object, object], bool]
) -> list[tuple]:
    """Return each node's ID, its degree, the minimum ID in its component, and whether the node has that minimum ID."""
    edges = [
        pair for pair in combinations(items, 2) if is_linked(*map(items.get, pair))
    ]
    degrees = Counter(node for pair in edges for node in pair)
    component_ids = {node_id: node_id for node_id in items}
    while unmerged_edges := [
        pair for pair in edges if component_ids[pair[0]] != component_ids[pair[1]]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return sort_rows(
        (
            node_id,
            degrees[node_id],
            component_ids[node_id],
            component_ids[node_id] == node_id,
        )
        for node_id in items
    )


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
