"""Verify candidate pairs from hash buckets and assign duplicate groups, for both texts and vectors.

Exact duplicates collapse into one *item*. An item's ``keys`` list, for each hash table, its home bucket followed by
any additional buckets it probes. Two items are a candidate pair if the one with the larger id probes the other's
home bucket. Each pair is verified once, in the first table where it collides.

Pairs are never materialised as rows. Large buckets are split into blocks, and a task verifies one block against
another (a *tile*), returning one row per item with its link count and the minimum reachable id. Members of a clique
are already known to be linked, so the blocks of a clique that dominates a bucket are compared only with the rest.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from hearthcast.llm.arrays import (
    slice_by_size,
    parent_indices,
    ranges,
    row_sums,
    run_offsets,
)
from hearthcast.llm.cliques import Similarity
from hearthcast.llm.components import connected_components, merge_roots
from hearthcast.llm.frames import (
    column,
    map_batches,
    store,
    materialize_lookup,
    join_results,
)

BLOCK_ITEMS = 2_000
BLOCK_BYTES = 4 << 20
_SLICE_BYTES = 1 << 20
_PAIRS_PER_CHUNK = 250_000

# ``links`` counts exact duplicates and both directions; ``pairs`` counts each linked item pair once, at its larger id.
_LINK_RESULTS_SCHEMA = "id long, root long, links long, pairs long, weakest double"


@dataclass(frozen=True)
class Verifier:
    """Candidate pair verifier. ``prepare`` maps items' ``content`` to an exact similarity function over row indices."""

    prepare: Callable[[pa.Array], Similarity]
    threshold: float
    probes: int = 1
    block_items: int = BLOCK_ITEMS

    def verify(
        self, items_df: DataFrame, cliques_df: DataFrame, n_verified_tables: int = 0
    ) -> DataFrame:
        """Return link results for stored items with columns ``id``, ``copies``, ``bytes``, ``keys`` and ``content``.

        Pairs within the same clique, or that collide in one of the first ``n_verified_tables`` tables, are skipped.
        """
        tiles_df = self._tiles(items_df, cliques_df, n_verified_tables).repartition(
            "bucket", "tile"
        )
        tiles_df = tiles_df.sortWithinPartitions("bucket", "tile", "id")
        return store(
            map_batches(
                tiles_df,
                lambda batches: map(self._findings, _rebatch_by_tile(batches)),
                _LINK_RESULTS_SCHEMA,
            ),
            "links",
        )

    def _buckets(self, members_df: DataFrame, n_verified_tables: int) -> DataFrame:
        """Return buckets with a candidate pair, deduplicated by membership in favour of the earliest table."""
        return (
            members_df.groupBy("bucket")
            .agg(
                (F.min(when(col("home"), col("id"))) < F.max("id")).alias("has_pair"),
                bit_xor(xxhash64("id", "home")).alias("membership"),
                floor(F.min("slot") / self.probes).alias("table"),
                count("*").alias("size"),
                F.sum("bytes").alias("bytes"),
            )
            .filter("has_pair")
            .groupBy("membership", "size", "bytes")
            .agg(
                min_by("bucket", "table").alias("bucket"), F.min("table").alias("table")
            )
            .filter(col("table") >= n_verified_tables)
        )

    def _layouts(
        self, buckets_df: DataFrame, clique_members_df: DataFrame
    ) -> DataFrame:
        """Count each bucket's ``blocks``. Its dominant clique ``core``, if any, fills all but the first ``outer_blocks``."""
        largest_cliques_df = (
            clique_members_df.groupBy("bucket", "clique")
            .agg(count("*").alias("size"), F.sum("bytes").alias("bytes"))
            .groupBy("bucket")
            .agg(F.max(struct("size", "bytes", "clique")).alias("core"))
        )

        def count_blocks(size: Column, n_bytes: Column) -> Column:
            return least(
                ceil(greatest(size / self.block_items, n_bytes / BLOCK_BYTES)), size
            )

        size = col("size")
        n_bytes = col("bytes")
        core = col("core")
        core_size, core_bytes = (
            coalesce(core[field], lit(0)) for field in ("size", "bytes")
        )
        n_outer_blocks = count_blocks(size - core_size, n_bytes - core_bytes)
        return (
            buckets_df.join(largest_cliques_df, "bucket", "left")
            .filter(core_size < size)
            .withColumn(
                "core",
                when((count_blocks(size, n_bytes) > 1) & (2 * core_size >= size), core),
            )
            .select(
                "bucket",
                "table",
                core["clique"].alias("core"),
                n_outer_blocks.alias("outer_blocks"),
                (n_outer_blocks + count_blocks(core_size, core_bytes)).alias("blocks"),
            )
        )

    def _members(self, items_df: DataFrame, *extra_cols: str) -> DataFrame:
        slots_df = items_df.select(
            "id", "bytes", *extra_cols, posexplode("keys").alias("slot", "bucket")
        )
        return slots_df.withColumn("home", col("slot") % self.probes == 0)

    def _tiles(
        self, items_df: DataFrame, cliques_df: DataFrame, n_verified_tables: int
    ) -> DataFrame:
        members_df = self._members(items_df)
        layouts_df = self._layouts(
            self._buckets(members_df, n_verified_tables),
            self._members(items_df.join(cliques_df, "id"), "clique"),
        )
        n_blocks = col("blocks")
        n_outer_blocks = col("outer_blocks")
        tile = col("tile")
        id_hash = xxhash64("id")
        in_core = col("clique") == col("core")
        block = when(
            in_core, n_outer_blocks + pmod(id_hash, n_blocks - n_outer_blocks)
        ).otherwise(pmod(id_hash, n_outer_blocks))
        other_blocks = sequence(
            lit(0), when(in_core, n_outer_blocks).otherwise(n_blocks) - 1
        )
        probe_tiles = transform(other_blocks, lambda other: block * n_blocks + other)
        home_tiles = transform(other_blocks, lambda other: other * n_blocks + block)
        return (
            members_df.select("id", "bucket", "home")
            .join(store(layouts_df, "buckets"), "bucket")
            .join(
                items_df.join(cliques_df, "id", "left").withColumn(
                    "clique", coalesce("clique", "id")
                ),
                "id",
            )
            .withColumn(
                "tile",
                explode(
                    when(col("home"), array_union(probe_tiles, home_tiles)).otherwise(
                        probe_tiles
                    )
                ),
            )
            .withColumns(
                {
                    "asks": floor(tile / n_blocks) == block,
                    "hosts": col("home") & (tile % n_blocks == block),
                }
            )
            .select(
                "bucket",
                "tile",
                "table",
                "asks",
                "hosts",
                "id",
                "clique",
                "copies",
                "bytes",
                "keys",
                "content",
            )
        )

    def _findings(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        ids = tiles["id"].to_numpy()
        copies = tiles["copies"].to_numpy()
        n_rows = len(tiles)
        compute_similarity = self.prepare(tiles["content"])
        roots = np.arange(n_rows)
        min_scores = np.ones(n_rows)
        link_counts = np.zeros(n_rows, np.int64)
        pair_counts = np.zeros(n_rows, np.int64)
        for left, right in self._new_pairs(tiles):
            scores = compute_similarity(left, right)
            left, right, scores = (
                values[scores >= self.threshold] for values in (left, right, scores)
            )
            np.add.at(
                link_counts, np.append(left, right), copies[np.append(right, left)]
            )
            np.add.at(pair_counts, left, 1)
            np.minimum.at(min_scores, left, scores)
            roots = merge_roots(roots, left, right)
        results = {
            "id": ids,
            "root": ids[roots],
            "links": link_counts,
            "pairs": pair_counts,
            "weakest": min_scores,
        }
        return pa.record_batch(results).filter(link_counts > 0)

    def _new_pairs(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices of candidate pairs not seen in an earlier table, in bounded chunks sorted by left index."""
        probe_rows, home_rows = (
            np.flatnonzero(tiles[role].to_numpy(zero_copy_only=False))
            for role in ("asks", "hosts")
        )
        offsets = _tile_offsets(tiles)
        table = tiles["table"].to_numpy()
        clique = tiles["clique"].to_numpy()
        keys = (
            tiles["keys"]
            .flatten()
            .to_numpy()
            .reshape(len(tiles), -1, self.probes)
            .transpose(1, 2, 0)
            .copy()
        )
        home_starts = np.searchsorted(home_rows, offsets)[
            parent_indices(np.diff(offsets))[probe_rows]
        ]
        pair_counts = np.searchsorted(home_rows, probe_rows) - home_starts
        for chunk in slice_by_size(pair_counts, _PAIRS_PER_CHUNK):
            left = np.repeat(probe_rows[chunk], pair_counts[chunk])
            right = home_rows[ranges(home_starts[chunk], pair_counts[chunk])]
            is_cross_clique = clique[left] != clique[right]
            left = left[is_cross_clique]
            right = right[is_cross_clique]
            for table_idx, table_keys in enumerate(keys[: table.max()]):
                is_new = (table_keys[:, left] != table_keys[0, right]).all(axis=0) | (
                    table[left] <= table_idx
                )
                left, right = left[is_new], right[is_new]
            if len(left):
                yield left, right


def group_by_fingerprint(rows_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group rows with ``id``, ``print_a`` and ``print_b`` by their fingerprint.

    Returns the stored rows, deduplicated by id, and one row per fingerprint with its minimum ``id``, its number of
    ``copies`` and the other columns. When rows share an id, the one with the smallest fingerprint is kept.
    """
    fingerprint_cols = ["print_a", "print_b"]
    other_cols = [
        name for name in rows_df.columns if name not in ("id", *fingerprint_cols)
    ]
    canonical_row = min_by(
        struct(*fingerprint_cols, *other_cols), struct(*fingerprint_cols)
    ).alias("row")
    rows_df = store(
        rows_df.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(canonical_row)
        .select("id", "row.*"),
        "rows",
    )
    agg_exprs = [
        F.min("id").alias("id"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in other_cols),
    ]
    return rows_df, rows_df.groupBy(*fingerprint_cols).agg(*agg_exprs)


def assign_duplicate_groups(
    df: DataFrame,
    id_col: str,
    group_col: str,
    rows_df: DataFrame,
    items_df: DataFrame,
    *link_dfs: DataFrame,
) -> DataFrame:
    """Add ``n_links``, ``group_col`` (minimum id in the connected component) and ``kept`` to every row of ``df``.

    The first three columns of each of ``link_dfs`` are an id, an id reachable from it, and a number of links that
    are not counted elsewhere.
    """
    links_df = reduce(
        DataFrame.union,
        (
            part.select(part.columns[:3]).toDF("id", "root", "links")
            for part in link_dfs
        ),
    )
    link_counts_df = links_df.groupBy("id").agg(F.sum("links").alias("links"))
    linked_df = (
        items_df.join(link_counts_df, "id", "left")
        .join(connected_components(links_df.select("id", "root")), "id", "left")
        .select(
            "print_a",
            "print_b",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("links"),
            coalesce("component", "id").alias("component"),
        )
        .filter(col("links") > 0)
    )
    results_df = rows_df.join(
        store(linked_df, "groups"), ["print_a", "print_b"]
    ).select("id", "links", "component")
    row_id = column(id_col).cast("long")

    def build_output_columns(result: Column) -> dict[str, Column]:
        group_id = coalesce(result["component"], row_id)
        return {
            "n_links": coalesce(result["links"], lit(0)),
            group_col: group_id,
            "kept": group_id.eqNullSafe(row_id),
        }

    return join_results(
        df,
        {"id": row_id},
        materialize_lookup(results_df, "linked-rows"),
        build_output_columns,
    )


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(batch["bucket"].to_numpy(), batch["tile"].to_numpy())


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows on tile boundaries. Small tiles share a batch to amortise the overhead."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = _tile_offsets(rows)[:-1]
        for tile_slice in slice_by_size(
            row_sums(rows["bytes"].to_numpy(), offsets), _SLICE_BYTES
        ):
            yield rows[offsets[tile_slice.start] : offsets[tile_slice.stop]]
        pending = [rows[offsets[-1] :]]
    yield from pending
