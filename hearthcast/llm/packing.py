"""Pack tokenised documents into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into partitions of bounded size. Each partition is packed with best-fit decreasing and
emits its nearly full bins. The underfull bins of several partitions are then merged and packed as indivisible
items in the same way, as in a tree reduction. A partition forwards no more bins than its parent has room for,
emptiest first, and emits the rest unchanged, so task size does not grow with the corpus.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from hearthcast.llm.arrays import lengths_to_offsets, parent_indices, ranges
from hearthcast.llm.frames import (
    rename_by_position,
    column,
    map_texts,
    store,
    materialize_with_metrics,
    text_or_empty,
    unique_column_name,
)
from hearthcast.llm.vocabulary import ENCODING_SLICE_BYTES, SharedVocabulary
from hearthcast.session import distribute_package

TOKEN_TYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``tokens`` (token ids as little-endian unsigned 32-bit integers). Only a document's first piece
    can be shorter than ``capacity``. A null or empty text yields only ``end_id``. Every row is processed, including
    rows with a null or duplicate id.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    vocabulary = SharedVocabulary.read(docs.sparkSession, tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = vocabulary.load().encode(batch["text"])
        tokens = np.insert(
            token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[1:], end_id
        ).astype(TOKEN_TYPE)
        doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = parent_indices(piece_counts)
        piece_idx = ranges(0, piece_counts)
        end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(end - capacity, 0)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(end - start) * TOKEN_TYPE.itemsize),
            pa.py_buffer(tokens),
        ]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "tokens": pa.Array.from_buffers(
                    pa.large_binary(), len(doc_idx), buffers
                ).cast(pa.binary()),
            }
        )

    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    return map_texts(
        texts,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, tokens binary",
        ENCODING_SLICE_BYTES,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    length_col: str = "length",
    min_fill: float = 0.99,
    partition_items: int = 50_000,
    fan_in: int = 8,
) -> DataFrame:
    """Pack pieces contiguously into sequences of at most ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    A bin counts as full once its fill ratio reaches ``min_fill``. Each task packs about ``partition_items`` items,
    and ``fan_in`` tasks feed one task in the next round. Every row is assigned, including duplicates; a null length
    counts as 0. Pieces of equal length are interchangeable, and sequence ids are arbitrary. Raises ``ValueError``
    if a length is negative or exceeds ``capacity``.
    """
    if fan_in < 2 or partition_items < fan_in:
        raise ValueError(
            "fan_in must be at least 2, and partition_items at least fan_in"
        )
    size = coalesce(col(f"c{pieces.columns.index(length_col)}").cast("long"), lit(0))
    # Each piece starts in its own bin. Materialise the rows so the generated bin ids are stable across retries.
    rows, metrics = materialize_with_metrics(
        rename_by_position(pieces).select(
            struct("*").alias("row"),
            size.alias("size"),
            monotonically_increasing_id().alias("bin"),
            lit(0).cast("long").alias("place"),
            (size < capacity).alias("open"),
        ),
        "pieces",
        items=count_if("open"),
        misfits=count_if(~col("size").between(0, capacity)),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have a length outside 0 to {capacity}"
        )

    distribute_package(pieces.sparkSession)
    levels = [rows]
    n_partitions = math.ceil(metrics["items"] / partition_items)
    rows = rows.withColumn(
        "partition", pmod(xxhash64("bin"), lit(max(n_partitions, 1)))
    )
    while n_partitions:
        max_open_bins = partition_items // fan_in if n_partitions > 1 else 0
        merge = partial(
            _merge_bins,
            capacity=capacity,
            full=math.ceil(min_fill * capacity),
            passed_on=max_open_bins,
        )
        merged = (
            rows.filter("open")
            .groupBy("partition")
            .applyInArrow(lambda table: merge(table), rows.schema)
        )
        levels.append(store(merged, "bins"))
        rows = levels[-1].withColumn("partition", floor(col("partition") / fan_in))
        n_partitions = math.ceil(n_partitions / fan_in) if max_open_bins else 0

    assignment_col = unique_column_name(pieces, "placed")
    closed_bins = (
        level.filter(~col("open")).select("row.*", struct("bin", "place"))
        for level in levels
    )
    return (
        reduce(DataFrame.union, closed_bins)
        .toDF(*pieces.columns, assignment_col)
        .withColumns(
            {
                "sequence_id": col(assignment_col)["bin"],
                "offset": col(assignment_col)["place"],
            }
        )
        .drop(assignment_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``tokens`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "tokens"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate(
                "parts.tokens", lit(b""), lambda acc, tokens: concat(acc, tokens)
            ).alias("tokens"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, largest first, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        best_fit_idx = bisect_left(free_spaces, size)
        if best_fit_idx == len(free_spaces):
            free_space, bin_id = capacity, item_idx
        else:
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        bins[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets


def _merge_bins(rows: pa.Table, capacity: int, full: int, passed_on: int) -> pa.Table:
    """Repack a partition's bins as indivisible items.

    The ``passed_on`` emptiest resulting bins stay open for the next round if they hold fewer than ``full`` tokens.
    """
    bin_ids, item_idx = np.unique(rows["bin"].to_numpy(), return_inverse=True)
    sizes = np.bincount(item_idx, rows["size"].to_numpy()).astype(np.int64)
    bins, offsets = best_fit_decreasing(sizes, capacity)
    bin_loads = np.bincount(bins, sizes)
    used_bins = np.unique(bins)
    emptiest_bins = used_bins[
        np.argsort(bin_loads[used_bins], kind="stable")[:passed_on]
    ]
    updated_columns = {
        "bin": bin_ids[bins[item_idx]],
        "place": rows["place"].to_numpy() + offsets[item_idx],
        "open": np.isin(bins, emptiest_bins[bin_loads[emptiest_bins] < full])[item_idx],
    }
    return pa.table(
        {name: updated_columns.get(name, rows[name]) for name in rows.column_names}
    )
