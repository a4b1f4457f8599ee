"""Substring deduplication: remove long passages that already occur in an earlier document.

Recompression assigns each window of words an anchor that identical windows share. Consecutive windows with the same
anchor form a *span*, so the shuffle carries only one small row per twenty words or so. Anchors shared by multiple
documents identify candidate duplicates, which are verified by fingerprinting all their words: whole spans first,
then individual windows only where spans with the same anchor differ, i.e. near the ends of a duplicate passage.

Rows are compared only with their group's minimum document id, which is aggregated map-side before the shuffle. A
passage shared by a third of the corpus therefore costs no more per copy than any other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, lit, struct

from hearthcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
)
from hearthcast.llm.frames import (
    column,
    map_texts,
    alias_columns,
    row_keys,
    store,
    materialize_lookup,
    text_slices,
    unique_column_name,
    join_results,
)
from hearthcast.llm.recompression import RangeHasher, compute_anchors
from hearthcast.llm.words import Words

# A span is ``count`` consecutive windows, starting at word index ``first`` in the document.
_SPAN_SCHEMA = "doc_id long, version int, anchor long, print long, first int, count int"
_CONTENT_KEYS = ["anchor", "print"]


def remove_duplicate_passages(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation, and windows are matched against the
    original input. Each word is removed with its trailing whitespace; all other text is preserved. Adds ``n_words``
    (before removal), ``n_removed`` and ``removed`` (the removed ranges of word indices).

    Every row is returned: a null text stays null and has no words, and rows with a null id are excluded from
    matching. Matches within a document, or between rows with the same id, do not count as duplicates.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    join_keys = row_keys(id_col, text_col)
    texts = docs.select(
        *alias_columns(join_keys), column(text_col).alias("text")
    ).dropna()

    spans = store(
        map_texts(texts, partial(_extract_spans, window=window), _SPAN_SCHEMA),
        "stretches",
    )
    shared_anchors = (
        spans.groupBy("anchor")
        .agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            (F.min("print") < F.max("print")).alias("varied"),
        )
        .filter("shared")
    )
    candidates = store(
        spans.join(materialize_lookup(shared_anchors, "shared-anchors"), "anchor"),
        "revealed",
    )
    candidates = store(_flag_duplicates(candidates), "verified")

    unresolved = (
        candidates.filter(col("varied") & ~col("repeated"))
        .groupBy(*join_keys)
        .agg(collect_set(struct("anchor", "first", "count")).alias("stretches"))
    )
    unresolved = texts.join(materialize_lookup(unresolved, "doubtful"), list(join_keys))
    windows = store(
        map_texts(unresolved, partial(_expand_windows, window=window), _SPAN_SCHEMA),
        "windows",
    )
    duplicates = (
        candidates.unionByName(_flag_duplicates(windows), allowMissingColumns=True)
        .filter("repeated")
        .groupBy(*join_keys)
        .agg(collect_set(struct("first", "count")).alias("repeats"))
    )

    @arrow_udf(
        "text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"
    )
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch_texts, batch_duplicates in batches:
            for row_slice in text_slices(batch_texts):
                yield _cut(batch_texts[row_slice], batch_duplicates[row_slice], window)

    result_col = unique_column_name(docs, "cut")
    text = column(text_col)
    duplicates = materialize_lookup(duplicates, "repeats")
    output_columns = {
        field: col(result_col)[field] for field in ("n_words", "n_removed", "removed")
    }
    return (
        join_results(
            docs,
            join_keys,
            duplicates,
            lambda matched: {
                result_col: remove_spans.asNondeterministic()(text, matched["repeats"])
            },
        )
        .withColumns(
            {text_col: coalesce(col(result_col)["text"], text), **output_columns}
        )
        .drop(result_col)
    )


def _flag_duplicates(spans: DataFrame) -> DataFrame:
    """Add a ``repeated`` flag marking spans that also occur in a document with a smaller id."""
    first_occurrences = (
        spans.groupBy(*_CONTENT_KEYS)
        .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
        .filter(col("earliest") < col("latest"))
        .drop("latest")
    )
    is_duplicate = coalesce(col("earliest") < col("doc_id"), lit(False))
    return (
        spans.join(store(first_occurrences, "earliest"), _CONTENT_KEYS, "left")
        .withColumn("repeated", is_duplicate)
        .drop("earliest")
    )


def _extract_spans(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words.split(docs["text"])
    hashes = words.hashes()
    window_counts = np.maximum(words.counts - window + 1, 0)
    hasher = RangeHasher(hashes)
    doc_idx = parent_indices(window_counts)
    start = ranges(words.offsets[:-1], window_counts)
    anchor = compute_anchors(hashes, hasher, start, window)
    run_bounds = run_offsets(anchor, doc_idx)
    doc_idx = doc_idx[run_bounds[:-1]]
    anchor = anchor[run_bounds[:-1]]
    start = start[run_bounds[:-1]]
    count = np.diff(run_bounds)
    return _build_span_batch(
        docs,
        doc_idx,
        anchor,
        hasher.of(start, start + count - 1 + window),
        start - words.offsets[doc_idx],
        count,
    )


def _expand_windows(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Expand spans into individual windows. Identical consecutive windows, as in a run of one word, share a row."""
    words = Words.split(docs["text"])
    spans = pc.list_flatten(docs["stretches"])
    anchor, first, count = (field.to_numpy() for field in spans.flatten())
    doc_idx = np.repeat(
        parent_indices(docs["stretches"].value_lengths().to_numpy()), count
    )
    anchor, first = np.repeat(anchor, count), ranges(first, count)
    start = words.offsets[doc_idx] + first
    fingerprints = RangeHasher(words.hashes()).of(start, start + window)
    run_bounds = run_offsets(fingerprints, parent_indices(count))
    return _build_span_batch(
        docs,
        *(values[run_bounds[:-1]] for values in (doc_idx, anchor, fingerprints, first)),
        np.diff(run_bounds)
    )


def _build_span_batch(
    docs: pa.RecordBatch,
    doc_idx: np.ndarray,
    anchor: np.ndarray,
    fingerprints: np.ndarray,
    first: np.ndarray,
    count: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "version": docs["version"].take(doc_idx),
            "anchor": anchor.view(np.int64),
            "print": fingerprints.view(np.int64),
            "first": first.astype(np.int32),
            "count": count.astype(np.int32),
        }
    )


def _cut(texts: pa.Array, duplicates: pa.Array, window: int) -> pa.StructArray:
    """Remove the words covered by duplicate windows. The returned ``text`` is null for unchanged rows."""
    words = Words.split(texts)
    first, count = (field.to_numpy() for field in pc.list_flatten(duplicates).flatten())
    doc_idx = parent_indices(duplicates.value_lengths().fill_null(0).to_numpy())
    order = np.lexsort((first, doc_idx))
    start = words.offsets[doc_idx] + first[order]
    stop = np.maximum.accumulate(start + count[order] - 1 + window)
    is_boundary = np.ones(len(doc_idx) + 1, bool)
    is_boundary[1:-1] = (start[1:] > stop[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx = doc_idx[is_boundary[:-1]]
    start = start[is_boundary[:-1]]
    stop = stop[is_boundary[1:]]
    range_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts)))

    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[stop], words.text_offsets[doc_idx + 1]
    )
    cleaned_texts: list[bytes | None] = [None] * len(texts)
    for row in np.unique(doc_idx):
        doc_ranges = slice(range_offsets[row], range_offsets[row + 1])
        retained_ranges = zip(
            [words.text_offsets[row], *byte_stops[doc_ranges]],
            [*words.starts[start[doc_ranges]], words.text_offsets[row + 1]],
        )
        cleaned_texts[row] = b"".join(
            words.data[begin:end] for begin, end in retained_ranges
        )

    removed = pa.StructArray.from_arrays(
        [start - words.offsets[doc_idx], stop - words.offsets[doc_idx]],
        ["start", "stop"],
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned_texts, pa.string()),
            words.counts,
            np.diff(lengths_to_offsets(stop - start)[range_offsets]),
            to_list_array(removed, range_offsets),
        ],
        ["text", "n_words", "n_removed", "removed"],
    )
