"""Distributed BPE encoding by tree concatenation, and BPE decoding.

Long texts are split recursively at the midpoint, ignoring token boundaries, and the leaves are encoded in parallel.
Adjacent parts are then merged bottom-up by re-encoding a window around their boundary. The window doubles until it
matches the tokens on both sides, covering both parts in the worst case. A token sequence is the encoding of its text
if and only if every adjacent token pair is, so splicing at matching tokens is equivalent to encoding the whole text.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, octet_length

from hearthcast.llm.arrays import to_list_array, slice_by_size, parent_indices, ranges
from hearthcast.llm.frames import (
    rename_by_position,
    column,
    fingerprint,
    map_texts,
    alias_columns,
    store,
    make_text_udf,
    text_or_empty,
    unique_column_name,
    join_results,
)
from hearthcast.llm.vocabulary import ENCODING_SLICE_BYTES, SharedVocabulary
from hearthcast.session import distribute_package

DECODING_SLICE_IDS = 1 << 18
INITIAL_WINDOW_CHARS = 64

# BPE merges need only one matching token; the rest let the pre-tokenizer resynchronize after a split.
MIN_MATCHING_TOKENS = 8

_TOKENS_SCHEMA = "struct<ids: array<int>, decoded: string>"

EncodedText = tuple[str, np.ndarray]


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str | None = None,
    leaf_chars: int = 65_536,
) -> DataFrame:
    """Add a column of token ids matching the tokenizer's output for each full text, without adding special tokens.

    If ``decoded_col`` is set, the same workers also decode the ids, using half the memory of ``decode_ids``.

    Null or empty text yields an empty array, and duplicate rows are preserved. Texts of up to ``leaf_chars`` characters
    are encoded as a single leaf without a shuffle. Longer texts are shuffled, and their duplicates are encoded once.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be at least 1")
    spark = docs.sparkSession
    text = text_or_empty(text_col)
    vocabulary = SharedVocabulary.read(spark, tokenizer_path)
    join_keys = fingerprint(text)
    is_long = (octet_length(text) > leaf_chars) & (length(text) > leaf_chars)

    def encode_batch(texts: pa.Array) -> pa.ListArray:
        return vocabulary.load().encode(texts)

    def build_token_struct(ids: pa.ListArray) -> pa.StructArray:
        decoded = (
            vocabulary.load().decode(ids)
            if decoded_col
            else pa.nulls(len(ids), pa.string())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        parts = [
            (part.as_py(), ids.values.to_numpy())
            for part, ids in zip(leaves["text"], leaves["ids"])
        ]
        _, ids = merge_encoded_parts(parts, vocabulary.load().encode_one)
        tokens = build_token_struct(to_list_array(ids, np.array([0, len(ids)])))
        return leaves.select(["print_a", "print_b"])[:1].append_column("tokens", tokens)

    def get_outputs(tokens: Column) -> dict[str, Column]:
        return {
            name: tokens[field]
            for name, field in ((ids_col, "ids"), (decoded_col, "decoded"))
            if name
        }

    encode_leaf_udf = make_text_udf(
        spark, encode_batch, "array<int>", ENCODING_SLICE_BYTES
    )
    encode_udf = make_text_udf(
        spark,
        lambda texts: build_token_struct(encode_batch(texts)),
        _TOKENS_SCHEMA,
        ENCODING_SLICE_BYTES,
    )
    long_df = store(rename_by_position(docs.filter(is_long)), "long-texts").toDF(
        *docs.columns
    )
    leaves_df = map_texts(
        long_df.select(*alias_columns(join_keys), text.alias("text")),
        partial(_build_leaf_batch, leaf_chars=leaf_chars),
        "print_a long, print_b long, leaf long, text string",
    )
    merged_df = (
        leaves_df.distinct()
        .withColumn("ids", encode_leaf_udf("text"))
        .groupBy(*join_keys)
        .applyInArrow(
            merge_leaves, f"print_a long, print_b long, tokens {_TOKENS_SCHEMA}"
        )
    )
    temp_col = unique_column_name(docs, "tokens")
    short_df = (
        docs.filter(~is_long)
        .withColumn(temp_col, encode_udf(text))
        .withColumns(get_outputs(col(temp_col)))
        .drop(temp_col)
    )
    return short_df.union(
        join_results(
            long_df,
            join_keys,
            store(merged_df, "joined"),
            lambda result: get_outputs(result["tokens"]),
        )
    )


def decode_ids(
    df: DataFrame, tokenizer_path: str, ids_col: str = "ids", text_col: str = "decoded"
) -> DataFrame:
    """Add a column of text decoded from each row's token ids, including special tokens.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    vocabulary = SharedVocabulary.read(df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(
                ids.value_lengths().fill_null(0).to_numpy(), DECODING_SLICE_IDS
            ):
                yield vocabulary.load().decode(ids[row_slice])

    distribute_package(df.sparkSession)
    return df.withColumn(text_col, decode(column(ids_col)))


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split text into leaves. Combining marks stay with their base character: normalization may reorder any of them."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    while middle < len(text) and unicodedata.category(text[middle]).startswith("M"):
        middle += 1
    if middle == len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_encoded_parts(
    parts: Sequence[EncodedText], encode: Callable[[str], np.ndarray]
) -> EncodedText:
    """Merge consecutive, independently encoded parts into the full text and its token ids."""
    if len(parts) == 1:
        return parts[0]
    middle = len(parts) // 2
    return _merge_encoded_pair(
        merge_encoded_parts(parts[:middle], encode),
        merge_encoded_parts(parts[middle:], encode),
        encode,
    )


def _merge_encoded_pair(
    left: EncodedText, right: EncodedText, encode: Callable[[str], np.ndarray]
) -> EncodedText:
    (left_text, left_ids), (right_text, right_ids) = left, right
    text = left_text + right_text
    radius = INITIAL_WINDOW_CHARS
    while radius < max(len(left_text), len(right_text)):
        left_context = left_text[-radius:]
        right_context = right_text[:radius]
        window = encode(left_context + right_context)
        head = _align_tokens(
            left_ids, encode(left_context), window, covered=radius >= len(left_text)
        )
        tail = _align_tokens(
            right_ids[::-1],
            encode(right_context)[::-1],
            window[::-1],
            covered=radius >= len(right_text),
        )
        if head and tail and head[1] + tail[1] <= len(window):
            boundary_ids = window[head[1] : len(window) - tail[1]]
            return text, np.concatenate(
                [
                    left_ids[: head[0]],
                    boundary_ids,
                    right_ids[len(right_ids) - tail[0] :],
                ]
            )
        radius *= 2
    return text, encode(text)


def _align_tokens(
    part_ids: np.ndarray, overlap_ids: np.ndarray, window: np.ndarray, covered: bool
) -> tuple[int, int] | None:
    """Return how many ``part_ids`` to keep and how many ``window`` tokens they replace, or None if they don't align.

    ``overlap_ids`` is the standalone encoding of the text shared by the part and the window. It starts where the
    window starts and ends where the part ends, so it aligns their tokens without character offsets.
    """
    if covered:
        return 0, 0
    prefix_len = _common_prefix_length(overlap_ids, window)
    suffix_len = _common_prefix_length(overlap_ids[::-1], part_ids[::-1])
    if prefix_len + suffix_len - len(overlap_ids) < MIN_MATCHING_TOKENS:
        return None
    return len(part_ids) - len(overlap_ids) + prefix_len, prefix_len


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    min_len = min(len(first), len(second))
    return int(np.argmax(np.append(first[:min_len] != second[:min_len], True)))


def _build_leaf_batch(texts: pa.RecordBatch, leaf_chars: int) -> pa.RecordBatch:
    leaves = pa.array(
        [split_into_leaves(text, leaf_chars) for text in texts["text"].to_pylist()],
        pa.list_(pa.string()),
    )
    leaf_counts = leaves.value_lengths().to_numpy()
    keys = texts.drop_columns("text").take(parent_indices(leaf_counts))
    return keys.append_column("leaf", pa.array(ranges(0, leaf_counts))).append_column(
        "text", leaves.values
    )
