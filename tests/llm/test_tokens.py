"""Test encoding, decoding and packing against the tokenizers library's output for unsplit texts."""

import hashlib
import json
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hearthcast.llm import queries, vocabulary
from hearthcast.llm.bpe import (
    merge_encoded_parts,
    decode_ids,
    encode_texts,
    split_into_leaves,
)
from hearthcast.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack_pieces,
)
from hearthcast.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.helpers import run_duckdb_query, sort_rows, prose, collect_results, table

# Text fragments that exercise edge cases in the tokenizers' rules.
EDGE_CASE_FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u180e",
    ],
    *[
        "'s",
        "'",
        "'re",
        "s",
        "The",
        "ΟΔΟΣ",
        "İ",
        "e",
        "\u0301",
        "\u0316",
        "\u1100",
        "\u1161",
        "12",
        "!?",
        "語",
        "😀",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end", "à", "…"],
]


def generate_edge_case_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(
    placements: list[tuple[int, int, int]], capacity: int
) -> dict[int, int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and within capacity."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id] and offset + length <= capacity
        lengths[sequence_id] += length
    return lengths


@pytest.fixture(
    scope="module", params=[queries.ROUND_TRIP_TOKENIZER, queries.PACKING_TOKENIZER]
)
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def tokenizer(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def test_cached_word_encoding_matches_full_text_encoding(path, tokenizer, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_REMEMBERED_BYTES", 20_000)
    vocab = Vocabulary(Path(path).read_text())
    texts = pa.array([None, *generate_edge_case_texts(3_000, 12)])
    actual = [
        ids
        for start in range(0, len(texts), 300)
        for ids in vocab.encode(texts[start : start + 300]).to_pylist()
    ]
    assert actual == [encode_text(tokenizer, text) for text in texts.to_pylist()]


def test_encodes_full_text_when_tokenizer_rules_span_whitespace(path):
    definition = json.dumps(
        json.loads(Path(path).read_text())
        | {"normalizer": {"type": "Prepend", "prepend": "x"}}
    )
    actual = Vocabulary(definition).encode(pa.array(["one two three"])).to_pylist()
    assert actual == [encode_text(Tokenizer.from_str(definition), "one two three")]


def test_decoding_arbitrary_ids_matches_tokenizers_library(path, tokenizer):
    rng = random.Random(1)
    vocab_size = tokenizer.get_vocab_size()
    id_pool = [
        *range(256),
        *rng.sample(range(vocab_size), 256),
        *range(vocab_size - 9, vocab_size + 9),
    ]
    id_lists = [rng.choices(id_pool, k=i % 9) for i in range(900)]
    decoded = Vocabulary(Path(path).read_text()).decode(
        pa.array([*id_lists, None, [None]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "",
    ]


@pytest.mark.parametrize("leaf_chars", [1, 70, 333])
def test_merged_leaves_match_full_text_encoding(tokenizer, leaf_chars):
    rng = random.Random(leaf_chars)
    unspaced_texts = [
        prose(rng, 600).replace(" ", ""),
        "a" * 3_001,
        "ab" * 1_500,
        "'s" * 900,
        "7" * 999,
    ]
    texts = [
        *generate_edge_case_texts(12, 900),
        *unspaced_texts,
        f"x{' ' * 2_000}y",
        "\n" * 1_111,
        "e" + "\u0316" * 999 + "\u0301",
    ]

    def encode(text: str) -> np.ndarray:
        return np.array(encode_text(tokenizer, text), np.int32)

    for text in texts:
        merged_text, ids = merge_encoded_parts(
            [(leaf, encode(leaf)) for leaf in split_into_leaves(text, leaf_chars)],
            encode,
        )
        assert (merged_text, ids.tolist()) == (text, encode_text(tokenizer, text))


def test_merging_has_low_reencoding_overhead(tokenizer):
    text = prose(random.Random(1), 20_000).replace(" ", "")
    input_lengths = []

    def encode(part: str) -> np.ndarray:
        input_lengths.append(len(part))
        return np.array(encode_text(tokenizer, part), np.int32)

    merge_encoded_parts(
        [(leaf, encode(leaf)) for leaf in split_into_leaves(text, 10_000)], encode
    )
    assert sum(input_lengths) < 1.1 * len(text)


def test_encodes_and_decodes_edge_case_rows(spark, path, tokenizer):
    long_text = prose(random.Random(2), 30_000)
    docs = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        *enumerate(generate_edge_case_texts(20, 900), start=4),
    ]
    encoded_df = encode_texts(
        table(spark, docs), path, decoded_col="at_once", leaf_chars=1_000
    )
    expected = [
        (
            doc_id,
            ids := encode_text(tokenizer, text),
            *[tokenizer.decode(ids, False)] * 2,
        )
        for doc_id, text in docs
    ]
    assert collect_results(
        decode_ids(encoded_df, path), "doc_id", "ids", "at_once", "decoded"
    ) == sort_rows(expected)
    assert (
        collect_results(
            decode_ids(encode_texts(table(spark, []), path), path), "doc_id"
        )
        == []
    )


def test_round_trip_query_matches_tokenizers_library(spark, small_dir):
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.ROUND_TRIP_TOKENIZER)
    )
    expected = []
    for doc in run_duckdb_query(
        small_dir, "FROM documents ORDER BY doc_id"
    ).to_pylist():
        ids = encode_text(tokenizer, doc["text"])
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert (
        sorted(map(tuple, queries.token_round_trips(spark, small_dir).collect()))
        == expected
    )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = best_fit_decreasing(np.array([1, 5, 8, 4, 2, 6]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 2, 5, 2, 5], [5, 0, 0, 6, 8, 0])


@pytest.mark.parametrize(
    "longest, partition_items, slack", [(3, 8, 1.25), (100, 500, 1.04)]
)
def test_underfilled_bins_are_merged_hierarchically(
    spark, longest, partition_items, slack
):
    lengths = random.Random(1).choices(
        range(1, longest + 1), k=8 * partition_items * (4 if longest == 3 else 1)
    )
    pieces_df = table(spark, enumerate(lengths), "doc_id long, length long")
    packed_df = pack_pieces(pieces_df, 100, partition_items=partition_items, fan_in=4)
    rows = collect_results(packed_df, "doc_id", "sequence_id", "offset", "length")
    assert [row[-1] for row in rows] == lengths
    assert (
        len(sequence_lengths([row[1:] for row in rows], 100))
        <= slack * sum(lengths) / 100 + 1
    )


def test_packing_handles_edge_case_lengths(spark):
    def pack(lengths: list[int | None]) -> list[tuple]:
        return collect_results(
            pack_pieces(table(spark, zip(lengths), "length int"), 10),
            "sequence_id",
            "offset",
            "length",
        )

    placements = [
        (*position, length or 0)
        for *position, length in pack([None, 0, 5, 5, 5, 5, 10])
    ]
    assert (
        len(placements) == 7
        and list(sequence_lengths(placements, 10).values()) == [10] * 3
    )
    assert pack([]) == []
    with pytest.raises(ValueError, match="1 pieces"):
        pack([3, 11])


def test_packed_sequences_preserve_all_document_tokens(spark):
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    rng = random.Random(3)
    docs = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, " a" * 31),
    ]
    docs.append((6, prose(rng, 9_000)))
    packed_df = pack_pieces(
        tokenize_and_split(table(spark, [*docs, docs[2]]), path, capacity=16, end_id=2),
        16,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.tokens, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    tokenizer = Tokenizer.from_file(path)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        assert row.length == 16 or (row.piece == 0 and row.length > 0)
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored == {
        doc_id: [*encode_text(tokenizer, text), 2] for doc_id, text in docs
    } | {2: [2, 2]}


def test_packing_query_matches_reference_with_low_padding(spark, medium_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for doc in run_duckdb_query(
        medium_dir, "FROM documents ORDER BY doc_id"
    ).to_pylist():
        ids = np.array([*encode_text(tokenizer, doc["text"]), 2], "<u4")
        ends = range(len(ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = queries.packed_pieces(spark, medium_dir).collect()
    assert sorted(row[:5] for row in rows) == expected
    lengths = sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows], 1024
    )
    assert len(lengths) <= 1.01 * sum(lengths.values()) / 1024
