"""Batch encoding and decoding with a tokenizer file.

Most words in a corpus are repeated many times. If the tokenizer never merges across whitespace, each distinct word
is encoded once and cached, which produces the same token ids much faster.
"""

import json
import os
from array import array
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hearthcast.llm.arrays import to_list_array, lengths_to_offsets
from hearthcast.llm.words import WHITESPACE, byte_set, to_utf8_buffer
from hearthcast.sources.storage import read_text

# Larger slices contain a higher proportion of repeated words.
ENCODING_SLICE_BYTES = 3 << 20
MAX_REMEMBERED_BYTES = 24 << 20
_WORDS_PER_CALL = 500

# A pre-tokenizer pattern whose matches are known never to span whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MAYBE_WIDE_SPACE = byte_set(b"\x80\x81\x9a\xa0\xc2")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return f"{directory.rstrip('/')}/{name}"


class Vocabulary:
    """Encodes without added special tokens, truncation or padding, and decodes without skipping special tokens."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._wordwise = _is_wordwise(config)
        self._decoder = (config["decoder"] or {}).get("type")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null."""
        if not self._wordwise:
            return self._encode_each(texts.fill_null(""))
        words, offsets = _split_before_whitespace(texts)
        dict_encoded = pc.dictionary_encode(words)
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. Null lists are treated as empty; null and unknown ids are skipped."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            flat_ids = flat_ids[is_known]
            tokens = tokens.drop_null()
            offsets = lengths_to_offsets(is_known)[offsets]
        if self._decoder is None:
            return pc.binary_join(to_list_array(tokens, offsets), pa.scalar(b" ")).cast(
                pa.string()
            )
        if self._decoder == "ByteLevel":
            joined = pc.binary_join(
                to_list_array(tokens, offsets), pa.scalar(b"")
            ).to_pylist()
            return pa.array(
                [text.decode(errors="replace") for text in joined], pa.string()
            )
        id_lists = to_list_array(flat_ids, offsets).to_pylist()
        return pa.array(
            [
                self._tokenizer.decode(row, skip_special_tokens=False)
                for row in id_lists
            ],
            pa.string(),
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes, indexed by token id."""
        to_bytes = _token_to_bytes if self._decoder == "ByteLevel" else str.encode
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        return pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 1)], pa.binary()
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), [0]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words via the cache. When it is full, evict the newer half: frequent words appear early."""
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        word_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        cache_misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(cache_misses))
        self._words, self._ids = (
            pa.concat_arrays([self._words, cache_misses]),
            pa.concat_arrays([self._ids, self._encode_each(cache_misses)]),
        )
        return self._ids.take(cache_idx)


@dataclass(frozen=True)
class SharedVocabulary:
    """A tokenizer file that is read once, broadcast, and loaded once by each Python worker."""

    definition: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "SharedVocabulary":
        """Read and broadcast a tokenizer file from a driver-local path or a URI on any Hadoop file system."""
        definition = (
            read_text(spark, path)
            if "://" in path
            else Path(path).read_text(encoding="utf-8")
        )
        return cls(spark.sparkContext.broadcast(definition))

    def load(self) -> Vocabulary:
        return _load_vocabulary(self.definition.value)


@lru_cache(maxsize=2)
def _load_vocabulary(definition: str) -> Vocabulary:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Arrow's default allocator would retain the large, short-lived buffers allocated for each slice.
    pa.set_memory_pool(pa.system_memory_pool())
    return Vocabulary(definition)


def _is_wordwise(config: dict) -> bool:
    """Return whether encoding each word with its leading whitespace is guaranteed to match encoding the full text."""

    def get_steps(name: str, sequence_key: str) -> list[dict]:
        return config[name].get(sequence_key, [config[name]]) if config[name] else []

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            splits_at_spaces = True
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            splits_at_spaces = pattern == _WORD_PATTERN
        case _:
            splits_at_spaces = False
    return (
        splits_at_spaces
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at each unambiguous start of a whitespace run. Return the segments and per-text segment offsets."""
    data, text_offsets = to_utf8_buffer(texts)
    size = text_offsets[-1]
    is_blank = data <= ord(" ")
    splits = np.flatnonzero(is_blank[1 : size + 1] & ~is_blank[:size]) + 1
    splits = splits[
        WHITESPACE[data[splits]]
        & ((data[splits - 1] < 128) | ~_MAYBE_WIDE_SPACE[data[splits - 2]])
    ]
    is_split = np.zeros(size + 1, bool)
    is_split[splits] = is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    segments = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return segments, np.searchsorted(splits, text_offsets)


# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
