"""Vectorised word splitting and hashing on the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hearthcast.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, ranges

_PADDING = 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_set(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


WHITESPACE = byte_set(b" \t\n\v\f\r")


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes with trailing zero padding, and their offsets. Null is treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.concatenate([data, np.zeros(_PADDING, np.uint8)]), offsets - offsets[0]


def read_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read up to the first eight bytes of each span as a little-endian uint64."""
    uint64_view = np.ndarray(len(data) - _PADDING + 1, "<u8", data, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: np.ndarray = WHITESPACE) -> "Words":
        data, text_offsets = to_utf8_buffer(texts)
        size = text_offsets[-1]
        in_word = ~separators.take(data[:size])
        is_boundary = np.ones(size + 1, bool)
        np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:size])
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(read_bytes(self.data, self.starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_extra_chunks = (lengths[long_words] - 1) // 8
            chunk_offsets = 8 * ranges(1, n_extra_chunks)
            starts = np.repeat(self.starts[long_words], n_extra_chunks) + chunk_offsets
            chunks = read_bytes(
                self.data,
                starts,
                np.repeat(self.ends[long_words], n_extra_chunks) - starts,
            )
            chunks = mix64(
                mix64(chunks) + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA
            )
            hashes[long_words] += np.add.reduceat(
                chunks, lengths_to_offsets(n_extra_chunks)[:-1]
            )
        return mix64(hashes)
