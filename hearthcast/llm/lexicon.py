"""Extract word and character n-gram features, and compute initial estimates of which ones predict a class."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthcast.llm.arrays import (
    factorize,
    distinct_pairs,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from hearthcast.llm.frames import text_slices
from hearthcast.llm.words import Words, byte_set, read_bytes

GRAM_BYTES, MAX_STEM_BYTES = 4, 8
MAX_TERMS = 100_000

_SEPARATORS = byte_set(bytes(byte for byte in range(128) if not chr(byte).isalnum()))
_EM_ITERATIONS = 40

# Pseudocount of negative texts added for each term, which shrinks the estimates for rare terms.
_SMOOTHING = 1.0


@dataclass(frozen=True)
class Terms:
    """Lower-cased texts as dictionary-encoded word ``codes``, word ``counts`` per text, and each word's terms.

    ``keys`` holds one key per distinct word, followed by the n-gram and stem keys, ``gram_counts`` of them per word.
    """

    codes: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        words = Words.split(pc.utf8_lower(texts), _SEPARATORS)
        codes, hashes = factorize(words.hashes())
        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[codes] = np.arange(len(codes))
        starts = words.starts[occurrence_idx]
        lengths = words.ends[occurrence_idx] - words.starts[occurrence_idx]
        window_counts = np.maximum(lengths - GRAM_BYTES + 1, 1)
        gram_counts = window_counts + (lengths - GRAM_BYTES).clip(
            0, MAX_STEM_BYTES - GRAM_BYTES + 1
        )
        # Negative indices denote a word's n-grams; non-negative ones denote its stems, by increasing length.
        word_idx = parent_indices(gram_counts)
        gram_idx = ranges(-window_counts, gram_counts)
        gram_starts = starts[word_idx] + np.where(
            gram_idx < 0, window_counts[word_idx] + gram_idx, 0
        )
        grams = read_bytes(
            words.data,
            gram_starts,
            np.minimum(GRAM_BYTES + gram_idx.clip(0), lengths[word_idx]),
        )
        return cls(
            codes,
            words.counts,
            np.append(hashes, np.where(gram_idx < 0, grams, ~grams)),
            gram_counts,
        )

    def per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct terms as parallel arrays of text indices and term keys."""
        term_idx, keys = factorize(self.keys)
        text_idx, word_idx = distinct_pairs(parent_indices(self.counts), self.codes)
        gram_idx = ranges(
            len(self.gram_counts) + lengths_to_offsets(self.gram_counts)[word_idx],
            self.gram_counts[word_idx],
        )
        text_idx = np.append(text_idx, np.repeat(text_idx, self.gram_counts[word_idx]))
        text_idx, term_idx = distinct_pairs(
            text_idx, term_idx[np.append(word_idx, gram_idx)]
        )
        return text_idx, keys[term_idx]


def lookup_term_indices(lexicon: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in the lexicon, or ``len(lexicon)`` for out-of-vocabulary keys."""
    return (
        pc.index_in(keys, value_set=pa.array(lexicon))
        .fill_null(len(lexicon))
        .to_numpy()
    )


def build_lexicon(
    negatives: pa.Array, positives: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top term keys by document frequency, and the probability that each alone makes a text positive.

    The probabilities come from a noisy-OR model fitted by expectation maximisation. Terms compete to explain each
    positive text, so a term that merely co-occurs with a predictive one ends up near 0.
    """
    counts = [
        pc.value_counts(keys)
        for _, keys in _iter_term_occurrences(pa.concat_arrays([negatives, positives]))
    ]
    totals = (
        pa.Table.from_struct_array(pa.concat_arrays(counts))
        .group_by("values")
        .aggregate([("counts", "sum")])
    )
    repeated_terms = totals.filter(pc.field("counts_sum") > 1)
    ranked_terms = repeated_terms.sort_by(
        [("counts_sum", "descending"), ("values", "ascending")]
    )
    lexicon, doc_freq = (
        ranked_terms[name][:MAX_TERMS].to_numpy() for name in ("values", "counts_sum")
    )

    pairs = [
        (text_idx, lookup_term_indices(lexicon, keys))
        for text_idx, keys in _iter_term_occurrences(positives)
    ]
    positive_rate = (
        sum(np.bincount(term_idx, minlength=len(lexicon) + 1) for _, term_idx in pairs)[
            :-1
        ]
        / doc_freq
    )
    is_candidate = np.append(
        positive_rate > (1 + len(positives) / (len(positives) + len(negatives))) / 2,
        False,
    )
    text_idx, term_idx = (
        np.concatenate([pair[side][is_candidate[pair[1]]] for pair in pairs])
        for side in (0, 1)
    )

    term_probs = np.where(is_candidate[:-1], 0.01, 0)
    for _ in range(_EM_ITERATIONS):
        text_probs = -np.expm1(
            np.bincount(text_idx, np.log1p(-term_probs[term_idx])) - 0.01
        )
        term_probs = np.bincount(
            term_idx, term_probs[term_idx] / text_probs[text_idx], len(lexicon)
        ) / (doc_freq + _SMOOTHING)
    return lexicon, term_probs


def _iter_term_occurrences(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for row_slice in text_slices(texts):
        text_idx, keys = Terms.of(texts[row_slice]).per_text()
        yield (row_slice.start + text_idx).astype(np.int32), keys
