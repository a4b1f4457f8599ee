"""Language-agnostic document statistics that distinguish prose from lists, all-caps text, symbol spam and repetition."""

import string

import numpy as np
import pyarrow as pa

from hearthcast.llm.arrays import parent_indices, row_sums, run_offsets
from hearthcast.llm.words import Words, byte_set

_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASS_OF_BYTE = np.select(
    [*map(byte_set, _BYTE_CLASSES.values())],
    range(len(_BYTE_CLASSES)),
    len(_BYTE_CLASSES),
)
_LETTERS = byte_set(
    _BYTE_CLASSES["lower_case_share"] + _BYTE_CLASSES["upper_case_share"]
)
_LINE_BREAKS = byte_set(b"\r\n")

STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_word_share",
    "letter_start_share",
    "letter_end_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "log_line_words",
    "distinct_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. All values are 0 for an empty or null text."""
    words = Words.split(texts)
    lines = Words.split(texts, _LINE_BREAKS)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return row_sums(values, words.offsets) / n_words

    repeats_previous = np.ones(len(hashes), bool)
    repeats_previous[run_offsets(hashes, parent_indices(words.counts))[:-1]] = False
    n_distinct_words, top_word_count = _distinct_and_max_counts(hashes, words.counts)
    n_distinct_lines, _ = _distinct_and_max_counts(lines.hashes(), lines.counts)
    return np.column_stack(
        [
            _byte_class_fractions(words),
            np.log1p(words.counts),
            np.log1p(average_over_words(lengths)),
            average_over_words(lengths <= 3),
            average_over_words(_LETTERS[words.data[words.starts]]),
            average_over_words(_LETTERS[words.data[words.ends - 1]]),
            n_distinct_words / n_words,
            np.maximum(top_word_count - 1, 0) / n_words,
            average_over_words(repeats_previous),
            np.log1p(words.counts / n_lines),
            n_distinct_lines / n_lines,
        ]
    )


def _byte_class_fractions(words: Words) -> np.ndarray:
    sizes = np.diff(words.text_offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    flat_idx = _CLASS_OF_BYTE.take(words.data[: sizes.sum()]) + np.repeat(
        np.arange(len(sizes)) * n_classes, sizes
    )
    counts = np.bincount(flat_idx, minlength=len(sizes) * n_classes).reshape(
        -1, n_classes
    )
    return counts[:, :-1] / np.maximum(sizes, 1)[:, None]


def _distinct_and_max_counts(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    text_idx = parent_indices(counts)
    run_bounds = run_offsets(
        np.sort((text_idx << 40) | (hashes >> np.uint64(24)).view(np.int64))
    )
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(max_counts, text_idx[run_bounds[:-1]], np.diff(run_bounds))
    return np.bincount(text_idx[run_bounds[:-1]], minlength=len(counts)), max_counts
