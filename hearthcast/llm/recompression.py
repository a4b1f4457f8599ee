"""Recompression (Jez, 2015) of word sequences, used to compute an anchor for each window.

Each round replaces every run of one symbol with a new symbol, then splits the alphabet into left and right symbols
and replaces every left-right pair. A new symbol's name is a hash of the symbols it replaces, and one bit of that
hash determines its side. Names are therefore consistent across tasks without shuffling a dictionary between rounds.

Each symbol tracks its *context*, the range of words it depends on. A symbol is *interior* to a window that contains
its entire context, and so appears in every occurrence of that window. A window's *anchor* is selected from its
highest-level interior symbols. Single words are always interior, so identical windows always share an anchor.
"""

import math
from dataclasses import dataclass

import numpy as np

from hearthcast.llm.arrays import GOLDEN_GAMMA, mix64, run_offsets

# Sentinel bounds for contexts that extend past the input and therefore fit in no window.
_BEFORE = np.int32(-1)
_BEYOND = np.int32(2**31 - 1)


@dataclass(frozen=True)
class Symbols:
    """The symbols at one recompression level, each with its context as a word range ``[start, stop)``."""

    names: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of_words(cls, hashes: np.ndarray) -> "Symbols":
        positions = np.arange(len(hashes), dtype=np.int32)
        return cls(hashes, positions, positions + 1)

    def name_runs(self) -> "Symbols":
        """Compress each run into one symbol.

        The context includes both neighbours, even for a run of length 1, because they determine its boundaries.
        """
        run_bounds = run_offsets(self.names)
        names = self.names[run_bounds[:-1]]
        lengths = np.diff(run_bounds)
        long_runs = np.flatnonzero(lengths > 1)
        names[long_runs] = mix64(
            names[long_runs] + lengths[long_runs].astype(np.uint64) * GOLDEN_GAMMA
        )
        return self._decided_by(names, run_bounds[:-1], run_bounds[1:])

    def name_pairs(self, level: int) -> "Symbols":
        """Compress each left-right pair into one symbol.

        Whether a left symbol is paired depends on the next symbol; for a right symbol, on the previous one.
        """
        is_right = (self.names & np.uint64(1 << level)) != 0
        is_pair_end = np.zeros(len(is_right) + 1, bool)
        np.greater(is_right[1:], is_right[:-1], out=is_pair_end[1:-1])
        first_idx = np.flatnonzero(~is_pair_end[:-1])
        names = self.names[first_idx]
        pair_idx = np.flatnonzero(is_pair_end[first_idx + 1])
        names[pair_idx] = mix64(
            names[pair_idx] * GOLDEN_GAMMA + self.names[first_idx[pair_idx] + 1]
        )
        boundary = first_idx + ~is_right[first_idx]
        return self._decided_by(names, boundary, boundary)

    def _decided_by(
        self, names: np.ndarray, first_boundary: np.ndarray, last_boundary: np.ndarray
    ) -> "Symbols":
        """Build symbols whose contexts cover the symbol before ``first_boundary`` to the one after ``last_boundary``."""
        return Symbols(
            names,
            np.append(_BEFORE, self.starts)[first_boundary],
            np.append(self.stops, _BEYOND)[last_boundary],
        )


class RangeHasher:
    """Polynomial rolling hash that uses prefix sums to fingerprint any word range in constant time."""

    def __init__(self, hashes: np.ndarray):
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
        self._sums = np.append(
            np.uint64(0),
            np.cumsum(hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))),
        )
        self._shifts = np.cumprod(np.full(len(hashes) + 1, inverse))

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        sums, shifts = self._sums, self._shifts
        return mix64(
            (sums.take(stops, mode="clip") - sums.take(starts, mode="clip"))
            * shifts.take(starts, mode="clip")
        )


def max_rounds_for_window(window: int) -> int:
    """Return the maximum number of rounds for which the average context fits in half a window.

    The average context is ``9 * (4/3)**rounds - 8`` words long.
    """
    return max(0, int(math.log((window / 2 + 8) / 9, 4 / 3)))


def compute_anchors(
    hashes: np.ndarray, hasher: RangeHasher, starts: np.ndarray, window: int
) -> np.ndarray:
    """Compute the anchor of the window at each position in ``starts``, which must be sorted in ascending order."""
    levels = [Symbols.of_words(hashes)]
    for level in range(max_rounds_for_window(window)):
        levels.append(levels[-1].name_runs().name_pairs(level))

    anchors = np.empty(len(starts), np.uint64)
    pending = np.arange(len(starts))
    starts = starts.astype(np.int32)
    while len(pending):
        symbols = levels.pop()
        first = np.searchsorted(symbols.starts, starts)
        stop = np.searchsorted(symbols.stops, starts + window, "right")
        has_interior = first < stop
        if has_interior.any():
            anchors[pending[has_interior]] = _min_signatures(
                symbols, hasher, first[has_interior], stop[has_interior]
            )
        pending = pending[~has_interior]
        starts = starts[~has_interior]
    return anchors


def _min_signatures(
    symbols: Symbols, hasher: RangeHasher, first: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return the minimum signature (a hash of a symbol's name and context) in each range of symbols.

    Adjacent windows usually share the same minimum.
    """
    signatures = symbols.names ^ hasher.of(symbols.starts, symbols.stops)
    minima = np.empty(len(first), np.uint64)
    range_sizes = stop - first
    block_size = 1
    while block_size <= range_sizes.max():
        range_idx = np.flatnonzero(
            (range_sizes >= block_size) & (range_sizes < 2 * block_size)
        )
        minima[range_idx] = np.minimum(
            signatures[first[range_idx]], signatures[stop[range_idx] - block_size]
        )
        signatures = np.minimum(signatures[:-block_size], signatures[block_size:])
        block_size = 2 * block_size
    return minima
