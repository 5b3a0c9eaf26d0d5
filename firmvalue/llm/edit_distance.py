"""Vectorized bounded edit distance checks for batches of string pairs.

This is the diagonal-band form of Myers' bit-vector algorithm (Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein
and Damerau Edit Distances", 2003). Each pair's band takes ``2 * limit + 1`` bits, and all bands are packed as lanes of
one big integer, so about a dozen integer operations advance every pair by one character.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from firmvalue.llm.arrays import (
    sizes_to_offsets,
    to_code_points,
    offsets_to_parent_indices,
)

# A band plus its carry bit must fit in the widest lane (64 bits).
MAX_LIMIT = 31
# Number of characters to process before dropping pairs that have finished or exceeded the limit.
_STRIDE = 64
_HISTOGRAM_BINS = 32


def _pack_lanes(lanes: np.ndarray) -> int:
    return int.from_bytes(lanes.tobytes(), "little")


def _advance_band(
    matches: np.ndarray, pos_deltas: np.ndarray, neg_deltas: np.ndarray, band_bits: int
) -> tuple[np.ndarray, ...]:
    """Advance each lane's band through the columns in ``matches``, starting from the given vertical delta vectors.

    Returns the zero diagonal delta vector for each column, then the updated positive and negative vertical deltas.
    """
    band_mask = _pack_lanes(np.full_like(pos_deltas, (1 << band_bits) - 1))
    vert_pos, vert_neg, results = _pack_lanes(pos_deltas), _pack_lanes(neg_deltas), []
    for match in map(_pack_lanes, matches):
        diag_zero = (
            (((match & vert_pos) + vert_pos) ^ vert_pos) | match | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        diag_shifted = (diag_zero >> 1) & band_mask
        vert_pos, vert_neg = (diag_zero & vert_pos) | (
            band_mask ^ (diag_shifted | horiz_pos)
        ), diag_shifted & horiz_pos
        results.append(diag_zero)
    unpacked = b"".join(
        vector.to_bytes(pos_deltas.nbytes, "little")
        for vector in (*results, vert_pos, vert_neg)
    )
    lanes = np.frombuffer(unpacked, pos_deltas.dtype).reshape(-1, len(pos_deltas))
    return lanes[:-2], lanes[-2], lanes[-1]


class EditDistanceMatcher:
    """Compare strings in a list, addressed by index. An edit inserts, deletes or substitutes one character."""

    def __init__(self, strings: Sequence[str], limit: int):
        self.limit = limit
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        offsets = sizes_to_offsets(self.lengths)
        code_points = to_code_points("".join(strings))
        self._starts = offsets[:-1]
        self._windows = sliding_window_view(
            np.pad(code_points, (limit, _STRIDE + limit)), _STRIDE + 2 * limit
        )
        bins = (
            offsets_to_parent_indices(offsets) * _HISTOGRAM_BINS
            + code_points % _HISTOGRAM_BINS
        )
        counts = np.bincount(bins, minlength=len(strings) * _HISTOGRAM_BINS)
        self._histograms = counts.astype(np.int32).reshape(-1, _HISTOGRAM_BINS)

    def within_limit(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Return a mask of pairs within ``limit`` edits. ``shorter`` must not exceed ``longer`` in string length."""
        lower_bound = np.maximum(
            self._histograms[longer] - self._histograms[shorter], 0
        ).sum(axis=1)
        # Each extra character in the longer string costs an edit, so this lower bound prunes most pairs cheaply.
        is_match = lower_bound <= self.limit
        is_match[is_match] = (
            self._banded_distances(longer[is_match], shorter[is_match]) <= self.limit
        )
        return is_match

    def _banded_distances(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Compute edit distances, exact up to ``limit``. Pairs over the limit get an arbitrary value above it."""
        band_bits = 2 * self.limit + 1
        dtype = np.min_scalar_type(1 << band_bits).newbyteorder("<")
        distances = self.lengths[longer] - self.lengths[shorter]
        last_diagonal = (self.limit + distances).astype(dtype)
        pairs = np.arange(len(longer))
        pos_deltas = np.full(len(pairs), (1 << band_bits) - (1 << self.limit), dtype)
        neg_deltas = np.zeros(len(pairs), dtype)
        offset = 0
        while len(pairs):
            matches = self._matches(longer[pairs], shorter[pairs], offset, dtype)
            diag_zero, pos_deltas, neg_deltas = _advance_band(
                matches, pos_deltas, neg_deltas, band_bits
            )
            remaining = self.lengths[shorter[pairs]] - offset
            is_edit = (diag_zero >> last_diagonal[pairs]) & 1 == 0
            distances[pairs] += (
                is_edit & (np.arange(_STRIDE)[:, None] < remaining)
            ).sum(axis=0)
            active = (distances[pairs] <= self.limit) & (remaining > _STRIDE)
            pairs = pairs[active]
            pos_deltas = pos_deltas[active]
            neg_deltas = neg_deltas[active]
            offset = offset + _STRIDE
        return distances

    def _matches(
        self, longer: np.ndarray, shorter: np.ndarray, offset: int, dtype: np.dtype
    ) -> np.ndarray:
        """Build a bitmask per column and pair of the longer string's in-band characters that match that column."""
        rows = self._windows[self._starts[longer] + offset]
        columns = self._windows[
            self._starts[shorter] + offset, self.limit : self.limit + _STRIDE
        ]
        matches = np.zeros(columns.shape, dtype)
        for bit in range(2 * self.limit + 1):
            equal = rows[:, bit : bit + _STRIDE] == columns
            # Mask out the initial positions where the band extends before the start of the string.
            equal[:, : max(self.limit - bit - offset, 0)] = False
            matches |= equal.astype(dtype) << bit
        return np.ascontiguousarray(matches.T)
