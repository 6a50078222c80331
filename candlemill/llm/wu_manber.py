"""Wu-Manber multi-pattern search (1994) over integer-encoded words."""

from __future__ import annotations

import numpy as np

from candlemill.llm.texts import GOLDEN_RATIO, ranges, mix64

# The text is split into lanes of this many words, whose cursors all advance in one vectorized step.
_LANE_SIZE = 256
_MAX_SLOT_BITS = 25


def _hash_windows(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        hashes = (hashes + words[starts + offset].astype(np.uint64)) * GOLDEN_RATIO
    return mix64(hashes)


def _windows_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    size: int,
) -> np.ndarray:
    is_equal = np.ones(len(left_starts), bool)
    for offset in range(size):
        is_equal &= left[left_starts + offset] == right[right_starts + offset]
    return is_equal


class PatternSet:
    """Search index for the patterns ``source[start : start + size]`` at the given start offsets.

    The shift table maps the block of words at the end of the search window to the distance the window can advance
    before that block aligns with one in a pattern. When the shift is zero, the block's slot also identifies the
    bucket of patterns ending in that block. Each bucket is sorted by prefix hash (the words before the block), so
    even a large bucket yields only about one candidate to verify.

    Attributes:
        numbers: The pattern ID for each start offset. Identical patterns share an ID.
    """

    def __init__(self, source: np.ndarray, starts: np.ndarray, size: int):
        self.size, self._source = size, source
        self._block = min(3, (size + 1) // 2)
        self._lead = size - self._block
        self._slot_bits = min(
            (8 * len(starts) * (self._lead + 1)).bit_length(), _MAX_SLOT_BITS
        )

        keys = self._keys(source, starts)
        order = np.argsort(keys, kind="stable")
        is_new = np.append(
            True,
            ~_windows_equal(
                source, starts[order[1:]], source, starts[order[:-1]], size
            ),
        )
        self._starts = starts[order[is_new]].astype(np.int32)
        self._sorted_keys = keys[order[is_new]]
        self.numbers = np.empty(len(starts), np.int32)
        self.numbers[order] = np.cumsum(is_new) - 1

        self._shifts = np.full(2**self._slot_bits, min(self._lead + 1, 255), np.uint8)
        for offset in range(self._lead + 1):
            self._shifts[self._slots(source, self._starts + offset)] = min(
                self._lead - offset, 255
            )

    def _slots(self, words: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return _hash_windows(words, block_starts, self._block) >> np.uint64(
            64 - self._slot_bits
        )

    def _keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build each window's key: its suffix block's bucket in the high bits and its prefix hash in the low bits."""
        buckets = self._slots(words, starts + self._lead) << np.uint64(
            64 - self._slot_bits
        )
        return buckets | _hash_windows(words, starts, self._lead) >> np.uint64(
            self._slot_bits
        )

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern ID of every match, including overlapping matches."""
        num_windows = len(words) - self.size + 1
        cursors = np.arange(0, num_windows, _LANE_SIZE)
        lane_ends = np.minimum(cursors + _LANE_SIZE, num_windows)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(words, cursors + self._lead)]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]

        starts = np.concatenate(candidate_starts)
        keys = self._keys(words, starts)
        first_indices = np.searchsorted(self._sorted_keys, keys)
        counts = np.searchsorted(self._sorted_keys, keys, "right") - first_indices
        starts = np.repeat(starts, counts)
        pattern_ids = ranges(first_indices, counts)
        is_match = _windows_equal(
            words, starts, self._source, self._starts[pattern_ids], self.size
        )
        return starts[is_match], pattern_ids[is_match]
