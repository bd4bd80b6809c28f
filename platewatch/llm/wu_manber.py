"""Wu-Manber multi-pattern search over 64-bit word hashes instead of characters.

Each pattern is an offset into a shared word array, so overlapping patterns share storage and all tables are flat
arrays. The search is vectorized: multiple cursors advance in lockstep, each scanning its own segment of the text.

Based on Wu and Manber, "A fast algorithm for multi-pattern searching", 1994.
"""

from typing import NamedTuple

import numpy as np

BLOCK_WORDS = 3
_SCAN_SEGMENT_WORDS = 256
# Keys are prefixed with this many bits of the pattern's last-block hash, so buckets are contiguous in the sorted keys.
_BUCKET_BITS = 26
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber(NamedTuple):
    """Index of patterns of ``width`` words. Shifts cannot exceed the shortest pattern, so each width has its own index.

    Patterns are deduplicated: pattern ``n`` has ``keys[n]`` and occurs in ``words`` at ``starts[heads[n] : heads[n + 1]]``.
    """

    words: np.ndarray
    width: int
    shifts: np.ndarray
    keys: np.ndarray
    heads: np.ndarray
    starts: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, starts: np.ndarray, width: int) -> "WuManber":
        """Index the patterns that begin at ``starts``, which must not be empty."""
        block_size = _get_block_size(width)
        shifts = np.full(
            2 ** min(len(starts).bit_length() + 4, _BUCKET_BITS),
            min(width - block_size + 1, 255),
            np.uint8,
        )
        for shift in reversed(range(shifts[0])):
            shifts[_slots(words, starts + (width - shift), block_size, len(shifts))] = (
                shift
            )

        keys = _keys(words, starts + width, width)
        starts = starts[np.argsort(keys)]
        keys.sort()
        dup_indices = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        is_head = np.ones(len(keys) + 1, bool)
        is_head[dup_indices] = ~_windows_equal(
            words, starts[dup_indices], words, starts[dup_indices - 1], width
        )
        return cls(
            words,
            width,
            shifts,
            keys[is_head[:-1]],
            np.flatnonzero(is_head).astype(starts.dtype),
            starts,
        )

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping matches."""
        ends = np.arange(self.width, len(text) + 1, _SCAN_SEGMENT_WORDS)
        limits = np.minimum(ends + _SCAN_SEGMENT_WORDS, len(text) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self.shifts[
                _slots(text, ends, _get_block_size(self.width), len(self.shifts))
            ]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]

        # Binary search on the full key avoids one comparison per pattern in buckets with a common suffix.
        ends = np.concatenate(candidate_ends)
        keys = _keys(text, ends, self.width)
        candidate_indices, patterns = expand_ranges(
            self.keys.searchsorted(keys), self.keys.searchsorted(keys, "right")
        )
        offsets = ends[candidate_indices] - self.width
        is_match = _windows_equal(
            text, offsets, self.words, self.starts[self.heads[patterns]], self.width
        )
        return offsets[is_match], patterns[is_match]


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two arrays holding each element's range index and its value."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - sizes.cumsum())[range_indices],
    )


def _get_block_size(width: int) -> int:
    return min(BLOCK_WORDS, (width + 1) // 2)


def _hash_blocks(words: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(length, 0, -1):
        hashes += words[ends - offset]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _slots(
    words: np.ndarray, ends: np.ndarray, block_size: int, n_slots: int
) -> np.ndarray:
    return _hash_blocks(words, ends, block_size) >> (65 - n_slots.bit_length())


def _keys(words: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    buckets = _slots(words, ends, _get_block_size(width), 2**_BUCKET_BITS)
    return (
        buckets << (64 - _BUCKET_BITS)
        | _hash_blocks(words, ends, width) >> _BUCKET_BITS
    )


def _windows_equal(
    a: np.ndarray, a_starts: np.ndarray, b: np.ndarray, b_starts: np.ndarray, width: int
) -> np.ndarray:
    return np.logical_and.reduce(
        [a[a_starts + offset] == b[b_starts + offset] for offset in range(width)]
    )
