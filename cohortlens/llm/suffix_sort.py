"""Sparse suffix sorting by merge sort, using O(log n) longest common extension (LCE) queries for comparisons."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortlens.llm.words import modular_powers

HASH_BASE = 0xD6E8FEB86659FD93
_PAIR_BATCH_SIZE = 4096

# Takes arrays of left positions, right positions and length limits, and returns the LCE in bytes for each pair.
LceFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class HashedLce:
    """Computes LCEs by binary search over polynomial prefix hashes. A hash collision can overestimate the length."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE) -> None:
        self._weights = modular_powers(base, len(data) + 1)
        self._prefixes = np.append(np.uint64(0), np.cumsum(data * self._weights[:-1]))

    def __call__(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        left_weight = self._weights[left]
        right_weight = self._weights[right]

        def compute_hash_diff(length: np.ndarray) -> np.ndarray:
            return (
                self._prefixes[left + length] * right_weight
                - self._prefixes[right + length] * left_weight
            )

        lce = np.zeros_like(limits)
        baseline_diff = compute_hash_diff(lce)
        for bit in reversed(range(int(limits.max(initial=0)).bit_length())):
            candidate = np.minimum(lce + (1 << bit), limits)
            lce = np.where(
                compute_hash_diff(candidate) == baseline_diff, candidate, lce
            )
        return lce


def byte_extensions(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Compute exact LCEs by direct byte comparison."""
    width = limits.max(initial=0) + 1
    windows = sliding_window_view(np.pad(data, (0, width)), width)
    lce = np.empty_like(limits)
    for start in range(0, len(limits), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        is_mismatch = windows[left[batch]] != windows[right[batch]]
        is_mismatch[:, -1] = True
        lce[batch] = is_mismatch.argmax(axis=1)
    return np.minimum(lce, limits)


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of ``data`` beginning at ``starts``, truncated to ``lengths`` and arranged in contiguous ``groups``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    groups: np.ndarray

    def sort(self, base: int = HASH_BASE) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-group suffix array and longest common prefix (LCP) array, with -1 at each group's first entry.

        Adjacent entries are verified byte by byte. If a hash collision produced the wrong order, the sort is retried
        with exact byte comparisons.
        """
        exact_lce = partial(byte_extensions, self.data)
        is_same_group = self.groups[1:] == self.groups[:-1]
        for lce_fn in (HashedLce(self.data, base), exact_lce):
            order = self._mergesort(lce_fn)
            lcp, is_ordered = self._compare(order[:-1], order[1:], exact_lce)
            if is_ordered[is_same_group].all():
                break
        return order, np.append(-1, np.where(is_same_group, lcp, -1))

    def _compare(
        self, left: np.ndarray, right: np.ndarray, lce_fn: LceFunction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LCE of each suffix pair and whether left <= right in lexicographic order."""
        lce = lce_fn(
            self.starts[left],
            self.starts[right],
            np.minimum(self.lengths[left], self.lengths[right]),
        )

        def get_next_byte(suffix_idx: np.ndarray) -> np.ndarray:
            byte = self.data.take(self.starts[suffix_idx] + lce, mode="clip").astype(
                np.int16
            )
            return np.where(lce < self.lengths[suffix_idx], byte, -1)

        return lce, get_next_byte(left) <= get_next_byte(right)

    def _mergesort(self, lce_fn: LceFunction) -> np.ndarray:
        """Run a bottom-up merge sort, vectorized across all merges at each level.

        Each element of a right run is positioned by binary search in the corresponding left run.
        """
        positions = np.arange(len(self.starts))
        is_group_start = np.append(True, self.groups[1:] != self.groups[:-1])
        rank_in_group = positions - np.maximum.accumulate(positions * is_group_start)
        order = positions
        for level in range(int(rank_in_group.max()).bit_length()):
            in_right_run = (rank_in_group >> level) & 1 == 1
            right_suffixes = order[in_right_run]
            rank_in_run = rank_in_group[in_right_run] % (1 << level)
            high = positions[in_right_run] - rank_in_run
            low = high - (1 << level)
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                _, sorts_after = self._compare(
                    order[middle], right_suffixes[active], lce_fn
                )
                low[active[sorts_after]], high[active[~sorts_after]] = (
                    middle[sorts_after] + 1,
                    middle[~sorts_after],
                )
            is_from_right = np.zeros(len(order), bool)
            # The running maximum keeps output positions distinct even if hash collisions make comparisons inconsistent.
            is_from_right[np.maximum.accumulate(low) + rank_in_run] = True
            merged = np.empty_like(order)
            merged[is_from_right], merged[~is_from_right] = (
                right_suffixes,
                order[~in_right_run],
            )
            order = merged
        return order
