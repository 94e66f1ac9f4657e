"""Vectorized 64-bit hashing of words and word shingles."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_CHARACTERS = 1 << 16
_WHITESPACE_RE = re.compile(r"\s")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def modular_powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2^64, starting at exponent 0."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent spans and return the resulting starts and ends."""
    if not len(starts):
        return [], []
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = np.concatenate([[True], starts[1:] > ends[:-1], [True]])
    return starts[has_gap[:-1]].tolist(), ends[has_gap[1:]].tolist()


class Alphabet:
    """Maps characters in the given Unicode categories to their lowercase code points, and all others to 0."""

    def __init__(self, categories: str = "LMN") -> None:
        self._categories = categories
        self._table = np.zeros(1, np.uint32)

    def codes(self, text: str) -> np.ndarray:
        """Return one code per character of ``text``."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        if uncached := range(len(self._table), code_points.max(initial=0) + 1):
            self._table = np.append(
                self._table, np.fromiter(map(self._code, map(chr, uncached)), np.uint32)
            )
        return self._table.take(code_points)

    def words(self, text: str) -> list[str]:
        """Split ``text`` into lowercase words, where a word is a run of this alphabet's characters."""
        return self.codes(text).tobytes().decode("utf-32-le").replace("\0", " ").split()

    def _code(self, character: str) -> int:
        return (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in self._categories
            else 0
        )


@dataclass(frozen=True)
class Words:
    """Flattened word hashes and offsets for a batch of texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are code point offsets relative to the text that contains the word.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[str], alphabet: Alphabet) -> "Words":
        """Split ``texts`` into words (runs of the alphabet's characters) and hash them."""
        blocks = [
            _hash_runs(alphabet.codes(block), offset)
            for offset, block in _iter_text_blocks(" ".join(texts))
        ]
        hashes, starts, ends = map(np.concatenate, zip(*blocks))
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(hashes, starts - base_offsets, ends - base_offsets, bounds)

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word. Hashes are valid only where ``fits(width)``."""
        padded = np.append(self.hashes, np.zeros(width, np.uint64))
        combined = self.hashes.copy()
        for step in range(1, width):
            combined *= np.uint64(_HASH_BASE)
            combined += padded[step : step + len(combined)]
        return mix64(combined)

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full ``width``-word shingle within their own text."""
        return (
            np.repeat(self.bounds[1:], np.diff(self.bounds))
            - np.arange(len(self.hashes))
            >= width
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def _iter_text_blocks(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, block) pairs, splitting ``text`` at the first whitespace after each ``_BLOCK_CHARACTERS``."""
    start = 0
    while match := _WHITESPACE_RE.search(text, start + _BLOCK_CHARACTERS):
        yield start, text[start : match.start()]
        start = match.start()
    yield start, text[start:]


def _hash_runs(
    codes: np.ndarray, offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    weights = modular_powers(_HASH_BASE, len(codes) + 1)
    sums = np.diff(np.cumsum(codes * weights[:-1])[ends - 1], prepend=np.uint64(0))
    # Divide by the weight of each word's first character to make its hash position-independent.
    normalized = (
        sums
        * weights[len(codes) - starts]
        * np.uint64(pow(_HASH_BASE, -len(codes), 1 << 64))
    )
    return mix64(normalized), starts + offset, ends + offset
