"""Word shingles of whole texts as sets of 64-bit hashes, computed on the
bytes of a text at once instead of word by word."""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\v\f\r"

_ODD = 0x9E3779B97F4A7C15
_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_IS_WORD = np.array([b not in SPACES for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes of a text's words: each word's polynomial is a difference of two
    prefix sums, moved to the origin by an inverse power."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def words(self, text: str | None, is_word: np.ndarray = _IS_WORD) -> np.ndarray:
        """One hash per word in order; words are runs of the bytes in
        ``is_word``, compared without ASCII case."""
        data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = is_word[data]
        edges = np.flatnonzero(np.diff(inside))
        if not len(edges):
            return np.empty(0, np.uint64)
        if len(data) > len(self.up):
            size = 2 * len(data)
            self.up, self.down = _powers(_ODD, size), _powers(pow(_ODD, -1, 2**64), size)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self.up[:len(data)], out=sums[1:])
        starts, ends = edges[::2], edges[1::2]
        value = (sums[ends] - sums[starts]) * self.down[starts]
        value ^= value >> np.uint64(32)
        return value * _A


def shingle_set(codes: np.ndarray, words: int) -> np.ndarray:
    """Distinct shingles of ``words`` consecutive words, sorted. A shorter
    text is one shingle as a whole; a text without words has none."""
    if not len(codes):
        return codes
    size = min(words, len(codes))
    total = codes[:len(codes) - size + 1] + np.uint64(size)
    for i in range(1, size):
        total = total * _B + codes[i:len(codes) - size + 1 + i]
        total ^= total >> np.uint64(31)
    total = np.sort(total * _A)
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
