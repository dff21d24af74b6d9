"""Vectorised hashes of word windows in one text.

A text is held as the UTF-8 bytes of its words joined by single spaces, so a
window of words is one slice of bytes. Words are the longest stretches without
ASCII white space. A polynomial prefix sum over the bytes gives the hash of any
slice in constant time, so all windows of a text cost a few numpy passes.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, size=256, dtype=np.uint64)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self._steps = (base, pow(base, -1, 2**64))
        self._tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def up_to(self, n: int) -> list[np.ndarray]:
        while len(self._tables[0]) <= n:
            size = len(self._tables[0])
            self._tables = [
                np.concatenate([table, table * np.uint64(pow(step, size, 2**64))])
                for table, step in zip(self._tables, self._steps, strict=True)
            ]
        return self._tables


_POWERS = _Powers(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The words of one text, with their byte offsets in the joined form."""

    def __init__(self, text: str | None) -> None:
        self.joined = b" ".join((text or "").encode("utf-8", "surrogatepass").split())
        self._bytes = np.frombuffer(self.joined, np.uint8)
        spaces = np.flatnonzero(self._bytes == 32)
        if self.joined:
            self.starts = np.concatenate([[0], spaces + 1])
            self.ends = np.concatenate([spaces, [len(self.joined)]])
        else:
            self.starts = self.ends = np.zeros(0, np.int64)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, n: int) -> np.ndarray:
        """The 64-bit hash of each window of n words, by its first word."""
        count = len(self) - n + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        up, down = _POWERS.up_to(len(self.joined))
        if self._sums is None:
            terms = _BYTE_VALUES[self._bytes] * up[: len(self.joined)]
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        sums, first, last = self._sums, self.starts[:count], self.ends[n - 1 :]
        return mix((sums[last] - sums[first]) * down[first])

    def window(self, first: int, n: int) -> bytes:
        """The bytes of the n words from word number first."""
        return self.joined[self.starts[first] : self.ends[first + n - 1]]


def sliding(values: np.ndarray, width: int, reduce=np.minimum) -> np.ndarray:
    """The minimum (or maximum) of each run of width values, by doubling."""
    span, out = 1, values
    while span * 2 <= width:
        out = reduce(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return reduce(out[: len(out) - rest], out[rest:]) if rest else out
