"""Words of many texts at once, as arrays of places and 64-bit codes.

A word's code is a polynomial over its bytes modulo 2**64, mixed at the end.
Two of a billion distinct words share a code with a chance of about 3%, so codes
stand for words in counts and comparisons.
"""

from __future__ import annotations

import numpy as np

from tillsight.llm.batches import Texts

WHITE_SPACE = bytes([32, *range(9, 14)])
NOT_WORD = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over the whole word."""
    with np.errstate(over="ignore"):
        codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return codes ^ (codes >> np.uint64(31))


class _Powers(dict):
    """Powers of the base and of its inverse by size; a task starts with none rather than being sent them."""

    def __missing__(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        self.clear()
        factors = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        factors[:, 0] = 1
        self[size] = tuple(np.cumprod(factors, axis=1))
        return self[size]

    def __reduce__(self):
        return _Powers, ()


_POWERS = _Powers()


def span_codes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Code of each non-empty span ``data[start:stop]``."""
    if not len(start):
        return np.empty(0, np.uint64)
    power, inverse = _POWERS[1 << max(12, len(data).bit_length())]
    with np.errstate(over="ignore"):
        terms = (data.astype(np.uint64) + np.uint64(1)) * power[:len(data)]
        total = np.cumsum(terms)
        return mixed((total[stop - 1] - total[start] + terms[start]) * inverse[start])


class Words:
    """Words of a slice of texts: ``row``, ``start`` and ``stop`` (bytes) and ``code`` of each, in order.

    With ``marks_apart``, punctuation after an ASCII letter starts a word of its own.
    """

    def __init__(self, texts: Texts, separators: bytes = WHITE_SPACE, lower: bool = True, marks_apart: bool = False):
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        fold = np.arange(256, dtype=np.uint8)
        if lower:
            fold[65:91] += 32
        data = fold[texts.data]
        within = inside[data]
        fresh = np.zeros(len(data) + 1, bool)
        fresh[texts.offsets] = True
        if marks_apart:
            fresh[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        start = within.copy()
        start[1:] &= ~within[:-1] | fresh[1:-1]
        stop = within.copy()
        stop[:-1] &= ~within[1:] | fresh[1:-1]
        self.data, self.within = data, within
        self.start, self.stop = np.flatnonzero(start), np.flatnonzero(stop) + 1
        self.row = np.searchsorted(texts.offsets, self.start, "right") - 1
        self.code = span_codes(data, self.start, self.stop)
        self.count = np.bincount(self.row, minlength=len(texts))
        self.first = np.concatenate([[0], np.cumsum(self.count)])

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Place and code of every run of ``length`` words within one text."""
        n = len(self.code) - length + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        code = np.zeros(n, np.uint64)
        with np.errstate(over="ignore"):
            for k in range(length):
                code = code * np.uint64(_BASE) + self.code[k:k + n]
        place = np.flatnonzero(self.row[:n] == self.row[length - 1:])
        return place, mixed(code[place])
