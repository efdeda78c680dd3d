"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of characters other than space and the control characters
tab to carriage return (``WORD``).  ``WordBlocks`` cuts Arrow string columns
into blocks of bounded size, so memory follows the longest single text and
not the batch.  Hashes of equal words are equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: One word, as a regular expression for Spark, Python and DuckDB alike.
WORD = r"[^\x20\x09-\x0D]+"

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=_U) * _U(2) + _U(1)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, _U(base))
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, kept for the longest block seen."""

    up = down = np.ones(1, _U)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << max(18, (n - 1).bit_length())
            cls.up = _powers(size, _BASE)
            cls.down = _powers(size, pow(_BASE, -1, 2**64))
        return cls.up[:n], cls.down[:n]


@dataclass
class WordBlock:
    """Some consecutive texts of a batch.

    ``rows`` are their positions in the batch; text ``i`` of the block has the
    words ``first[i]`` up to ``first[i + 1]``.  ``start`` and ``end`` are byte
    positions in ``data``.
    """

    rows: range
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    word: np.ndarray

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``k`` words inside one text, and the run's first word."""
        n = len(self.word) - k + 1
        if n <= 0:
            return np.empty(0, _U), np.empty(0, np.int64)
        inside = np.ones(n, bool)
        for back in range(1, k):  # a run that begins fewer than k words before a text's end leaves it
            at = self.first[1:-1] - back
            inside[at[(at >= 0) & (at < n)]] = False
        at = np.flatnonzero(inside)
        return run_hashes(self.word, k)[at], at

    def text_of(self, word: np.ndarray) -> np.ndarray:
        """The text (position in the block) that holds each word position."""
        return np.searchsorted(self.first, word, side="right") - 1


def run_hashes(word: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` values from each position on, by doubling the run length."""
    done, length, power, size = None, 0, word, 1
    while True:
        if k & size:
            done = power if done is None else _joined(done, power, length)
            length += size
        if 2 * size > k:
            return done
        power, size = _joined(power, power, size), 2 * size


def _joined(a: np.ndarray, b: np.ndarray, apart: int) -> np.ndarray:
    b = b[apart:]
    n = min(len(a), len(b))
    return mix(a[:n] * _U(_BASE) + b[:n])


def word_blocks(texts: pa.Array | pa.ChunkedArray, lower: bool = False, block_bytes: int = 1 << 18) -> Iterator[WordBlock]:
    """Blocks of about ``block_bytes``; a longer text is a block of its own.

    ``lower`` makes A to Z equal to a to z.  Null texts have no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + block_bytes, side="right")) - 1)
        yield _block(whole[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at], range(at, to), lower)
        at = to


def _block(data: np.ndarray, bounds: np.ndarray, rows: range, lower: bool) -> WordBlock:
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = _IS_WORD[data]
    begins = inside[:n].copy()
    begins[1:] &= ~inside[:n - 1] if n else True
    cuts = bounds[:-1][bounds[:-1] < n]
    begins[cuts] = inside[cuts]
    start = np.flatnonzero(begins)
    ends = inside[:n] & ~inside[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    ends[last] = inside[last]
    end = np.flatnonzero(ends) + 1
    up, down = _Powers.get(n + 1)
    sums = np.zeros(n + 1, _U)
    np.cumsum((_LOWER_VALUE if lower else _BYTE_VALUE)[data] * up[:n], out=sums[1:])
    word = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(_U))
    return WordBlock(rows, data, start, end, np.searchsorted(start, bounds), word)


def term_table(digits: bool) -> bytes:
    """Table for ``bytes.translate``: A to Z in lower case, and a space for each ASCII character outside of terms.

    Terms are runs of ASCII letters, other characters beyond ASCII and, if asked for, digits.
    """
    kept = lambda b: b > 127 or chr(b).isalpha() or digits and chr(b).isdigit()
    return bytes(b if kept(b) else 32 for b in range(256)).lower()
