"""Words of many texts at once, as numpy arrays, for use within tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C55  # odd, so that it has an inverse modulo 2**64

#: Bytes that separate words: the ASCII white space.
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes that separate words: ASCII but digits and letters.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x + _U((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTES = mix(np.arange(256, dtype=_U), 1)
_powers = [np.ones(1, _U), np.ones(1, _U)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the base and of its inverse."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            p = np.full(n, base, _U)
            p[0] = 1
            _powers[i] = np.multiply.accumulate(p)
    return _powers[0][:n], _powers[1][:n]


class Texts:
    """The bytes of some texts, and hashes of any stretch of them."""

    def __init__(self, texts: pa.Array, lower: bool) -> None:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.bounds = offsets - offsets[0]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.bytes = (_LOWER if lower else _SAME)[raw]
        self.sums = np.zeros(len(raw) + 1, _U)
        np.cumsum(_BYTES[self.bytes] * _power(len(raw) + 1)[0][:-1], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from start to end; equal bytes have equal hashes."""
        return mix((self.sums[end] - self.sums[start]) * _power(len(self.sums))[1][start])


class Words(Texts):
    """The words of some texts: ``doc`` (the text's number), ``start``, ``end`` and ``hash`` of each."""

    def __init__(self, texts: pa.Array, between: np.ndarray, lower: bool) -> None:
        super().__init__(texts, lower)
        inside = ~between[self.bytes]
        n = len(inside)
        edge = np.zeros(n + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside[:-1])) if n else inside
        after = np.concatenate((inside[1:], [False])) if n else inside
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.doc = np.searchsorted(self.bounds, self.start, side="right") - 1
        self.hash = self.hashes(self.start, self.end)
        self.count = np.bincount(self.doc, minlength=len(self.bounds) - 1)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words within a text, and the runs' hashes."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, _U)
        total = np.zeros(n, _U)
        for i in range(size):
            total = total * _U(_BASE) + self.hash[i : i + n]
        first = np.flatnonzero(self.doc[:n] == self.doc[size - 1 :])
        return first, mix(total[first], size)


def blocks(batches: Iterator[pa.RecordBatch], text_col: str = "text", most: int = 1 << 21, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of at most ``rows`` rows and about ``most`` bytes of text; a longer text is a block of its own."""
    for batch in batches:
        if not len(batch):
            continue
        texts = batch.column(text_col).cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(batch) + 1]
        at = 0
        while at < len(batch):
            to = int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1
            to = min(at + rows, len(batch), max(at + 1, to))
            yield batch.slice(at, to - at)
            at = to
