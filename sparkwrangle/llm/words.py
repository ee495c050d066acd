"""Words and word n-grams of many texts at once, as numpy arrays.

A word is a run of bytes other than the space and the control characters 9 to 13.
Those bytes never occur inside a longer UTF-8 character, so texts are split as bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20  # bytes hashed at once, which bounds the working memory


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTE = mixed(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
_powers = [np.ones(1, _U64), np.ones(1, _U64)]


def power_tables(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, _U64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=_U64)
    return _powers


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a string column; null gives no bytes."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


class Words:
    """The words of several texts, in order, in one buffer with single spaces between them.

    ``starts`` and ``ends`` are byte offsets into ``buffer``; text i owns the words
    ``first[i]:first[i + 1]``.
    """

    def __init__(self, texts: Iterable[bytes], lower: bool = False):
        parts, sizes = [], []
        for text in texts:
            words = (text.lower() if lower else text).split()
            sizes.append(len(words))
            if words:
                parts.append(b" ".join(words))
        self.buffer = b" ".join(parts)
        self.sizes = np.array(sizes, np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int64)
        spaces = np.flatnonzero(np.frombuffer(self.buffer, np.uint8) == 32)
        one = int(self.first[-1] > 0)
        self.starts = np.concatenate([[0] * one, spaces + 1]).astype(np.int64)
        self.ends = np.concatenate([spaces, [len(self.buffer)] * one]).astype(np.int64)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out, data, k = np.empty(len(self), _U64), np.frombuffer(self.buffer, np.uint8), 0
        while k < len(out):
            low = self.starts[k]
            stop = max(k + 1, int(np.searchsorted(self.starts, low + _CHUNK)))
            high = self.ends[stop - 1]
            power, inverse = power_tables(int(high - low) + 1)
            sums = np.zeros(high - low + 1, _U64)
            np.cumsum(_BYTE[data[low:high]] * power[: high - low], out=sums[1:])
            s, e = self.starts[k:stop] - low, self.ends[k:stop] - low
            out[k:stop] = (sums[e] - sums[s]) * inverse[s]
            k = stop
        return mixed(out)

    def inside(self, k: int) -> np.ndarray:
        """For each start of ``k`` words in a row: whether they all belong to one text."""
        ok = np.ones(max(0, len(self) - k + 1), bool)
        for back in range(1, k):
            at = self.first[1:] - back
            ok[at[(at >= 0) & (at < len(ok))]] = False
        return ok

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of each run of ``k`` consecutive word hashes."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, _U64)
    out = hashes[:n].copy()
    for j in range(1, k):
        out *= _U64(0xD6E8FEB86659FD93)
        out += hashes[j : j + n]
    return mixed(out)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that the texts of one piece take about ``limit`` bytes or are one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
