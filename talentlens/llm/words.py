"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

Texts stay in one UTF-8 buffer; words are found and hashed over the whole buffer, eight bytes
at a time, so the cost a word is a few dozen nanoseconds and no Python string is made for it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ALL = np.arange(256)
#: Bytes that end a word: white space.
SPACES = (_ALL == 32) | ((_ALL >= 9) & (_ALL <= 13))
#: White space and all other ASCII characters that are not letters or digits.
MARKS = (_ALL < 128) & ~np.isin(_ALL, [*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])
_LOWER = np.where((_ALL >= 65) & (_ALL <= 90), _ALL + 32, _ALL).astype("u1")
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], "u8")
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_S = np.uint64(29)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _S)) * _M2
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of a batch of texts: ``doc``, ``start`` and ``length`` in ``data``, and ``hash``.

    A to Z are lower-cased. Null texts have no words. ``first[i]:first[i + 1]`` are the words of
    text ``i``.
    """

    def __init__(self, texts: pa.Array, ends: np.ndarray = SPACES):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
        begin, end = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
        raw = texts.buffers()[2]
        data = np.zeros(end - begin + 8, "u1")
        if end > begin:
            np.take(_LOWER, np.frombuffer(raw, "u1")[begin:end], out=data[:-8])
        bounds = offsets - begin
        inside = ~ends[data[:-8]]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        edge = bounds[1:-1]
        edge = edge[(edge > 0) & (edge < len(inside))]
        opens[edge] = inside[edge]
        closes[edge - 1] = inside[edge - 1]
        self.data, self.start = data, np.flatnonzero(opens)
        self.length = np.flatnonzero(closes) + 1 - self.start
        self.first = np.searchsorted(self.start, bounds)
        self.count = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(texts)), self.count)
        self.hash = self._hashes()

    def _hashes(self) -> np.ndarray:
        eight = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        h = self.length.astype("u8") * _M1
        at, k = np.arange(len(h)), 0
        while len(at):
            part = eight[self.start[at] + k] & _MASKS[np.minimum(self.length[at] - k, 8)]
            h[at] = mix((h[at] ^ part) * _M1)
            k += 8
            at = at[self.length[at] > k]
        return h

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.start[i] + self.length[i]].tobytes().decode()

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Text number and hash of each run of ``n`` words; a shorter text is one run of its own."""
        h = self.hash
        k = max(0, len(h) - n + 1)
        out = np.zeros(k, "u8")
        for j in range(n):
            out = mix(out * _M1 + h[j : j + k])
        whole = self.doc[:k] == self.doc[n - 1 :]
        short = np.flatnonzero((self.count > 0) & (self.count < n))
        rest = np.zeros(len(short), "u8")
        for j in range(n - 1):
            has = self.count[short] > j
            rest[has] = mix(rest[has] * _M1 + h[self.first[short[has]] + j])
        return np.concatenate([self.doc[:k][whole], short]), np.concatenate([out[whole], rest])


def text_batches(batches, column: str, chars: int = 4_000_000):
    """Arrow batches joined and split so that each holds ``chars`` bytes of ``column`` at most.

    A longer value comes alone.
    """
    held, size = [], 0

    def joined():
        return pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for b in batches:
        ends = np.cumsum(pc.binary_length(b.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype="i8")
        low = 0
        while low < b.num_rows:
            before = int(ends[low - 1]) if low else 0
            high = int(np.searchsorted(ends, before + chars - size, "right"))
            if high > low:
                held.append(b.slice(low, high - low))
                size += int(ends[high - 1]) - before
                low = high
            elif held:
                yield joined()
                held, size = [], 0
            else:
                yield b.slice(low, 1)
                low += 1
    if held:
        yield joined()
    held.clear()
    pa.default_memory_pool().release_unused()  # Spark's Python workers outlive their tasks
