"""Hashes of word shingles, computed for many texts at once with numpy.

Words are the longest runs without the six ASCII space characters, with A-Z
lower-cased.  A text's shingles are all its runs of ``size`` words; a text with
fewer words has one shingle, the whole sequence; a text without words has none.

A word's hash is a polynomial over its bytes.  One running sum over a block of
texts gives the polynomial of every word in it, so the cost is a few vector
operations per byte and no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SIZE = 5
BLOCK_BYTES = 1 << 20  # texts hashed together; a longer text makes a block of its own
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """_BASE**i and its inverse modulo 2**64, for i below n."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Shingler:
    """Hashes the shingles of Arrow arrays of texts; make one in each task."""

    def __init__(self, size: int = SIZE):
        self.size = size
        # random value of each byte, equal for a letter and its capital
        self.value = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
        self.value[65:91] = self.value[97:123]
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self.up, self.down = _powers(BLOCK_BYTES)

    def _block(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = self.size
        n = len(data)
        inside = ~self.space[data]
        edge = np.zeros(n + 1, bool)
        edge[cuts] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= ~inside[:-1]
        after[:-1] |= ~inside[1:]
        first, last = np.flatnonzero(inside & before), np.flatnonzero(inside & after)
        up, down = (self.up, self.down) if n <= BLOCK_BYTES else _powers(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.value[data] * up[:n], out=sums[1:])
        words = mix((sums[last + 1] - sums[first]) * down[first])
        word_cuts = np.searchsorted(first, cuts)
        per_text = np.diff(word_cuts)

        counts = np.where(per_text >= size, per_text - size + 1, (per_text > 0).astype(np.int64))
        offsets = np.concatenate(([0], np.cumsum(counts)))
        out = np.empty(offsets[-1], np.uint64)
        if len(words) >= size:
            run = words[: len(words) - size + 1].copy()
            for k in range(1, size):
                run *= np.uint64(_BASE)
                run += words[k : len(words) - size + 1 + k]
            # a run is kept when it ends inside the text in which it starts
            text_end = np.repeat(word_cuts[1:], per_text)[: len(run)]
            full = np.arange(len(run)) + size <= text_end
            out[np.repeat(per_text >= size, counts)] = run[full]
        for k in range(1, size):  # the few texts of k words
            short = np.flatnonzero(per_text == k)
            whole = np.full(len(short), k, np.uint64)
            for j in range(k):
                whole = whole * np.uint64(_BASE) + words[word_cuts[short] + j]
            out[offsets[short]] = whole
        return mix(out), offsets

    def hashed(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (index of the first text, hashes, offsets) for block after block of ``texts``.

        Text i of a block has the hashes between offsets i and i + 1, in text order
        and with repeats.  A null text counts as empty.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1)
            end = min(end, len(texts))
            cuts = offsets[start : end + 1] - offsets[start]
            yield start, *self._block(data[offsets[start] : offsets[end]], cuts)
            start = end

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The distinct shingle hashes of each text, ascending."""
        for _, hashes, offsets in self.hashed(texts):
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                one = np.sort(hashes[a:b])
                yield one[np.concatenate(([True], one[1:] != one[:-1]))] if len(one) else one
