"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes.

Texts are integer arrays with symbols from 0.  Both functions take time in proportion to the text's length.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order; a suffix that begins another one comes first."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    small = _smaller_than_next(text)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1  # leftmost of a row of smaller suffixes
    induce = _Inducer(text, small)
    if len(lms) > 1:
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        order = induce(lms)
        order = order[is_lms[order]]
        names = _names(text, lms, order)
        if names.max() + 1 < len(lms):
            lms = lms[suffix_array(names)]
        else:
            lms = order
    return induce(lms)


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a symbol later; the last one is not."""
    n = len(text)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[change[:-1]] < text[change[:-1] + 1], False)
    return np.repeat(rises, np.diff(change, prepend=-1))


class _Inducer:
    """Sorts all suffixes from an order of the leftmost smaller ones."""

    def __init__(self, text: np.ndarray, small: np.ndarray):
        self.text = text
        self.sizes = np.bincount(text)
        # the bucket that the suffix before each one goes to, -1 for none; the last entry serves empty places
        before = np.concatenate(([-1], text[:-1], [-1]))
        before_small = np.concatenate(([False], small[:-1], [False]))
        self.larger = np.where(before_small, -1, before).tolist()
        self.smaller = np.where(before_small, before, -1).tolist()

    def __call__(self, lms: np.ndarray) -> np.ndarray:
        text, n = self.text, len(self.text)
        ends = np.cumsum(self.sizes)
        places = np.full(n, -1)
        symbols = text[lms]
        order = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols, minlength=len(ends))
        places[np.repeat(ends - np.cumsum(counts), counts) + np.arange(len(lms))] = lms[order]
        out, heads, larger, smaller = places.tolist(), (ends - self.sizes).tolist(), self.larger, self.smaller
        last = int(text[-1])
        out[heads[last]] = n - 1
        heads[last] += 1
        for at in out:  # sees the places filled on the way
            bucket = larger[at]
            if bucket >= 0:
                out[heads[bucket]] = at - 1
                heads[bucket] += 1
        tails = ends.tolist()
        for at in reversed(out):
            bucket = smaller[at]
            if bucket >= 0:
                tails[bucket] -= 1
                out[tails[bucket]] = at - 1
        return np.array(out)


def _names(text: np.ndarray, lms: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks, in text order, of the substrings from one leftmost smaller suffix to the next; equal ones share a rank."""
    ends = np.append(lms[1:], len(text) - 1)
    number = np.searchsorted(lms, order)
    sizes = (ends - lms + 1)[number]
    same = sizes[1:] == sizes[:-1]
    same &= (number[1:] != len(lms) - 1) & (number[:-1] != len(lms) - 1)  # the last one ends with the text
    pairs = np.flatnonzero(same)
    if len(pairs):
        width = sizes[pairs]
        starts = np.cumsum(width) - width
        step = np.arange(width.sum()) - np.repeat(starts, width)
        differ = text[np.repeat(order[pairs], width) + step] != text[np.repeat(order[pairs + 1], width) + step]
        same[pairs] = ~np.logical_or.reduceat(differ, starts)
    names = np.empty(len(lms), np.int64)
    names[number] = np.concatenate(([0], np.cumsum(~same)))
    return names


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each start, in text order, how many symbols its suffix shares with the one before it in the suffix array."""
    n = len(text)
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]
    symbols, out, shared = text.tolist(), [0] * n, 0
    for at, other in enumerate(before.tolist()):
        if other < 0:
            shared = 0
            continue
        most = n - max(at, other)
        while shared < most and symbols[at + shared] == symbols[other + shared]:
            shared += 1
        out[at] = shared
        shared = max(0, shared - 1)
    return np.array(out, np.int64)


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each start occur anywhere else in the text."""
    suffixes = suffix_array(text)
    near = common_prefixes(text, suffixes)[suffixes] >= length
    out = np.empty(len(text), bool)
    out[suffixes] = near | np.append(near[1:], False)
    return out
