"""Sort suffixes by hash comparison.

Prefix polynomial hashes tell in one step whether two stretches of text are
equal, so a binary search finds how far two suffixes agree, and a comparison
takes a logarithmic number of steps.  A merge sort built on it works on all
runs of suffixes at once.  Equal stretches are verified byte by byte.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
#: Multiplying by this undoes a multiplication by BASE.
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    values = np.full(n, base, np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


class HashedText:
    """A text with prefix hashes."""

    def __init__(self, text: bytes) -> None:
        self.text = text
        self.bytes = np.frombuffer(text, np.uint8)
        self.powers = powers(BASE, len(text) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((self.bytes + np.uint64(1)) * self.powers[:-1], dtype=np.uint64)])

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the stretches of `length` from each a and b have one hash."""
        return (self.sums[a + length] - self.sums[a]) * self.powers[b] == (self.sums[b + length] - self.sums[b]) * self.powers[a]

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes, up to `most`, the suffixes at each a and b share."""
        shared = np.full(len(a), most)
        at = np.flatnonzero(~self.equal(a, b, most))
        a, b = a[at], b[at]
        low, high = np.zeros(len(at), np.int64), np.full(len(at), most - 1)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        shared[at] = low
        return shared

    def less(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Whether the suffix at each a comes before that at b by their first `most` bytes."""
        shared = self.common(a, b, most)
        differ = shared < most
        return differ & (self.bytes[a + np.where(differ, shared, 0)] < self.bytes[b + np.where(differ, shared, 0)])

    def sort(self, suffixes: np.ndarray, runs: np.ndarray, most: int) -> np.ndarray:
        """Merge-sort the suffixes of each run by their first `most` bytes; `runs` numbers the runs in order."""
        begins = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])) if len(runs) else runs
        sizes = np.diff(np.append(begins, len(runs)))
        first, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
        place = np.arange(len(runs)) - first
        suffixes, width = suffixes.copy(), 1
        while width < sizes.max(initial=0):
            # Every suffix seeks its place among those of the half beside its own.
            moving = np.flatnonzero(size > width)
            own, start, end = place[moving], first[moving], size[moving]
            pair = own // (2 * width) * 2 * width
            is_left = own - pair < width
            beside = np.where(is_left, pair + width, pair)
            low = np.minimum(beside, end)
            high = np.minimum(beside + width, end)
            origin = low.copy()
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                other, mine, left = suffixes[start[open_] + middle], suffixes[moving[open_]], is_left[open_]
                # Of equal suffixes the left half's come first.
                before = np.where(left, 1, 0).astype(bool)
                smaller = self.less(np.where(before, other, mine), np.where(before, mine, other), most)
                goes_on = np.where(before, smaller, ~smaller)
                low[open_] = np.where(goes_on, middle + 1, low[open_])
                high[open_] = np.where(goes_on, high[open_], middle)
            merged = start + pair + (own - pair) % width + (low - origin)
            sorted_ = suffixes.copy()
            sorted_[merged] = suffixes[moving]
            suffixes, width = sorted_, 2 * width
        return suffixes

    def repeated(self, suffixes: np.ndarray, runs: np.ndarray, length: int) -> np.ndarray:
        """Starts, in order, whose next `length` bytes another suffix of the same run begins with."""
        ordered = self.sort(suffixes, runs, length)
        a, b = ordered[:-1], ordered[1:]
        together = np.flatnonzero((runs[1:] == runs[:-1]) & self.equal(a, b, length))
        a, b = a[together], b[together]
        order = np.lexsort((a, b - a))
        a, b = a[order], b[order]
        found = np.zeros(len(self.text), bool)
        # Pairs side by side are verified as one stretch.
        cuts = np.flatnonzero((np.diff(a) != 1) | (np.diff(b) != 1)) + 1
        for begin, end in zip(np.append(0, cuts).tolist(), np.append(cuts, len(a)).tolist(), strict=True) if len(a) else ():
            x, y, size = int(a[begin]), int(b[begin]), end - begin
            if self.text[x : x + size + length - 1] == self.text[y : y + size + length - 1]:
                found[x : x + size] = found[y : y + size] = True
                continue
            for step in range(size):
                if self.text[x + step : x + step + length] == self.text[y + step : y + step + length]:
                    found[x + step] = found[y + step] = True
        return np.flatnonzero(found)
