"""Enhanced suffix arrays of short passages, and the maximal repeats in them.

The array lists the passages' suffixes in order, with the length that neighbours
have in common. Suffixes with a common beginning form an interval; intervals nest
like a tree. An interval is a maximal repeat if its members can't all be extended
by the same byte to the left, nor (by its definition) to the right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Symbols compared at first: each takes nine bits of a 64-bit number.
_FIRST = 7


class SuffixArray:
    """The suffixes of at least `least` bytes of some passages, in order.

    `passage` and `start` tell where each begins, `common` how many bytes it shares
    with the one before, and `diverse` whether the two differ in the byte before them
    (a passage's beginning differs from everything).
    """

    def __init__(self, passages: list[bytes], least: int):
        sizes = np.array([len(p) for p in passages], np.int64)
        text = np.frombuffer(b"\0".join(passages) + b"\0", np.uint8).astype(np.int64) + 1
        ends = np.cumsum(sizes + 1) - 1
        text[ends] = 0  # every passage ends with a symbol of its own kind
        left = np.repeat(ends, sizes + 1) - np.arange(len(text))
        depths, ranks = self._ranks(text, int(sizes.max(initial=0)))
        long = np.flatnonzero(left >= least)
        order = long[np.argsort(ranks[-1][long])]
        self.common = np.zeros(len(order), np.int64)
        if len(order):
            self.common[1:] = self._common(text, depths, ranks, order[:-1], order[1:])
            self.common[1:] = np.minimum(self.common[1:], np.minimum(left[order[:-1]], left[order[1:]]))
        before = np.concatenate([[0], text])[order]
        self.diverse = np.ones(len(order), bool)
        self.diverse[1:] = (before[1:] != before[:-1]) | (before[1:] == 0)
        self.passage = np.searchsorted(ends, order)
        self.start = order - (ends - sizes)[self.passage]

    @staticmethod
    def _ranks(text: np.ndarray, longest: int) -> tuple[list[int], list[np.ndarray]]:
        """Ranks of all suffixes by their first 7, 14, 28, ... symbols, until they tell all apart."""
        n, padded = len(text), np.append(text, np.zeros(_FIRST, np.int64))
        key = np.zeros(n, np.int64)
        for i in range(_FIRST):
            key = (key << 9) | padded[i : i + n]
        order = np.argsort(key)
        begins = np.append(True, np.diff(key[order]) != 0)
        rank = np.empty(n, np.int64)
        rank[order] = np.flatnonzero(begins)[np.cumsum(begins) - 1]
        depths, ranks, open_ = [_FIRST], [rank], order[~(begins & np.append(begins[1:], True))]
        while len(open_) and depths[-1] < longest:
            # Only suffixes that share their rank are sorted again, by what follows.
            ahead = open_ + depths[-1]
            follow = np.where(ahead < n, rank[np.minimum(ahead, n - 1)], -1)
            order = np.argsort(rank[open_] * (n + 1) + follow)  # by rank, then by what follows
            open_, follow = open_[order], follow[order]
            old = rank[open_]
            group = np.append(True, np.diff(old) != 0)
            begins = group | np.append(True, np.diff(follow) != 0)
            index = np.arange(len(open_))
            place = old + index - np.flatnonzero(group)[np.cumsum(group) - 1]
            rank = rank.copy()
            rank[open_] = place[np.flatnonzero(begins)[np.cumsum(begins) - 1]]
            depths.append(depths[-1] * 2)
            ranks.append(rank)
            open_ = open_[~(begins & np.append(begins[1:], True))]
        return depths, ranks

    @staticmethod
    def _common(text, depths, ranks, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols pairs of suffixes have in common, at most."""
        a, b, length, last = a.copy(), b.copy(), np.zeros(len(a), np.int64), len(text) - 1
        for depth, rank in zip(reversed(depths), reversed(ranks)):
            step = np.where(rank[np.minimum(a, last)] == rank[np.minimum(b, last)], depth, 0)
            a, b, length = a + step, b + step, length + step
        same = np.ones(len(a), bool)
        for _ in range(_FIRST - 1):
            same &= text[np.minimum(a, last)] == text[np.minimum(b, last)]
            a, b, length = a + same, b + same, length + same
        return length


def maximal_repeats(array: SuffixArray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last): the maximal repeats of at least `least` bytes.

    All suffixes from `first` to `last` in the array begin with the repeat. A repeat
    comes after those that are extensions of it.
    """
    long = array.common >= least
    # Neighbours with so long a beginning in common stand in blocks. Without a diverse
    # pair a block is part of a longer repeat that begins further to the left.
    begins = np.flatnonzero(long & ~np.append(False, long[:-1]))
    ends = np.flatnonzero(long & ~np.append(long[1:], False)) + 1
    seen = np.append(0, np.cumsum(array.diverse))
    worth = seen[ends] > seen[begins]
    for begin, end in zip(begins[worth].tolist(), ends[worth].tolist()):
        stack = []
        for i, length in enumerate([*array.common[begin:end].tolist(), 0], begin):
            first = i - 1
            while stack and stack[-1][0] > length:
                shared, first = stack.pop()
                if seen[i] > seen[first + 1]:
                    yield shared, first, i - 1
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, first))


def repeated_spans(passages: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
    """(passage, start, length): the occurrences of all maximal repeats.

    Where one repeat begins with another, only the longer is reported.
    """
    array = SuffixArray(passages, least)
    following = list(range(len(array.common) + 1))  # the next suffix that isn't reported yet

    def free(i: int) -> int:
        while following[i] != i:
            following[i] = following[following[i]]
            i = following[i]
        return i

    for length, first, last in maximal_repeats(array, least):
        i = free(first)
        while i <= last:
            yield int(array.passage[i]), int(array.start[i]), length
            following[i] = i + 1
            i = free(i)
