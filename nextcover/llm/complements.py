"""Bin packing of pieces into sequences, using only a histogram of piece lengths.

Each combination of lengths is applied to as many sequences at once as the counts allow, so the running time and the
result size depend on the capacity rather than on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

import numpy as np


class PackingLayout(NamedTuple):
    """A packing pattern shared by ``sequences`` sequences, each holding ``pieces[length]`` pieces of each length."""

    pieces: Counter[int]
    sequences: int


def choose_layouts(counts: Mapping[int, int], capacity: int) -> list[PackingLayout]:
    """Return layouts that pack every piece exactly once.

    Multi-piece complements can exhaust short pieces that the last sequences need, especially in a small corpus.
    Packing is therefore run with maximum complement sizes of 3, 2 and 1, keeping the result with the fewest sequences.
    """
    packings = (
        _pack_best_fit(_PieceInventory(counts, capacity), capacity, size)
        for size in (3, 2, 1)
    )
    return min(
        packings, key=lambda layouts: sum(layout.sequences for layout in layouts)
    )


class _PieceInventory:
    """The remaining pieces, indexed by the sums reachable with one, two or three of their lengths.

    ``ways[n][total]`` is the number of ordered ``n``-tuples of available lengths that sum to ``total``.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self.ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(3):
            self.ways.append(
                np.convolve(self.ways[-1], self.counts > 0)[: capacity + 1]
            )

    def complements(
        self, gap: int, size: int, min_length: int = 1
    ) -> Iterator[tuple[int, ...]]:
        """Yield combinations of ``size`` available lengths that sum to ``gap``.

        The most balanced combinations come first, which conserves short pieces.
        """
        if not self.ways[size][gap]:
            return
        if size <= 1:
            yield (gap,) * size
            return
        lengths = np.arange(gap // size, min_length - 1, -1)
        for length in lengths[
            (self.ways[1][lengths] > 0) & (self.ways[size - 1][gap - lengths] > 0)
        ].tolist():
            for rest in self.complements(gap - length, size - 1, length):
                yield length, *rest

    def take(self, pieces: Counter[int], max_copies: int) -> int:
        """Remove up to ``max_copies`` copies of a combination from the inventory and return the number removed."""
        copies = int(
            min(
                max_copies,
                *(self.counts[length] // needed for length, needed in pieces.items()),
            )
        )
        for length, needed in pieces.items() if copies else ():
            self.counts[length] -= copies * needed
            if not self.counts[length]:
                self._unindex(length)
        return copies

    def _unindex(self, length: int) -> None:
        """Subtract from ``ways`` the tuples that contain an exhausted length once, twice or three times."""
        for size, uses, orderings in (
            (1, 1, 1),
            (2, 1, 2),
            (2, 2, 1),
            (3, 1, 3),
            (3, 2, 3),
            (3, 3, 1),
        ):
            ways_view = self.ways[size][uses * length :]
            ways_view -= orderings * self.ways[size - uses][: len(ways_view)]


def _pack_best_fit(
    inventory: _PieceInventory, capacity: int, max_complement_size: int
) -> list[PackingLayout]:
    """Pack pieces by best-fit decreasing, adding a complement that fills each sequence exactly where possible.

    If no complement is available, the remaining gap stays open for best-fit placement of shorter pieces.
    """

    def get_gap(layout: PackingLayout) -> int:
        return capacity - sum(length * count for length, count in layout.pieces.items())

    def iter_candidates(length: int, gap: int) -> Iterator[Counter[int]]:
        max_copies = int(min(gap // length, inventory.counts[length]))
        for copies, size in product(
            range(1, max_copies + 1), range(max_complement_size + 1)
        ):
            for complement in inventory.complements(gap - copies * length, size):
                yield Counter({length: copies}) + Counter(complement)
        yield Counter({length: max_copies})

    layouts_by_gap = [PackingLayout(Counter(), int(inventory.counts.sum()))]
    for length in range(capacity, 0, -1):
        while inventory.counts[length]:
            best_fit = layouts_by_gap.pop(
                bisect_left(layouts_by_gap, length, key=get_gap)
            )
            attempts = (
                (pieces, inventory.take(pieces, best_fit.sequences))
                for pieces in iter_candidates(length, get_gap(best_fit))
            )
            added_pieces, n_filled = next(attempt for attempt in attempts if attempt[1])
            insort(
                layouts_by_gap,
                PackingLayout(best_fit.pieces + added_pieces, n_filled),
                key=get_gap,
            )
            if n_filled < best_fit.sequences:
                insort(
                    layouts_by_gap,
                    PackingLayout(best_fit.pieces, best_fit.sequences - n_filled),
                    key=get_gap,
                )
    return [layout for layout in layouts_by_gap if layout.pieces]
