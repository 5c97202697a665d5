"""A sparse matrix as a k²-tree with k = 2 (Brisaboa et al. 2009). For use inside tasks.

The matrix is quartered again and again. Each level has four bits for every quadrant that holds a
value, and the rank of a set bit is the number of that quarter on the next level. A quadrant without
values ends there, however large it is.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from typing import NamedTuple

import numpy as np

from listpanel.llm.terms import run_starts

# Pairs of quadrants are visited depth first, so many at a time.
_QUADRANT_PAIR_BATCH_SIZE = 1 << 14


class _QuadrantPairs(NamedTuple):
    """Pairs of quadrants over the same columns. Rows and columns are counted in quadrants."""

    upper: np.ndarray
    lower: np.ndarray
    upper_row: np.ndarray
    lower_row: np.ndarray
    column: np.ndarray


class K2Tree:
    """The values at distinct cells of a matrix. Quadrant 0 of each level is the one without any."""

    def __init__(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ) -> None:
        self.shape = shape
        self.height = (max(*shape, 2) - 1).bit_length()
        paths = np.zeros(len(values), np.int64)
        for bit in range(self.height):
            paths |= (2 * (rows >> bit & 1) + (columns >> bit & 1)).astype(
                np.int64
            ) << 2 * bit
        order = np.argsort(paths)
        paths = paths[order]
        self._leaves = np.append(0, values[order])
        self.bitmaps: list[np.ndarray] = []
        for _ in range(self.height):
            starts = run_starts(paths >> 2)
            parents = np.repeat(
                np.arange(len(starts)), np.diff(starts, append=len(paths))
            )
            bitmap = np.zeros((len(starts) + 1, 4), bool)
            bitmap[parents + 1, paths & 3] = True
            self.bitmaps.insert(0, bitmap)
            paths = paths[starts] >> 2
        self._quarters = [
            (np.cumsum(bitmap).reshape(-1, 4) * bitmap).T.copy()
            for bitmap in self.bitmaps
        ]

    def pair_sums(
        self, blanks: np.ndarray, price: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """For every two different rows, the sum of ``price`` over their values in all columns.

        A cell without a value counts as its row's entry in ``blanks``. The tree is walked jointly
        with itself. Where two quadrants are both blank, all their columns are priced at once.
        """
        count = self.shape[0]
        totals = np.zeros(count * count, np.int64)
        blank_widths = np.zeros((self.height + 1, count * count), np.int64)
        root = np.array([min(len(self._leaves) - 1, 1)])
        origin = np.zeros(1, np.int64)
        pending = [(0, _QuadrantPairs(root, root, origin, origin, origin))]
        while pending:
            level, visits = pending.pop()
            if level < self.height:
                below = self._descend(level, visits, blank_widths[level + 1])
                for start in range(0, len(below.column), _QUADRANT_PAIR_BATCH_SIZE):
                    share = (
                        column[start : start + _QUADRANT_PAIR_BATCH_SIZE]
                        for column in below
                    )
                    pending.append((level + 1, _QuadrantPairs._make(share)))
                continue
            upper = np.where(
                visits.upper, self._leaves[visits.upper], blanks[visits.upper_row]
            )
            lower = np.where(
                visits.lower, self._leaves[visits.lower], blanks[visits.lower_row]
            )
            np.add.at(
                totals, visits.upper_row * count + visits.lower_row, price(upper, lower)
            )
            np.add.at(
                totals, visits.lower_row * count + visits.upper_row, price(lower, upper)
            )

        both_blank = np.zeros((count, count), np.int64)
        for level, widths in enumerate(blank_widths):
            quadrant = np.arange(count) >> (self.height - level)
            both_blank += np.triu(
                widths.reshape(count, count)[np.ix_(quadrant, quadrant)], 1
            )
        sums = totals.reshape(count, count)
        sums += (both_blank + both_blank.T) * price(blanks[:, None], blanks[None, :])
        np.fill_diagonal(sums, 0)
        return sums

    def _descend(
        self, level: int, visits: _QuadrantPairs, blank_widths: np.ndarray
    ) -> _QuadrantPairs:
        """The pairs of quarters with a value. The widths of the others go to ``blank_widths``."""
        count, width = self.shape
        side = 1 << (self.height - level - 1)
        quarters = self._quarters[level]
        found = []
        for upper_half, lower_half in product((0, 1), repeat=2):
            upper_row = 2 * visits.upper_row + upper_half
            lower_row = 2 * visits.lower_row + lower_half
            has_rows = (upper_row <= lower_row) & (lower_row * side < count)
            for half in (0, 1):
                upper = quarters[2 * upper_half + half][visits.upper]
                lower = quarters[2 * lower_half + half][visits.lower]
                below = _QuadrantPairs(
                    upper, lower, upper_row, lower_row, 2 * visits.column + half
                )
                has_value = (upper | lower) > 0
                blank = np.flatnonzero(has_rows & ~has_value)
                columns = np.clip(width - below.column[blank] * side, 0, side)
                np.add.at(
                    blank_widths, upper_row[blank] * count + lower_row[blank], columns
                )
                kept = np.flatnonzero(has_rows & has_value)
                found.append([column[kept] for column in below])
        return _QuadrantPairs._make(map(np.concatenate, zip(*found)))
