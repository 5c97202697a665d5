"""Best-first search over document intervals, bounded by range maxima. For use inside tasks.

No document of an interval can score more than the sum of the largest impacts that the query's
posting lists have there. An interval with a high bound is split at the document of its largest
weighted impact, that document is scored, and both halves are bounded anew. An interval is given up
once its bound cannot enter the best ``k``, so the result is exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from listpanel.llm.terms import run_starts

# A posting packs its impact and its document's place in the shard into 32 bits.
POSITION_BITS = 12
_MAX_POSITION = (1 << POSITION_BITS) - 1
_FLOOR_LOG2 = np.array(
    [max(n.bit_length() - 1, 0) for n in range((1 << POSITION_BITS) + 1)]
)

# Each step splits the better half of a query's open intervals, and at least so many.
_MIN_SPLITS = 4


class RangeMaxTable:
    """The posting lists of a shard, end to end, with a sparse table of each list's impacts.

    Level ``n`` holds the best of the ``2**n`` postings that start at each position, so two
    overlapping entries give the best of any stretch of a list. Among equals the first one wins.
    """

    def __init__(
        self, list_sizes: np.ndarray, places: np.ndarray, impacts: np.ndarray
    ) -> None:
        self.stops = np.cumsum(list_sizes)
        self.starts = self.stops - list_sizes
        keys = (
            np.repeat(np.arange(len(list_sizes)), list_sizes) << POSITION_BITS | places
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        depth = _FLOOR_LOG2[list_sizes.max(initial=0)] + 1
        self._levels = np.zeros((depth, len(self._keys)), np.uint32)
        self._levels[0, :-1] = impacts << POSITION_BITS | (_MAX_POSITION - places)
        for level in range(1, depth):
            below = self._levels[level - 1]
            reach = 1 << (level - 1)
            np.maximum(below[:-reach], below[reach:], out=self._levels[level, :-reach])

    def best(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The largest impact in each non-empty stretch of postings, and its document's place."""
        level = _FLOOR_LOG2[stop - first]
        row = level * self._levels.shape[1]
        entries = self._levels.ravel()
        packed = np.maximum(entries[row + first], entries[row + stop - (1 << level)])
        return packed >> POSITION_BITS, _MAX_POSITION - (packed & _MAX_POSITION)

    def locate(self, first: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where documents belong in the lists of some postings, if they are there, and impacts."""
        wanted = self._keys[first] & ~_MAX_POSITION | places
        at = np.searchsorted(self._keys, wanted)
        is_there = self._keys[at] == wanted
        return at, is_there, (self._levels[0, at] >> POSITION_BITS) * is_there


class TopKCollector:
    """For each query, the ``k`` best documents so far with a score above 0, ties to smaller ids."""

    def __init__(self, query_count: int, k: int) -> None:
        self._k = k
        self.queries = self.scores = self.doc_ids = np.empty(0, np.int64)
        self._bar_score = np.zeros(query_count, np.int64)
        self._bar_id = np.full(query_count, np.iinfo(np.int64).min)

    def admits(
        self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Whether such documents would be among the best."""
        bar = self._bar_score[queries]
        return (scores > bar) | ((scores == bar) & (doc_ids < self._bar_id[queries]))

    def offer(
        self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        """Take in those of some scored documents that are good enough."""
        good = self.admits(queries, scores, doc_ids)
        if not good.any():
            return
        queries = np.append(self.queries, queries[good])
        scores = np.append(self.scores, scores[good])
        doc_ids = np.append(self.doc_ids, doc_ids[good])
        order = np.lexsort((doc_ids, -scores, queries))
        ranks, _ = _group_ranks_and_sizes(queries[order])
        last = order[ranks == self._k - 1]
        kept = order[ranks < self._k]
        self._bar_score[queries[last]], self._bar_id[queries[last]] = (
            scores[last],
            doc_ids[last],
        )
        self.queries, self.scores, self.doc_ids = (
            queries[kept],
            scores[kept],
            doc_ids[kept],
        )


class _PostingRanges(NamedTuple):
    """The postings of one query term within one interval, and the term's weight."""

    first: np.ndarray
    stop: np.ndarray
    weight: np.ndarray


class _Intervals(NamedTuple):
    """Intervals from the place ``low`` on, each owning the next ``size`` stretches."""

    query: np.ndarray
    low: np.ndarray
    bound: np.ndarray
    pivot: np.ndarray
    size: np.ndarray


_Frontier = tuple[_Intervals, _PostingRanges]


def search_shard(
    table: RangeMaxTable,
    doc_ids: np.ndarray,
    queries: np.ndarray,
    lists: np.ndarray,
    weights: np.ndarray,
    best: TopKCollector,
) -> int:
    """Offer ``best`` every document of a shard that could enter it; return how many were scored.

    ``doc_ids`` ascend with the places. Each query term has its query, the number of its posting
    list and its weight, and the terms of a query lie together.
    """
    whole = _PostingRanges(table.starts[lists], table.stops[lists], weights)
    everyone = np.arange(queries.max(initial=0) + 1)
    waiting = _build_bounded_intervals(
        table, everyone, np.zeros_like(everyone), queries, whole
    )
    scored = 0
    while True:
        intervals, _ = waiting
        is_alive = best.admits(intervals.query, intervals.bound, doc_ids[intervals.low])
        if not is_alive.any():
            return scored
        is_next = _pick_intervals_to_split(intervals, is_alive)
        split, stretches = _filter_frontier(waiting, is_next)
        owners = np.repeat(np.arange(len(split.size)), split.size)
        at, is_there, impacts = table.locate(stretches.first, split.pivot[owners])
        scores = np.add.reduceat(
            impacts * stretches.weight, np.cumsum(split.size) - split.size
        )
        best.offer(split.query, scores, doc_ids[split.pivot])
        scored += len(scores)
        before = stretches._replace(stop=at)
        after = stretches._replace(first=at + is_there)
        waiting = _concat_frontiers(
            _filter_frontier(waiting, is_alive & ~is_next),
            _build_bounded_intervals(table, split.query, split.low, owners, before),
            _build_bounded_intervals(
                table, split.query, split.pivot + 1, owners, after
            ),
        )


def _build_bounded_intervals(
    table: RangeMaxTable,
    query: np.ndarray,
    low: np.ndarray,
    owners: np.ndarray,
    found: _PostingRanges,
) -> _Frontier:
    """Those of some intervals that hold a posting, each with its bound and where to split it."""
    filled = np.flatnonzero(found.stop > found.first)
    owners = owners[filled]
    stretches = _PostingRanges._make(column[filled] for column in found)
    starts = run_starts(owners)
    impacts, places = table.best(stretches.first, stretches.stop)
    gains = impacts * stretches.weight
    pivots = (
        np.maximum.reduceat(gains & ~_MAX_POSITION | places, starts) & _MAX_POSITION
    )
    kept = owners[starts]
    sizes = np.diff(starts, append=len(owners))
    bounds = np.add.reduceat(gains, starts)
    return _Intervals(query[kept], low[kept], bounds, pivots, sizes), stretches


def _pick_intervals_to_split(intervals: _Intervals, is_alive: np.ndarray) -> np.ndarray:
    alive = np.flatnonzero(is_alive)
    order = alive[np.lexsort((-intervals.bound[alive], intervals.query[alive]))]
    ranks, totals = _group_ranks_and_sizes(intervals.query[order])
    is_next = np.zeros_like(is_alive)
    is_next[order[ranks < np.maximum(totals // 2, _MIN_SPLITS)]] = True
    return is_next


def _group_ranks_and_sizes(ordered_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each member's position in its group, and the size of that group."""
    starts = run_starts(ordered_groups)
    sizes = np.diff(starts, append=len(ordered_groups))
    return np.arange(len(ordered_groups)) - np.repeat(starts, sizes), np.repeat(
        sizes, sizes
    )


def _filter_frontier(waiting: _Frontier, is_chosen: np.ndarray) -> _Frontier:
    intervals, stretches = waiting
    rows = np.flatnonzero(is_chosen)
    entries = np.flatnonzero(np.repeat(is_chosen, intervals.size))
    return (
        _Intervals._make(column[rows] for column in intervals),
        _PostingRanges._make(column[entries] for column in stretches),
    )


def _concat_frontiers(*parts: _Frontier) -> _Frontier:
    intervals, stretches = zip(*parts)
    return (
        _Intervals._make(map(np.concatenate, zip(*intervals))),
        _PostingRanges._make(map(np.concatenate, zip(*stretches))),
    )
