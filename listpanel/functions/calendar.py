"""Bitmap-encoded sets of run dates or panel dates.

Consecutive downloads are nearly identical. Instead of one row per record and date, the operators
keep one row per record with a bit set for each date on which it is present. Bitmaps are merged
with ``bit_or``, which Spark partially aggregates before the shuffle, so a key with billions of rows
shuffles only one row per input partition, and temporal queries become bitwise operations.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    expr,
    get,
    greatest,
    length,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    when,
)

# Dates per BIGINT word. The top bits are left unset so that arithmetic on a word cannot overflow.
_WORD_BITS = 62


def _shift_left(value: int, num_bits: Column) -> Column:
    return call_function("shiftleft", expr(f"{value}L"), num_bits)


class Calendar:
    """A sorted list of distinct dates, indexed by zero-based position.

    A calendar has at most one entry per day regardless of data volume, so it can be inlined in a
    query plan. Expanding rows into a date grid therefore needs no join or shuffle.
    """

    def __init__(self, dates: Iterable[datetime.date]) -> None:
        self.dates = tuple(sorted(set(dates)))
        self._word_starts = range(0, max(len(self.dates), 1), _WORD_BITS)

    @classmethod
    def of(cls, df: DataFrame, col_name: str) -> Calendar:
        """Build a calendar from the distinct dates in a column. Triggers one Spark job."""
        date_rows = df.select(col_name).distinct().collect()
        return cls(day for (day,) in date_rows if day is not None)

    @classmethod
    def parse(cls, iso_dates: Iterable[str]) -> Calendar:
        """Build a calendar from ISO date strings; the inverse of :attr:`labels`."""
        return cls(map(datetime.date.fromisoformat, iso_dates))

    def __len__(self) -> int:
        return len(self.dates)

    def __getitem__(self, positions: slice) -> Calendar:
        return Calendar(self.dates[positions])

    @property
    def labels(self) -> list[str]:
        """The dates as ISO strings."""
        return [day.isoformat() for day in self.dates]

    @cached_property
    def array(self) -> Column:
        """The dates as an array literal."""
        return expr(f"CAST(array({', '.join(self._literals)}) AS ARRAY<DATE>)")

    @property
    def _literals(self) -> list[str]:
        return [f"DATE'{label}'" for label in self.labels]

    def each(self, date_col: str = "date") -> Column:
        """Explode each row into one row per date, with columns ``position`` and ``date_col``."""
        return posexplode(self.array).alias("position", date_col)

    def contains(self, col_name: str) -> Column:
        """Check whether a date column's value is in the calendar. Supports predicate pushdown."""
        return expr(
            f"{col_name} IN ({', '.join(self._literals)})" if self.dates else "false"
        )

    def date_at(self, position: Column | int) -> Column:
        """Return the date at a position, or null if the position is out of range."""
        return get(self.array, position)

    def position(self, date_expr: str) -> Column:
        """Return the position of the first date on or after ``date_expr``.

        ``date_expr`` is a column name or SQL expression. If it is null or after the last date, the
        result is the length of the calendar.
        """
        cases = [
            f"WHEN {date_expr} <= {date} THEN {i}"
            for i, date in enumerate(self._literals)
        ]
        return expr(f"CASE {' '.join(cases)} ELSE {len(self)} END" if cases else "0")

    def everything(self) -> DateSet:
        """Return the set of all dates in the calendar."""
        bit_counts = (min(len(self) - start, _WORD_BITS) for start in self._word_starts)
        return DateSet([expr(f"{(1 << bit_count) - 1}L") for bit_count in bit_counts])

    def only(self, position: Column) -> DateSet:
        """Return the singleton set for an in-range position, or the empty set for null."""
        return DateSet(
            [
                when(
                    position.between(start, start + _WORD_BITS - 1),
                    _shift_left(1, position - start),
                ).otherwise(0)
                for start in self._word_starts
            ]
        )

    def since(self, position: Column) -> DateSet:
        """Return the set of dates at or after a position, or the empty set for null."""
        words = [
            when(
                position < start + _WORD_BITS,
                _shift_left(-1, greatest(position - start, lit(0))),
            ).otherwise(0)
            for start in self._word_starts
        ]
        return DateSet(words) & self.everything()

    def unpack(self, packed: Column | str) -> DateSet:
        """Decode a bitmap column produced by :meth:`DateSet.pack`."""
        column = col(packed) if isinstance(packed, str) else packed
        num_words = len(self._word_starts)
        return DateSet(
            [column] if num_words == 1 else [column[i] for i in range(num_words)]
        )

    def take_over(self, packed: Column | str, source_calendar: Calendar) -> DateSet:
        """Reindex a bitmap from ``source_calendar``, which has a subset of these dates."""
        source_set = source_calendar.unpack(packed)
        zero = lit(0).cast("long")
        if self.dates[: len(source_calendar)] == source_calendar.dates:
            num_padding_words = len(self._word_starts) - len(source_set.words)
            return DateSet([*source_set.words, *[zero] * num_padding_words])
        words = [zero] * len(self._word_starts)
        for position, day in enumerate(source_calendar.dates):
            word_index, bit_index = divmod(self.dates.index(day), _WORD_BITS)
            bit_mask = when(source_set.has(lit(position)), 1 << bit_index).otherwise(
                zero
            )
            words[word_index] = words[word_index].bitwiseOR(bit_mask)
        return DateSet(words)

    def close_gap(self, packed: Column | str, source_calendar: Calendar) -> DateSet:
        """Reindex a bitmap from ``source_calendar``, dropping its one extra date."""
        (removed_position,) = (
            position
            for position, day in enumerate(source_calendar.dates)
            if day not in self.dates
        )
        source_set = source_calendar.unpack(packed)
        tail_mask = source_calendar.since(lit(removed_position))
        reindexed = (source_set - tail_mask) | (source_set.shifted_back() & tail_mask)
        return DateSet(reindexed.words[: len(self._word_starts)])


@dataclass(frozen=True)
class DateSet:
    """A bitmap expression for a subset of a calendar. Supports ``&``, ``|`` and ``-``."""

    words: Sequence[Column]

    def __and__(self, other: DateSet) -> DateSet:
        return DateSet(
            [a.bitwiseAND(b) for a, b in zip(self.words, other.words, strict=True)]
        )

    def __or__(self, other: DateSet) -> DateSet:
        return DateSet(
            [a.bitwiseOR(b) for a, b in zip(self.words, other.words, strict=True)]
        )

    def __sub__(self, other: DateSet) -> DateSet:
        return self & DateSet([bitwise_not(word) for word in other.words])

    def pack(self) -> Column:
        """Encode the set as one column: a BIGINT, or an array of BIGINTs for a long calendar."""
        return self.words[0] if len(self.words) == 1 else F.array(*self.words)

    def union_agg(self, condition: Column | None = None) -> Column:
        """Aggregate a group's sets into a packed union, optionally filtered by ``condition``."""
        words = self.words
        if condition is not None:
            words = [when(condition, word) for word in words]
        return DateSet([coalesce(bit_or(word), lit(0)) for word in words]).pack()

    def shifted(self) -> DateSet:
        """Shift all members one position later. The result may extend past the calendar's end."""
        words = [
            shiftleft(word, 1).bitwiseAND((1 << _WORD_BITS) - 1) for word in self.words
        ]
        for i, prev_word in enumerate(self.words[:-1], start=1):
            words[i] = words[i].bitwiseOR(shiftright(prev_word, _WORD_BITS - 1))
        return DateSet(words)

    def shifted_back(self) -> DateSet:
        """Shift all members one position earlier."""
        words = [shiftright(word, 1) for word in self.words]
        for i, next_word in enumerate(self.words[1:]):
            words[i] = words[i].bitwiseOR(
                shiftleft(next_word.bitwiseAND(1), _WORD_BITS - 1)
            )
        return DateSet(words)

    def has(self, position: Column) -> Column:
        """Check whether the date at a position is in the set. False if it is out of range."""
        is_member = lit(False)
        for i, word in enumerate(self.words):
            bit_index = position - i * _WORD_BITS
            in_word = bit_index.between(0, _WORD_BITS - 1)
            is_member = when(in_word, bit_get(word, bit_index) == 1).otherwise(
                is_member
            )
        return is_member

    def any(self) -> Column:
        """Check whether the set is non-empty."""
        return reduce(or_, (word != 0 for word in self.words))

    def size(self) -> Column:
        """Return the number of dates in the set."""
        return reduce(add, (F.bit_count(word) for word in self.words))

    def first(self) -> Column:
        """Return the position of the earliest date, or null if the set is empty."""
        lowest_set_bits = [
            when(
                word != 0, F.bit_count(word.bitwiseXOR(word - 1)) + (i * _WORD_BITS - 1)
            )
            for i, word in enumerate(self.words)
        ]
        return coalesce(*lowest_set_bits)

    def last(self) -> Column:
        """Return the position of the latest date, or null if the set is empty."""
        highest_set_bits = [
            when(word != 0, length(F.bin(word)) + (i * _WORD_BITS - 1))
            for i, word in enumerate(self.words)
        ]
        return coalesce(*reversed(highest_set_bits))
