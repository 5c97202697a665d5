"""Parallel record boundary detection for CSV files of any size, with LF or CRLF line endings.

A file can be split across tasks at any line feed, including one inside a quoted field. Each line is
therefore treated as a transition in a two-state machine: it maps a start state (outside or inside a
quoted field) to an end state. Composing the transitions within each split and then across each file
gives every line's actual start state without any task reading beyond its own split.

A quote opens a field only at the start of that field. The field spans multiple lines only if its
closing quote directly precedes a comma or line ending, so a stray quote affects only its own record.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from listpanel.sources.paths import SharedPath
from listpanel.sources.scratch import materialize, materialize_counted

LF, CR_LF = "\n", "\r\n"

# Quotes left open for more lines than this are treated as stray. Limits what a task reassembles.
MAX_RECORD_LINES = 100_000

_HEAD_BYTES = 1 << 16
_MAX_PARTS_INSPECTED = 16

# At about 50 bytes per split, this caps the broadcast at 100 MB and covers about 250 TB of text.
_MAX_BROADCAST_SPLITS = 2_000_000

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)
_OPENS_QUOTE_PATTERN = rf"\A{_UNCLOSED_QUOTE_PATTERN}"
_STAYS_IN_QUOTE_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|",{_UNCLOSED_QUOTE_PATTERN})'
_INVALID_CONTINUATION_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"(?!,|\r?\z)'

_RECORD_TEXT_EXPR = (
    r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS record_text"
)

_SPLIT_KEY = ["file", "split"]
_OUTSIDE, _INSIDE = 0, 1


def sniff_line_end(spark: SparkSession, path: str) -> str:
    """Return CRLF if the first records of a file or its part files all use it, otherwise LF."""
    for part in SharedPath(spark, path).data_files(at_most=_MAX_PARTS_INSPECTED):
        head = part.read_head(_HEAD_BYTES)
        line_endings = set(re.findall(rb'"[^"]*"?|(\r?\n)', head)) - {b""}
        if LF.encode() in line_endings or (
            not line_endings and len(head) == _HEAD_BYTES
        ):
            return LF
    return CR_LF


def read_csv_records(
    spark: SparkSession,
    path: str,
    max_record_lines: int = MAX_RECORD_LINES,
    *,
    distinct_headers: bool = False,
) -> DataFrame:
    """Return each LF- or CRLF-terminated ``record_text`` with its starting ``line`` in the file.

    Line numbers are zero-based. Lines are materialized once because another scan might use different
    split boundaries. Only lines of multiline records are then shuffled, provided their positions can
    be broadcast. With ``distinct_headers``, identical first records are deduplicated across files.
    """
    lines = materialize(_read_lines(spark, path))
    transitions = materialize(_steps(lines))
    splits, split_count = materialize_counted(_resolve_split_states(lines, transitions))
    first_lines = splits.filter("split = 0").selectExpr(
        "file", "0L AS number", "0L AS first"
    )
    if split_count <= _MAX_BROADCAST_SPLITS:
        splits = broadcast(splits)
    multiline_index = _find_multiline_record_lines(
        transitions.join(splits, _SPLIT_KEY), max_record_lines
    )
    if distinct_headers:
        # Process headers together with the multiline records to avoid a separate scan.
        multiline_index = multiline_index.filter("number > 0").unionByName(first_lines)
    return _reassemble_records(
        lines, splits, materialize(multiline_index), distinct_headers
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its position and its end state for each possible start state."""

    def matches(pattern: str, default_if_no_quotes: bool) -> Column:
        value = col("value")
        return when(value.contains('"'), value.rlike(pattern)).otherwise(
            default_if_no_quotes
        )

    stays_in_quote = matches(_STAYS_IN_QUOTE_PATTERN, True).cast("int")
    from_inside = when(col("starts_anew"), col("from_outside")).otherwise(
        stays_in_quote
    )
    return (
        spark.read.text(path, lineSep=LF)
        .select(
            xxhash64("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            matches(_OPENS_QUOTE_PATTERN, False).cast("int").alias("from_outside"),
            matches(_INVALID_CONTINUATION_PATTERN, False).alias("starts_anew"),
            "value",
        )
        .withColumn("from_inside", from_inside)
    )


def _compose_state_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the states ``before`` and ``after`` each transition, indexed by the initial state.

    A transition preserves, toggles or resets the state. The current state is therefore the latest
    reset value (or the initial state if there is none), flipped once for each toggle since then.
    """
    outside = col("from_outside")
    inside = col("from_inside")
    toggles = col("swaps")
    last_reset = last(
        when(outside == inside, outside + toggles), ignorenulls=True
    ).over(window)
    start_states = [lit(_OUTSIDE), lit(_INSIDE)]
    after = array(
        *(
            ((coalesce(last_reset, start) + toggles) % 2).cast("int")
            for start in start_states
        )
    )
    return (
        transitions.withColumn("swaps", count_if(outside > inside).over(window))
        .withColumn("after", after)
        .withColumn("before", coalesce(lag("after").over(window), array(*start_states)))
    )


def _steps(lines: DataFrame) -> DataFrame:
    """Compose transitions per split for lines that can change the state, dropping their text.

    For each start state, ``opened_at`` is the most recent line that began an unterminated record.
    Returns only transitions that may end a multiline record, plus the last one in each split.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")

    def last_opening_line(start: int) -> Column:
        starts_record = (col("before")[start] == _OUTSIDE) | col("starts_anew")
        return F.max(
            when(starts_record & (col("after")[start] == _INSIDE), col("line"))
        )

    transitions = _compose_state_transitions(
        lines.filter("from_outside >= from_inside").drop("value"), split_window
    )
    opening_lines = (
        last_opening_line(start).over(split_window) for start in (_OUTSIDE, _INSIDE)
    )
    is_last = isnull(lead("line").over(split_window))
    closes_quote = [
        col("before")[start] > col("after")[start] for start in (_OUTSIDE, _INSIDE)
    ]
    return (
        transitions.withColumns(
            {"opened_at": array(*opening_lines), "is_last": is_last}
        )
        .filter(
            col("is_last")
            | (closes_quote[_OUTSIDE] | closes_quote[_INSIDE]) & ~col("starts_anew")
        )
        .drop("is_last")
    )


def _resolve_split_states(lines: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return each split's ``start`` state and the first line of any record that continues into it.

    Adding ``offset`` to a ``line`` gives its line number within the file.
    """
    split_transitions = transitions.groupBy(*_SPLIT_KEY).agg(
        max_by(col("after")[_OUTSIDE], "line").alias("from_outside"),
        max_by(col("after")[_INSIDE], "line").alias("from_inside"),
        max_by("opened_at", "line").alias("opened_at"),
    )
    sizes = lines.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"), F.max("line").alias("last")
    )
    splits = sizes.join(split_transitions, _SPLIT_KEY, "left")
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _compose_state_transitions(
            splits.fillna({"from_outside": _OUTSIDE, "from_inside": _INSIDE}),
            file_window,
        )
        .withColumn("start", col("before")[_OUTSIDE])
        .withColumn("offset", F.sum("lines").over(file_window) - col("last") - 1)
        .withColumn(
            "opened_earlier",
            F.max(expr("opened_at[start] + offset")).over(preceding_window),
        )
        .select(*_SPLIT_KEY, "start", "offset", "opened_earlier")
    )


def _find_multiline_record_lines(
    transitions: DataFrame, max_record_lines: int
) -> DataFrame:
    """Map each line ``number`` in a multiline record to the record's ``first`` line number."""
    return (
        transitions.filter("before[start] > after[start] AND NOT starts_anew")
        .selectExpr(
            "file",
            "coalesce(opened_at[start] + offset, opened_earlier) AS first",
            "line + offset AS last",
        )
        .filter(col("last") - col("first") < max_record_lines)
        .selectExpr("file", "explode(sequence(first, last)) AS number", "first")
    )


def _reassemble_records(
    lines: DataFrame,
    splits: DataFrame,
    multiline_index: DataFrame,
    distinct_headers: bool,
) -> DataFrame:
    """Reassemble multiline records and union them with the single-line records.

    A line that ends outside quotes and cannot continue a field is always a complete record.
    """
    lines = lines.join(splits, _SPLIT_KEY).withColumn(
        "number", col("line") + col("offset")
    )
    is_standalone = col("starts_anew") & (col("from_outside") == _OUTSIDE)
    if distinct_headers:
        is_standalone &= col("number") > 0
    candidates = lines.filter(~is_standalone)
    join_keys = ["file", "number"]
    single_line = lines.filter(is_standalone).unionByName(
        candidates.join(multiline_index, join_keys, "left_anti")
    )
    ordered_lines = sort_array(collect_list(struct("number", "value")))["value"]
    reassembled = candidates.join(multiline_index, join_keys).groupBy("file", "first")
    reassembled = reassembled.agg(array_join(ordered_lines, LF).alias("value"))
    reassembled = reassembled.selectExpr(_RECORD_TEXT_EXPR, "first AS line")
    if distinct_headers:
        reassembled = materialize(reassembled)
        reassembled = reassembled.filter("line > 0").union(
            reassembled.filter("line = 0").distinct()
        )
    return single_line.selectExpr(_RECORD_TEXT_EXPR, "number AS line").union(
        reassembled
    )
