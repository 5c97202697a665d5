"""Tests for CSV record boundary detection. All files, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import DataFrameWriter

from listpanel.session import settings
from listpanel.sources.csv_records import CR_LF, LF, read_csv_records, sniff_line_end
from tests.comparing import assert_same_rows, plan_of


@pytest.fixture
def records_in(spark, tmp_path):
    """Return a function that writes texts as part files and reads them in 400-byte splits."""

    def write_and_read(texts, **options):
        for n, text in enumerate(texts):
            (tmp_path / f"{n}.csv").write_bytes(text.encode())
        split_config = {"maxPartitionBytes": "400", "openCostInBytes": "0"}
        with settings(
            spark,
            {f"spark.sql.files.{name}": size for name, size in split_config.items()},
        ):
            return read_csv_records(spark, str(tmp_path), **options)

    return write_and_read


def with_line_numbers(records: list[str]) -> list[tuple[str, int]]:
    return list(
        zip(records, accumulate((text.count(LF) + 1 for text in records), initial=0))
    )


def ends_inside_quotes(line: str, inside: bool) -> bool | None:
    """Return whether a line ends inside quotes, or None if it cannot continue a quoted field."""
    in_continued_field = inside
    at_field_start = not inside
    pos = 0
    while pos < len(line):
        if inside and line.startswith('""', pos):
            pos += 1
        elif inside and line[pos] == '"':
            if in_continued_field and line[pos + 1 : pos + 2] not in ("", ","):
                return None
            inside = in_continued_field = False
        elif not inside:
            inside = at_field_start and line[pos] == '"'
            at_field_start = line[pos] == ","
        pos += 1
    return inside


def reference_split_records(lines: list[str]) -> list[str]:
    records, pending = [], []
    for line in lines:
        if pending and ends_inside_quotes(line, inside=True) is None:
            records, pending = records + pending, []
        has_open_quote = ends_inside_quotes(line, inside=bool(pending))
        pending.append(line)
        if not has_open_quote:
            records = [*records, "\n".join(pending)]
            pending = []
    return records + pending


def test_well_formed_records_round_trip(records_in):
    rng = random.Random(3)

    def make_record() -> str:
        buffer = io.StringIO()
        fields = [
            "".join(rng.choices('a,""\n\né', k=rng.randrange(6))) for _ in range(3)
        ]
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix(CR_LF)

    multi_split_record = '1,"' + "plain\r\n" * 300 + '",x'
    files = [
        [make_record() for _ in range(200)],
        [multi_split_record, make_record(), multi_split_record],
        ["a"],
    ]
    texts = ["".join(text + rng.choice([LF, CR_LF]) for text in file) for file in files]
    assert_same_rows(
        records_in(texts), [row for file in files for row in with_line_numbers(file)]
    )


def test_split_reads_match_sequential_reader_on_malformed_input(records_in):
    rng = random.Random(4)
    files = [
        ["".join(rng.choices('a,,""', k=rng.randrange(6))) for _ in range(size)]
        for size in (2_000, 500, 3, 1)
    ]
    expected = [
        row
        for lines in files
        for row in with_line_numbers(reference_split_records(lines))
    ]
    assert_same_rows(records_in(LF.join([*lines, ""]) for lines in files), expected)


def test_unbalanced_quote_does_not_affect_other_records(records_in):
    unquoted = [f"{n},plain" for n in range(150)]
    files = [
        ['1,5" pipe', *unquoted[:9], '2,6",x', '3,"two\nlines"'],
        ['1,"unclosed', *unquoted[:90], '2,"next, quoted"', '3,"two\nlines"'],
        ['1,"unclosed', *unquoted[:9], '2,"two\nlines"'],
        ['1,"never closed', *unquoted[:9]],
        ['1,"closed too late', *unquoted, '2,6",x'],
    ]
    result = records_in(map(LF.join, files), max_record_lines=100)
    assert_same_rows(result, [row for file in files for row in with_line_numbers(file)])


def test_deduplicates_headers_but_preserves_duplicate_records(records_in):
    headers = ["a,b", 'a,"b, c"', '"a\nb",c', '"unclosed', ""]
    files = [[header, *["a,b", "", '1,"two\nlines"'] * 40] for header in headers] * 2
    texts = [
        line_end.join([*file, ""])
        for file, line_end in zip(files, [LF, CR_LF] * len(headers))
    ]
    records = [row for file in files for row in with_line_numbers(file)[1:]]
    result = records_in([*texts, ""], distinct_headers=True)
    assert_same_rows(result, [*((header, 0) for header in headers), *records])


def test_quote_state_window_is_computed_once(records_in, monkeypatch):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    records_in(['1,"two\nlines"\n'])
    split_window_pattern = re.compile(
        r"windowspecdefinition\(file#\w+, split#\w+, line"
    )
    assert len([plan for plan in plans if split_window_pattern.search(plan)]) == 1


@pytest.mark.parametrize(
    ("parts", "line_end"),
    [
        ([b'1,"a\nb\nc"\r\n2,d\r\n'], CR_LF),
        ([b'1,"a\r\nb\r\nc"\n2,d\n'], LF),
        ([b"1,a\r\n", b"2,b\n"], LF),
        ([b"\x1a"], CR_LF),
        pytest.param([b"x" * 100_000 + b"\n"], LF, id="long first record"),
    ],
)
def test_sniff_line_end_ignores_quoted_newlines(spark, tmp_path, parts, line_end):
    (tmp_path / "_notes").write_bytes(b"not data\n")
    for n, content in enumerate(parts):
        (tmp_path / f"{n}.csv").write_bytes(content)
    assert sniff_line_end(spark, str(tmp_path)) == line_end
