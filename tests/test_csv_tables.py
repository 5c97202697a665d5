"""Tests that CSV import and export preserve all values. The edge-case strings are synthetic."""

from __future__ import annotations

import csv
import itertools

import pytest
from pyspark.errors import PySparkException

from listpanel import MissingState
from listpanel.schemas import HISTORY_COLUMNS, METRICS, PANEL_COLUMNS
from listpanel.session import settings
from listpanel.sources import csv_tables
from tests.building import RUN_DATE, parse_date, table
from tests.comparing import assert_same_rows, collect_rows

HEADER = "Add_Date,removal_date,REP_DATE,Note,Add_num,Country,Tonnage,Ent_num"


def make_edge_case_history(spark, characters):
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(characters, repeat=n)
    ]
    rows = [
        {
            "ent_num": n,
            "remarks": text,
            "country": "-0- ",
            "add_num": -(2**63),
            "rep_date": RUN_DATE,
        }
        for n, text in enumerate(texts)
    ]
    return table(spark, HISTORY_COLUMNS, rows + rows[:1])


def field_text(value) -> str:
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\n\r') else text


def test_history_csv_round_trip(spark, tmp_path):
    history = make_edge_case_history(spark, 'a ,"\\\n\t#𠮷\x00')
    csv_tables.write_csv(history, str(tmp_path / "out"))
    reloaded = csv_tables.read_history_csv(spark, str(tmp_path / "out"))
    assert reloaded.dtypes == history.dtypes
    assert_same_rows(reloaded, collect_rows(history))


def test_records_use_minimal_quoting_and_are_read_back_verbatim(spark, tmp_path):
    history = make_edge_case_history(spark, 'a ,"\\\n\r').coalesce(1)
    csv_tables.write_csv(history, str(tmp_path / "out"))
    expected = [",".join(map(field_text, row)) for row in collect_rows(history)]
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_bytes().decode() == "\n".join(
        [",".join(HISTORY_COLUMNS), *expected, ""]
    )
    records = csv_tables.read_records(spark, str(tmp_path / "out"), history.schema)
    assert_same_rows(records.select("record_text"), [(text,) for text in expected])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_import_resolves_columns_by_name_and_preserves_integer_precision(
    spark, tmp_path, line_end
):
    record = f'2024-01-31,NaN,2024-02-29,NA,{2**63 - 1}.0,"A\nB ",12.0,7'
    (tmp_path / "old.csv").write_bytes(line_end.join([HEADER, record, ""]).encode())
    history = csv_tables.read_history_csv(spark, str(tmp_path / "old.csv"))
    assert history.columns[-2:] == ["add_date", "note"]
    assert collect_rows(history) == [
        (7, "12.0", 2**63 - 1, "A\nB ", parse_date("2024-02-29"), None, RUN_DATE, None)
    ]


@pytest.mark.parametrize(
    ("record", "message"),
    [
        ("2024-01-31,,2024-01-31,,12.5,A,,7", "unreadable add_num: 12.5"),
        ("31.01.2024,,2024-01-31,,12,A,,7", "unreadable add_date"),
        ("2024-01-31,,2024-01-31,,12,A,,7,8", "does not fit the header"),
    ],
)
def test_import_fails_on_malformed_record(spark, tmp_path, record, message):
    (tmp_path / "old.csv").write_text(f"{HEADER}\n{record}\n")
    with pytest.raises(PySparkException, match=message):
        csv_tables.read_history_csv(spark, str(tmp_path / "old.csv")).collect()


def test_large_file_with_quoted_newlines_is_imported_in_parallel(spark, tmp_path):
    notes = [
        '"a",\n' * (n % 4) + "plain line\n" * (300 if n == 7 else 0) + "z"
        for n in range(200)
    ]
    records = [
        f"{RUN_DATE},,{RUN_DATE},{field_text(note)},1,A,,{n}"
        for n, note in enumerate(notes)
    ]
    (tmp_path / "old.csv").write_text("\n".join([HEADER, *records]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        history = csv_tables.read_history_csv(spark, str(tmp_path / "old.csv"))
    assert len(history.inputFiles()) > 10
    assert_same_rows(history.select("ent_num", "note"), enumerate(notes))


def test_import_fails_on_missing_file_or_required_columns(spark, tmp_path):
    with pytest.raises(MissingState):
        csv_tables.read_history_csv(spark, str(tmp_path / "old.csv"))
    (tmp_path / "old.csv").write_text("ent_num,country\n1,A\n")
    with pytest.raises(ValueError, match="lacks rep_date"):
        csv_tables.read_history_csv(spark, str(tmp_path / "old.csv"))


def test_panel_is_sorted_and_preserves_null_like_country_names(spark, tmp_path):
    countries = ["b", "NA", "", " A", 'C, "D"\nE', "F\rG\r\n", "#", "É"]
    common_fields = {
        "yrqtr": "2024Q1",
        "yrmon": "2024-01",
        **dict.fromkeys(METRICS, -1),
    }
    dates = ["2024-02-29", "2024-01-31"]
    rows = [
        {"country": name, "date": parse_date(date), **common_fields}
        for date in dates
        for name in countries
    ]
    panel = table(spark, PANEL_COLUMNS, rows)
    csv_tables.write_panel_csv(panel, str(tmp_path / "out"))
    assert_same_rows(
        csv_tables.read_panel_csv(spark, str(tmp_path / "out")), collect_rows(panel)
    )
    written_keys = []
    for part_file in sorted((tmp_path / "out").glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            written_keys += [
                (row["country"], row["date"]) for row in csv.DictReader(csv_file)
            ]
    assert written_keys == sorted(itertools.product(countries, dates))
