"""Tests for reading CSV deliveries. All data, including malformed records, is synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql.functions import size

from listpanel import Delivery, DeliveryRefused, build_snapshots, merge_snapshot
from listpanel.functions.records import field_value, with_fields
from listpanel.operators.records import bad_records, validate_deliveries
from listpanel.session import settings
from listpanel.sources.deliveries import find_deliveries, restore_deliveries
from tests.building import RUN_DATE, make_df, write_delivery
from tests.comparing import assert_same_rows, collect_rows

FILES = {
    "sdn.csv": (
        b'1,"ACME ""ONE"", LTD",-0- ,P1,,,,,,,,\r\n'
        b"2,NO ADDRESS,-0- ,P1\r\n"
        b'3,SHIP,vessel,P2,,,,"1,200",900,,,\r\n'
        b"4,N/A,-0- ,P2,,,,,,,,\r\n\x1a"
    ),
    "add.csv": (
        b'1,10,"1 Main St\nUnit B",-0- ,Arcadia,-0- \r\n'
        b" 1 ,11, c\\o Side St,-0- ,Borduria,-0- \r\n\r\n"
        b'3,12,-0- ,-0- ,"NA",-0- \r\n'
        b"9,13,Orphan Rd,-0- ,Arcadia,-0- \r\n\x1a"
    ),
    "alt.csv": b"1,20,aka,ACME,-0- \r\n1,21,fka,OLD ACME,-0- \r\n9,22,aka,ORPHAN,-0- \r\n\x1a",
    "sdn_comments.csv": b"1,more text\r\n9,orphan text\r\n8,unmatched\r\n\x1a",
    "cons_prim.csv": b"1,ACME,-0- ,P3,,,,,,,,\r\n\x1a",
    "cons_add.csv": b"1,30,1 Main St,-0- ,Arcadia,-0- \r\n\x1a",
}
COLUMNS = (
    "program_cat ent_num sdn_name tonnage address country alt_num remarks_cont".split()
)
SNAPSHOT = [
    *(
        ("SDN", 1, 'ACME "ONE", LTD', None, *address, alias, "more text")
        for address in [("1 Main St\nUnit B", "Arcadia"), (" c\\o Side St", "Borduria")]
        for alias in (20, 21)
    ),
    ("SDN", 2, "NO ADDRESS", None, None, None, None, None),
    ("SDN", 3, "SHIP", "1,200", "-0- ", None, None, None),
    ("SDN", 9, None, None, None, None, 22, "orphan text"),
    ("NSDN", 1, "ACME", None, "1 Main St", "Arcadia", None, None),
]


def test_builds_snapshot_from_delivery_files(spark, tmp_path):
    snapshot = build_snapshots(
        Delivery(spark, write_delivery(tmp_path, FILES), RUN_DATE).read()
    )
    assert_same_rows(snapshot.select(*COLUMNS), SNAPSHOT)
    assert (
        collect_rows(merge_snapshot(None, snapshot, RUN_DATE), "ent_num", "rep_date")
        == [(1, RUN_DATE)] * 5
    )


@pytest.mark.parametrize(
    "converted",
    [
        pytest.param(dict.fromkeys(FILES, -1), id="all files"),
        pytest.param(
            {"add.csv": -1, "cons_prim.csv": -1, "alt.csv": 1}, id="some records"
        ),
    ],
)
def test_line_endings_do_not_affect_rows_or_validation(spark, tmp_path, converted):
    files = {
        name: FILES[name].replace(b"\r\n", b"\n", converted.get(name, 0))
        for name in FILES
    }
    delivery = Delivery(spark, write_delivery(tmp_path, files), RUN_DATE)
    contents = delivery.load()
    assert (contents.kept_records, contents.bad_records) == (15, 0)
    assert_same_rows(build_snapshots(contents.feeds).select(*COLUMNS), SNAPSHOT)
    validation_results = validate_deliveries(delivery.records())
    assert validation_results.selectExpr("bool_and(accepted)", "sum(kept)").first() == (
        True,
        15,
    )


@pytest.mark.parametrize(
    ("content", "remarks"),
    [
        pytest.param(b'5,"a, b"\n\x1a', ["a, b"], id="one LF record"),
        pytest.param(b'5,"a\r\nb"\r\n6,c\r\n', ["a\r\nb", "c"], id="quoted CR LF"),
        pytest.param(
            b"\r\n" * 40_000 + b"5,a\n6,b\r\n", ["a", "b"], id="LF far from the start"
        ),
        pytest.param(
            b'5,2" a\n6,"b\n7,c\n8,"d"\n', ['2" a', '"b', "c", "d"], id="stray quotes"
        ),
    ],
)
def test_detects_record_boundaries_automatically(spark, tmp_path, content, remarks):
    delivery = Delivery(
        spark, write_delivery(tmp_path, {"sdn_comments.csv": content}), RUN_DATE
    )
    assert_same_rows(delivery.read().comments.select("remarks_cont"), zip(remarks))


def test_find_deliveries_returns_only_date_named_directories(spark, tmp_path):
    for name in [
        "2024-02-29",
        "run_date=2024-01-31",
        "2024-03-31.partial",
        "2024-02-30",
        "notes",
    ]:
        (tmp_path / name).mkdir()
    (tmp_path / "2024-04-30").touch()
    deliveries = find_deliveries(spark, str(tmp_path))
    assert [str(delivery.run_date) for delivery in deliveries] == [
        "2024-01-31",
        "2024-02-29",
    ]


@pytest.mark.parametrize("texts", [["\ufeff1,A", "2,B"], ["2,B", "\ufeff1,A"]])
def test_record_with_bom_is_rejected_regardless_of_row_position(spark, tmp_path, texts):
    valid_records = Delivery(
        spark, write_delivery(tmp_path / "sound", {"sdn.csv": None}), RUN_DATE
    ).records()
    sdn_rows = [(n, RUN_DATE, "sdn.csv", text) for n, text in enumerate(texts)]
    records = (
        make_df(spark, valid_records.schema.toDDL(), sdn_rows)
        .coalesce(1)
        .union(valid_records)
    )
    assert collect_rows(bad_records(records), "reason") == [("bad_ent_num",)]
    (delivery,) = restore_deliveries(records, str(tmp_path / "landing"))
    with pytest.raises(DeliveryRefused, match=r"1 in entities \(bad_ent_num\)"):
        delivery.read()


def test_file_with_quoted_newlines_is_split_across_tasks(spark, tmp_path):
    expected = [(n, f'line\n{n},"more"\n\x00') for n in range(300)]
    escaped = [(n, text.replace('"', '""')) for n, text in expected]
    records = "".join(f'{n},"{text}"\r\n' for n, text in escaped).encode()
    delivery = Delivery(
        spark, write_delivery(tmp_path, {"sdn_comments.csv": records}), RUN_DATE
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        comments = delivery.read().comments
    assert len(comments.inputFiles()) > 5
    assert_same_rows(comments.select("ent_num", "remarks_cont"), expected)


@pytest.mark.parametrize(
    ("name", "content", "message"),
    [
        ("cons_alt.csv", None, "missing or empty: consolidated/cons_alt.csv"),
        ("sdn.csv", b"", "missing or empty: sdn.csv"),
        ("sdn.csv", b"No. 5,NAME", r"1 in entities \(bad_ent_num\)"),
        ("add.csv", b"5,1.0\r\n5,-1", r"2 in addresses \(bad_number\)"),
        (
            "sdn_comments.csv",
            b'5,"a"\n6,"b",c\n',
            r"1 in comments \(too_many_fields\)$",
        ),
        pytest.param(
            "sdn.csv", b"," * 21_000, r"1 in entities \(too_many_fields\)$", id="wide"
        ),
        (
            "sdn_comments.csv",
            b'5,"\n",c\r\nx,y',
            r"2 in \w+ \(bad_ent_num, too_many_fields\)$",
        ),
        ("cons_comments.csv", b"5,,", r"1 in comments \(too_many_fields\)"),
    ],
)
def test_rejects_invalid_deliveries(spark, tmp_path, name, content, message):
    with pytest.raises(DeliveryRefused, match=message):
        Delivery(
            spark, write_delivery(tmp_path, {**FILES, name: content}), RUN_DATE
        ).read()


def test_field_parsing_matches_csv_module(spark):
    rng = random.Random(2)

    def make_field() -> str:
        return "".join(rng.choices('a ,""\\\n#𠮷\uffff\ufeff', k=rng.randrange(4)))

    records = [[make_field() for _ in range(rng.randint(2, 5))] for _ in range(2000)]
    records.append(["1", '",' * 50_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    df = make_df(spark, "record_text STRING", zip(buffer.getvalue().split("\r\n")[:-1]))
    parsed = with_fields(df).select(*map(field_value, range(5)), size("fields"))
    expected = [
        (*(value or None for value in (row + [""] * 3)[:5]), len(row))
        for row in records
    ]
    assert_same_rows(parsed, expected)
