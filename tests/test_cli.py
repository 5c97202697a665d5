"""End-to-end CLI tests, from importing a legacy CSV history to querying a time series."""

from __future__ import annotations

import json
from pathlib import Path

from listpanel.cli import main
from listpanel.plans.catalog import QUERIES
from listpanel.plans.definitions import get_sql_definition
from listpanel.streaming.alerts import ALERTS_TABLE
from tests.building import write_delivery, write_listing_delivery
from tests.comparing import assert_matches_sql, collect_rows

LEGACY_HISTORY_CSV = (
    "Ent_num,Country,Rep_date,removal_date,add_date\n1,Arcadia,2024-01-31,,2024-01-31\n"
)


def test_imports_and_refreshes_legacy_history(spark, store, tmp_path, capsys):
    (tmp_path / "old.csv").write_text(LEGACY_HISTORY_CSV)
    feed_dir = write_listing_delivery(tmp_path / "feeds", {2: "Arcadia", 3: "Arcadia"})
    assert main(["init", store.root, "--csv", str(tmp_path / "old.csv")]) == 0
    assert main(["refresh", feed_dir, store.root, "2024-02-29"]) == 0
    capsys.readouterr()

    assert main(["status", store.root]) == 0
    status = json.loads(capsys.readouterr().out)
    assert status["merged_through"] == "2024-02-29"
    assert sorted(status["tables"]) == ["history", "history_csv", "panel_csv"]

    assert main(["series", store.root, "Arcadia", "--metric", "additions"]) == 0
    assert "|2024-02-29|2" in capsys.readouterr().out
    assert main(["series", store.root, "Atlantis"]) == 1
    assert "the panel has: Arcadia" in capsys.readouterr().err

    assert main(["export", store.root, "--to", str(tmp_path / "public")]) == 0
    assert main(["export", store.root, "--to", str(tmp_path / "public")]) == 1
    for name, header in [
        ("panel", "Country,Date,yrqtr,"),
        ("history", "Ent_num,SDN_name,"),
    ]:
        assert (
            next((tmp_path / "public" / name).glob("*.csv"))
            .read_text()
            .startswith(header)
        )
    assert main(["expired", store.root, "--keep", "1"]) == 0
    assert capsys.readouterr().out.count("/00000001-") == 2


def test_intake_merges_monthly_delivery_and_publishes_outputs(
    spark, store, tmp_path, capsys
):
    (tmp_path / "old.csv").write_text(LEGACY_HISTORY_CSV)
    write_listing_delivery(tmp_path / "landing" / "2024-02-29", {2: "Dovia"})
    publish_paths = [
        str(tmp_path / "public" / name) for name in ("history", "panel.csv")
    ]
    assert main(["init", store.root, "--csv", str(tmp_path / "old.csv")]) == 0
    assert main(["publish", store.root, *publish_paths]) == 0
    options = ["--publish", *publish_paths, "--keep", "1"]
    assert main(["intake", str(tmp_path / "landing"), store.root, *options]) == 0
    assert (
        Path(publish_paths[1])
        .read_text()
        .endswith("Dovia,2024-02-29,2024Q1,2024-02,1,1,0,1\n")
    )
    assert main(["log", store.root]) == 0
    assert "|2024-02-29|merged" in capsys.readouterr().out
    assert main(["normalise", store.root]) == 0
    assert store.current().read("history_addresses").count() == 2


def test_as_of_query_and_delivery_retraction(spark, store, small_data, tmp_path):
    journal = str(tmp_path / "journal")
    output = str(tmp_path / "out")
    assert main(["journal", small_data, journal, "--compact"]) == 0
    assert main(["as-of", journal, "2023-01-01"]) == 1
    assert main(["as-of", journal, "2023-09-01", "--output", output]) == 0
    assert_matches_sql(
        spark.read.parquet(output), small_data, get_sql_definition("history_update")
    )
    assert main(["init", store.root, "--parquet", output]) == 0
    assert main(["retract", small_data, store.root, "2023-11-30"]) == 0
    assert store.current().facts["withdrawn"] == ["2023-11-30"]


def test_runs_named_query_with_parameter(spark, small_data, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "snapshot_fanout" in capsys.readouterr().out
    output = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "snapshot_fanout",
                small_data,
                "--set",
                "top=2",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output).selectExpr("max(rank_no)").first()[0] == 2
    assert main(["query", "snapshot_fanout", small_data, "--set", "bottom=2"]) == 1


def test_validate_quarantines_bad_records(spark, tmp_path, capsys):
    assert (
        main(
            [
                "validate",
                write_listing_delivery(tmp_path / "sound", {1: "Arcadia"}),
                "2024-01-31",
            ]
        )
        == 0
    )
    # The malformed record is synthetic test data.
    malformed_dir = write_delivery(
        tmp_path / "damaged", {"sdn.csv": b'1,A\r\nx,"B\nC"', "alt.csv": None}
    )
    quarantine_dir = str(tmp_path / "quarantine")
    assert (
        main(["validate", malformed_dir, "2024-01-31", "--quarantine", quarantine_dir])
        == 1
    )
    assert "|missing|" in capsys.readouterr().out
    quarantined = collect_rows(
        spark.read.parquet(quarantine_dir), "file_name", "reason", "record_text"
    )
    assert quarantined == [("sdn.csv", "bad_ent_num", 'x,"B\nC"')]


def test_stream_processes_backlog_one_file_per_batch(
    spark, store, small_data, tmp_path
):
    entities = spark.read.parquet(f"{small_data}/feed_entities.parquet")
    entities.repartition(3).write.parquet(str(tmp_path / "feed_entities.parquet"))
    options = ["--files-per-batch", "1", "--keep", "1"]
    assert main(["stream", "alerts", str(tmp_path), store.root, *options]) == 0
    (release,) = store.releases()
    assert release.number == 3
    assert_matches_sql(
        release.read(ALERTS_TABLE),
        small_data,
        get_sql_definition("stream_delisting_alerts"),
    )


def test_every_named_query_is_documented():
    docs_text = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}`" not in docs_text] == []
