"""Tests for store releases and scratch tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from listpanel import ListPanelError, MissingState, StateConflict
from listpanel.session import run_concurrently
from listpanel.sources import scratch
from tests.building import parse_date, make_df
from tests.comparing import assert_same_rows

JAN = parse_date("2024-01-31")
FEB = parse_date("2024-02-29")
MAR = parse_date("2024-03-31")


def make_dated_df(spark, *rows):
    return make_df(spark, "run_date DATE, n INT", rows)


def test_draft_is_isolated_until_published_and_old_releases_stay_readable(spark, store):
    with pytest.raises(MissingState):
        store.current()
    store.save("rows", make_dated_df(spark, (JAN, 1)))
    draft = store.draft()
    draft.write("rows", draft.read("rows").selectExpr("run_date", "n + 1 AS n"))
    assert_same_rows(store.current().read("rows"), [(JAN, 1)])
    draft.publish(note="second")
    assert store.current().facts == {"note": "second"}
    assert_same_rows(store.current().read("rows"), [(JAN, 2)])
    assert_same_rows(store.release(1).read("rows"), [(JAN, 1)])


def test_second_concurrent_writer_raises_conflict(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.publish(writer=1)
    with pytest.raises(StateConflict):
        second_draft.publish(writer=2)
    assert store.current().facts == {"writer": 1}


def test_partitions_can_be_overwritten_dropped_and_read_individually(spark, store):
    before = store.save_parts(
        "rows", make_dated_df(spark, (JAN, 1), (FEB, 2), (MAR, 3)), "run_date"
    )
    draft = store.draft()
    draft.replace_parts(
        "rows", make_dated_df(spark, (FEB, 20)), "run_date", ["2024-03-31"]
    )
    draft.append_parts("rows", make_dated_df(spark, (FEB, 21)), "run_date")
    after = draft.publish()
    assert_same_rows(after.read("rows"), [(JAN, 1), (FEB, 20), (FEB, 21)])
    assert_same_rows(after.read("rows", ["2024-03-31"]), [])
    assert after.folders("rows", ["2024-01-31"]) == before.folders(
        "rows", ["2024-01-31"]
    )
    assert all(
        "2024-01-31" in file for file in after.read("rows", ["2024-01-31"]).inputFiles()
    )


def test_folders_expire_only_if_unreferenced_by_retained_releases_and_drafts(
    spark, store, tmp_path
):
    make_dated_df(spark, (JAN, 0)).write.parquet(str(tmp_path / "adopted"))
    draft = store.draft()
    draft.adopt("whole", str(tmp_path / "adopted"))
    draft.replace_parts("parts", make_dated_df(spark, (JAN, 1), (FEB, 2)), "run_date")
    draft.publish()
    store.save("whole", make_dated_df(spark, (JAN, 3)))
    store.save_parts("parts", make_dated_df(spark, (FEB, 4)), "run_date")
    store.draft().write("whole", make_dated_df(spark, (JAN, 5)))
    assert store.expired_folders(keep=2) == []
    assert store.expired_folders(keep=1) == [
        "file:" + draft.folders("parts", ["2024-02-29"])[0]
    ]


def test_scratch_scope_cleans_up_only_its_own_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    unscoped_df = scratch.materialize(make_dated_df(spark, (JAN, 1)))
    with scratch.scratch_scope(spark):
        run_concurrently(spark, lambda: scratch.materialize(unscoped_df))
        assert len(list(tmp_path.rglob("table-*"))) == 2
    assert len(list(tmp_path.rglob("table-*"))) == 1
    assert_same_rows(unscoped_df, [(JAN, 1)])


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ListPanelError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
