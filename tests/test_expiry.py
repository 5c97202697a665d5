"""Tests for release expiration: which files are deleted and which are retained."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from listpanel import MissingState, Store, expire
from listpanel.sources.paths import SharedPath
from tests.building import parse_date, make_df
from tests.comparing import assert_same_rows

JAN = parse_date("2024-01-31")
FEB = parse_date("2024-02-29")


def make_dated_df(spark, *rows):
    return make_df(spark, "run_date DATE, n INT", rows).coalesce(1)


def read_stored_numbers(spark, store) -> list[int]:
    files = map(str, Path(store.root).rglob("*.parquet"))
    return sorted(row.n for row in spark.read.parquet(*files).collect())


@pytest.fixture
def four_releases(spark, store, tmp_path):
    """Return a store with one adopted table overwritten twice and one partially overwritten table."""
    make_dated_df(spark, (JAN, 0)).write.parquet(str(tmp_path / "adopted"))
    first_draft = store.draft()
    first_draft.adopt("whole", str(tmp_path / "adopted"))
    first_draft.replace_parts(
        "parts", make_dated_df(spark, (JAN, 1), (FEB, 2)), "run_date"
    )
    first_draft.save_progress("long finished")
    first_draft.publish()
    store.save("whole", make_dated_df(spark, (JAN, 3)))
    store.draft().write("whole", make_dated_df(spark, (JAN, -1)))
    store.save_parts("parts", make_dated_df(spark, (FEB, 4)), "run_date")
    store.save("whole", make_dated_df(spark, (JAN, 5)))
    return store


def test_expire_preserves_in_progress_draft(spark, four_releases, tmp_path):
    store = four_releases
    adopted_files = sorted((tmp_path / "adopted").iterdir())
    draft = store.draft()
    draft.write("whole", make_dated_df(spark, (JAN, 6)))
    draft.save_progress("running")

    assert not expire(spark, store.root, keep=2).left
    assert read_stored_numbers(spark, store) == [1, 3, 4, 5, 6]
    assert not expire(spark, store.root, keep=1).left
    assert read_stored_numbers(spark, store) == [1, 4, 5, 6]
    assert store.path("drafts").names() == ["00000005-running.json"]
    assert expire(spark, store.root, keep=1).removed == []
    assert sorted((tmp_path / "adopted").iterdir()) == adopted_files

    resumed_release = store.draft(resume="running").publish()
    assert [release.number for release in store.releases()] == [5, 4]
    assert_same_rows(resumed_release.read("whole"), [(JAN, 6)])
    assert_same_rows(store.release(4).read("parts"), [(JAN, 1), (FEB, 4)])
    with pytest.raises(MissingState):
        store.release(3)


def test_interrupted_expire_leaves_no_partial_release(
    spark, four_releases, monkeypatch
):
    store = four_releases
    original_remove = SharedPath.remove_if_own

    def remove_then_interrupt(path):
        if original_remove(path) and "/parts/" in path.qualified():
            raise InterruptedError
        return True

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "remove_if_own", remove_then_interrupt)
        expire(spark, store.root, keep=1)
    assert [release.read("parts").count() for release in store.releases()] == [2]
    expire(spark, store.root, keep=1)
    assert read_stored_numbers(spark, store) == [1, 4, 5]


def test_externally_written_files_are_reported_but_not_deleted(
    spark, four_releases, tmp_path
):
    store = Store(
        spark, str(shutil.copytree(four_releases.root, tmp_path / "inherited"))
    )
    store.save("whole", make_dated_df(spark, (JAN, 6)))
    store.save("whole", make_dated_df(spark, (JAN, 7)))
    result = expire(spark, store.root, keep=1)
    assert read_stored_numbers(spark, store) == [-1, 1, 2, 3, 4, 5, 7]
    assert len(result.removed) == 2 and result.left == store.expired_paths()
    assert [release.read("whole").first().n for release in store.releases()] == [
        7,
        5,
        3,
        3,
        0,
    ]


def test_current_release_cannot_be_expired(spark, store):
    assert expire(spark, store.root, keep=1).removed == []
    with pytest.raises(ValueError, match="at least the current"):
        expire(spark, store.root, keep=0)
