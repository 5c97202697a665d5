"""Test retraction of merged runs and point-in-time reads of the history."""

from __future__ import annotations

import pytest

from listpanel import (
    Calendar,
    DeliveryRefused,
    MissingState,
    backfill,
    expire,
    retract_run,
)
from listpanel.jobs import journal, state
from listpanel.jobs.backfill import LookaheadMerger, merge_run
from listpanel.jobs.retraction import read_corrections
from listpanel.operators import skew
from listpanel.schemas import HISTORY_COLUMNS
from listpanel.sources.store import Store
from listpanel.sources.tables import DataFolder
from tests.building import parse_date, make_feeds, table
from tests.comparing import assert_same_rows, plan_of

RUNS = Calendar.parse(["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30"])
JAN, FEB, MAR, APR = RUNS.dates

# February's download is faulty: it lacks entity 2 and has a spurious entity 9.
ENTITIES_BY_RUN = {JAN: [1, 2], FEB: [1, 3, 9], MAR: [1, 2, 3], APR: [2, 3, 4]}
EXPECTED_STATES = {
    JAN: [(1, None), (2, None)],
    FEB: [(1, None), (2, FEB), (3, None), (9, None)],
    MAR: [(1, None), (2, FEB), (3, None), (9, MAR)],
    APR: [(1, FEB), (2, FEB), (3, None), (4, None), (9, MAR)],
}


@pytest.fixture(scope="module")
def feeds(spark):
    rows = [
        {
            "ent_num": n,
            "sdn_name": "X",
            "add_num": n,
            "country": "Arcadia",
            "run_date": run,
        }
        for run, ent_nums in ENTITIES_BY_RUN.items()
        for n in ent_nums
    ]
    return make_feeds(spark, entities=rows, addresses=rows)


@pytest.fixture
def no_history(spark):
    return table(spark, HISTORY_COLUMNS, [])


def test_retracted_run_is_reverted_and_never_merged_again(store, feeds, no_history):
    store.save(state.HISTORY, no_history)
    backfill(store, feeds, RUNS[:1], panel=False)
    merged = backfill(store, feeds, RUNS[:3], panel=False)
    assert (
        retract_run(store, feeds, RUNS, parse_date("2024-02-28")).number
        == merged.number
    )
    assert_same_rows(read_corrections(merged, parse_date("2024-02-28")), [])
    with pytest.raises(MissingState, match="lack the merged runs of 2024-03-31"):
        retract_run(store, feeds, RUNS[:2], FEB)

    release = retract_run(store, feeds.during(RUNS[1:]), RUNS[1:], FEB)
    columns = (
        "ent_num correction rep_date removal_date old_rep_date old_removal_date".split()
    )
    expected = [
        (2, "redated", JAN, None, JAN, FEB),
        (3, "redated", MAR, None, FEB, None),
        (9, "dropped", None, None, FEB, MAR),
    ]
    assert_same_rows(read_corrections(release, FEB).select(*columns), expected)
    assert_same_rows(
        state.saved_panel(release).select("date", "levels"), [(JAN, 2), (MAR, 3)]
    )
    assert retract_run(store, feeds, RUNS, FEB).number == release.number
    assert backfill(store, feeds, RUNS[:3]).number == release.number
    with pytest.raises(DeliveryRefused, match="withdrawn"):
        merge_run(store, feeds, FEB)

    retract_run(store, feeds, RUNS, APR)
    resumed = backfill(store, feeds, RUNS)
    assert resumed.folders(state.HISTORY) == release.folders(state.HISTORY)
    assert_same_rows(read_corrections(resumed, FEB).select(*columns), expected)
    expire(store.spark, store.root, keep=1)
    with pytest.raises(MissingState, match="no longer has a release"):
        retract_run(store, feeds, RUNS, MAR)


@pytest.mark.parametrize(
    ("rep_date", "merges"), [(parse_date("2023-12-31"), 1), (None, 2)]
)
def test_retraction_reuses_lookahead_merge(
    spark, tmp_path, feeds, monkeypatch, rep_date, merges
):
    row = {
        "sdn_name": "X",
        "country": "Arcadia",
        "program_cat": "SDN",
        "rep_date": rep_date,
    }
    history_rows = [{"ent_num": n, "add_num": n, **row} for n in (7, 9, 9, None)]
    merge_feeds, calls = state.merge_feeds, []

    def spy_merge_feeds(*args):
        calls.append(args)
        return merge_feeds(*args)

    def backfill_and_retract(name, lookahead):
        store = Store(spark, str(tmp_path / name))
        store.save(state.HISTORY, table(spark, HISTORY_COLUMNS, history_rows))
        backfill(store, feeds, RUNS, panel=False, lookahead=lookahead)
        release = retract_run(store, feeds, RUNS, FEB, lookahead=lookahead)
        return (
            state.saved_history(release),
            state.saved_panel(release),
            read_corrections(release, FEB),
        )

    monkeypatch.setattr(state, "merge_feeds", spy_merge_feeds)
    lookahead_results = backfill_and_retract(
        "shared", LookaheadMerger(RUNS, retractable=True)
    )
    assert len(calls) == merges
    for actual, expected in zip(lookahead_results, backfill_and_retract("apart", None)):
        assert_same_rows(actual, expected.collect())


def test_excluding_run_from_merge_equals_merging_remaining_runs(
    spark, unruly_data, tiny_cells
):
    data = DataFolder(spark, unruly_data)
    merge = state.merge_feeds(data.history(), data.feeds(), data.runs)
    for run in (data.runs.dates[0], data.runs.dates[-1]):
        remaining_runs = Calendar(set(data.runs.dates) - {run})
        expected = state.merge_feeds(
            data.history(), data.feeds(), remaining_runs
        ).history.collect()
        assert_same_rows(merge.without(run).history, expected)


@pytest.mark.parametrize(("versions", "is_crowded"), [(3, False), (4, True)])
def test_pairs_are_recounted_only_when_skewed(
    spark, feeds, tiny_cells, monkeypatch, versions, is_crowded
):
    closed_row = {
        "ent_num": 7,
        "country": "A",
        "rep_date": JAN,
        "add_date": JAN,
        "removal_date": FEB,
    }
    history = table(
        spark, HISTORY_COLUMNS, [{"add_num": n, **closed_row} for n in range(versions)]
    )
    materialize_counted = skew.materialize_counted
    calls = []

    def spy_materialize_counted(df):
        calls.append(df)
        return materialize_counted(df)

    monkeypatch.setattr(skew, "materialize_counted", spy_materialize_counted)
    plan = plan_of(state.merge_feeds(history, feeds, RUNS).history)
    assert bool(calls) == ("_piece_rows" in plan) == is_crowded


def test_report_dates_are_cached_until_history_changes(spark, store):
    draft = store.draft()
    for dates, expected in [([], []), ([FEB, None, JAN, FEB], [JAN, FEB])]:
        state.replace_history(
            draft, table(spark, ["rep_date"], [{"rep_date": d} for d in dates])
        )
        assert state.read_report_dates(draft).inputFiles() == []
        assert_same_rows(state.read_report_dates(draft), zip(expected))
    draft.publish()
    assert state.read_report_dates(draft := store.draft()).inputFiles() == []
    draft.replace_part(
        state.HISTORY, "more", table(spark, ["rep_date"], [{"rep_date": MAR}])
    )
    assert state.get_latest_report_date(state.read_report_dates(draft)) == MAR


def assert_all_states_are_readable(release):
    for run in journal.get_recorded_runs(release).dates:
        history = journal.read_history_as_of(release, run)
        assert history.columns == list(HISTORY_COLUMNS)
        assert_same_rows(
            history.select("ent_num", "removal_date"), EXPECTED_STATES[run]
        )


def test_journal_records_changes_and_compaction_preserves_all_states(
    store, feeds, no_history
):
    journal.record_runs(store, no_history, feeds, RUNS[:1])
    release = journal.record_runs(store, no_history, feeds, RUNS[:3])
    changes = release.read(journal.CHANGES).select("ent_num", "known_from")
    assert_same_rows(changes, [(2, FEB), (3, FEB), (9, FEB), (9, MAR)])
    assert_all_states_are_readable(release)
    assert (
        journal.record_runs(store, no_history, feeds, RUNS[:3]).number == release.number
    )

    compacted_folders = journal.compact(store).folders(journal.COMPACTED, RUNS.labels)
    assert_all_states_are_readable(journal.record_runs(store, no_history, feeds, RUNS))
    release = journal.compact(store)
    assert journal.compact(store).number == release.number
    assert release.folders(journal.COMPACTED, RUNS.labels)[:2] == compacted_folders
    expire(store.spark, store.root, keep=1)
    assert store.path(journal.CHANGES).names() == []
    assert_all_states_are_readable(release)
    entity_versions = journal.read_journal(release).filter("ent_num = 1")
    expected = [(None, JAN, APR), (FEB, APR, None)]
    assert_same_rows(
        entity_versions.select("removal_date", "known_from", "known_to"), expected
    )


def test_journal_without_runs_is_empty_and_as_of_read_raises(store, feeds, spark):
    row = {"ent_num": 1, "country": "Arcadia", "rep_date": JAN, "add_date": JAN}
    journal.record_runs(
        store, table(spark, HISTORY_COLUMNS, [row]), feeds, Calendar([])
    )
    assert_same_rows(journal.read_journal(journal.compact(store)), [])
    with pytest.raises(MissingState, match="no run up to"):
        journal.read_history_as_of(store.current(), JAN)
