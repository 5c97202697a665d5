"""Merging full snapshots into the history.

The history has one row per *version*, that is per distinct payload, where every column except the
three tracking dates is payload. Merging the snapshot of run date D follows these rules:

* Rows without an entity number or a country are dropped.
* A new payload gets ``rep_date`` D. A stored one keeps its row, the earliest if it has several.
* ``add_date`` is the earliest one stored for the pair (entity and country label), or else D.
* If a pair is absent, its open rows are closed on the first month-end after the pair's newest
  ``rep_date``, but no later than D. Removals are therefore backdated.
* A ``removal_date`` is never changed, so a pair that returns unchanged stays removed.

Because a stored row never changes except by being closed once, the outcome of many runs follows
from the runs in which each version was seen. Any number of runs is merged in a single pass.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from listpanel.functions.calendar import Calendar
from listpanel.functions.dates import min_date_struct, next_month_end
from listpanel.functions.text import quote
from listpanel.operators.skew import find_hot_keys, lookup_join
from listpanel.schemas import PAIR_KEY, TRACKING_DATE_COLUMNS, order_history_columns
from listpanel.sources.scratch import materialize, materialize_with_metric

_HAS_PAIR = "ent_num IS NOT NULL AND country IS NOT NULL"
_LAST_CHANGE_EXPR = "coalesce(closed_in, inserted_in, 0)"


@dataclass(frozen=True)
class MergeResult:
    """The outcome of merging some runs.

    ``versions`` holds the history's ``columns`` and tells what happened to each row: the set of
    runs in which it was ``seen``, the positions of the runs that it was ``inserted_in`` and
    ``closed_in``, if any, and whether it was ``realigned`` to its pair's add date. ``reports`` has
    just ``rep_date`` and ``inserted_in``, and is cheaper to read. A merge of several runs also has
    its versions as they were saved before dating, in ``undated``.
    """

    versions: DataFrame
    reports: DataFrame
    columns: list[str]
    runs: Calendar
    undated: DataFrame | None = None

    @property
    def history(self) -> DataFrame:
        """The new history."""
        return self.versions.selectExpr(*map(quote, self.columns))

    @property
    def traced(self) -> DataFrame:
        """The new history with ``inserted_in`` and ``closed_in``, which tell its earlier states."""
        return self.versions.selectExpr(
            *map(quote, self.columns), "inserted_in", "closed_in"
        )

    @property
    def changes(self) -> DataFrame:
        """The new history's rows that the old one lacks, as an ``insert`` or an ``update``."""
        changed = self.versions.filter(
            "coalesce(inserted_in, closed_in) IS NOT NULL OR realigned"
        )
        return changed.selectExpr(
            *map(quote, self.columns),
            "if(inserted_in IS NULL, 'update', 'insert') AS change_type",
        )

    def labelled(self, name: str) -> DataFrame:
        """The new history with a further column that tells what the runs did to each row.

        It is ``new_pair``, ``new_version`` of a stored pair, ``closed`` or ``kept``.
        """
        effect = """CASE
            WHEN inserted_in IS NOT NULL THEN if(pair_reported IS NULL, 'new_pair', 'new_version')
            ELSE if(closed_in IS NULL, 'kept', 'closed')
        END"""
        return self.versions.selectExpr(
            *map(quote, self.columns), f"{effect} AS {name}"
        )

    def report_dates(self) -> dict[datetime.date, int]:
        """The new history's panel dates, each with the position of the first run that had it."""
        first_run = F.min(coalesce("inserted_in", lit(0)))
        return dict(self.reports.groupBy("rep_date").agg(first_run).collect())

    def without(self, run_date: datetime.date) -> MergeResult:
        """The merge of all the runs but one, which needs only the ``undated`` versions.

        Every row of the stored history must have had a ``rep_date``, since that marks it as stored.
        """
        runs = Calendar(day for day in self.runs.dates if day != run_date)
        versions = self.undated.withColumn(
            "seen", runs.close_gap("seen", self.runs).pack()
        )
        remains = isnotnull("stored.rep_date") | runs.unpack("seen").any()
        return _build_merge_result(versions.filter(remains), self.columns, runs)


def merge_snapshot(
    history: DataFrame | None, snapshot: DataFrame, run_date: datetime.date
) -> DataFrame:
    """The history after one full snapshot. Pass ``None`` to start a history."""
    payloads = snapshot.drop(*TRACKING_DATE_COLUMNS).filter(_HAS_PAIR)
    if history is None:
        return opening_history(payloads.distinct(), run_date)
    runs = Calendar([run_date])
    return merge_runs(
        history, payloads.withColumn("seen", runs.everything().pack()), runs
    ).history


def opening_history(payloads: DataFrame, run_date: datetime.date) -> DataFrame:
    """The history that begins with the distinct payloads of a first run."""
    day = lit(run_date)
    return payloads.drop("seen").withColumns(
        {"rep_date": day, "removal_date": lit(None).cast("date"), "add_date": day}
    )


def merge_runs(
    history: DataFrame, payloads: DataFrame, runs: Calendar, *, dates_only: bool = False
) -> MergeResult:
    """Merge runs in date order. ``payloads`` carries the set of runs of each row in ``seen``.

    Columns are aligned by name, and one that a side lacks is null there. With ``dates_only``, a
    version keeps just its pair and its dates once it has been told from the others.

    Versions are grouped by their whole payload and saved. Pairs are then summarised from the few
    narrow columns of that table, so no pair ever has to fit into one task. A single run needs no
    such table.
    """
    rows = history.unionByName(payloads, allowMissingColumns=True).filter(_HAS_PAIR)
    columns = order_history_columns(name for name in rows.columns if name != "seen")
    if len(runs) == 1 and not dates_only:
        return _merge_one_run(rows, columns, runs)
    facts = {
        "earliest_add_date": F.min("add_date"),
        "latest_rep_date": F.max("rep_date"),
        "seen": runs.unpack("seen").union_agg(),
    }
    versions = _group_by_payload(
        rows, columns, *(fact.alias(name) for name, fact in facts.items())
    )
    if dates_only:
        versions = versions.select(*PAIR_KEY, "stored", *facts)
        columns = [*PAIR_KEY, *TRACKING_DATE_COLUMNS]
    return _build_merge_result(materialize(versions), columns, runs)


def filter_changed_since(traced: DataFrame, position: int) -> DataFrame:
    """The traced rows that reach their final form in the run at a position or in a later one."""
    return traced.filter(f"{_LAST_CHANGE_EXPR} >= {position}")


def filter_finalized_before(traced: DataFrame, position: int) -> DataFrame:
    """The history rows that have their final form before the run at a position, from 1 on."""
    return traced.filter(f"{_LAST_CHANGE_EXPR} < {position}").drop(
        "inserted_in", "closed_in"
    )


def filter_open_before(traced: DataFrame, position: int) -> DataFrame:
    """The rest of the history before that run: the rows that it or a later one closes."""
    closing = traced.filter(
        f"coalesce(inserted_in, 0) < {position} AND closed_in >= {position}"
    )
    still_open = closing.withColumn("removal_date", lit(None).cast("date"))
    return still_open.drop("inserted_in", "closed_in")


def removal_date(last_reported: Column, run_date: Column) -> Column:
    """The date given to a pair that a run found absent; null unless it was reported earlier."""
    return when(
        last_reported < run_date, least(run_date, next_month_end(last_reported))
    )


def deduplicate_payloads(history: DataFrame) -> DataFrame:
    """Drop repeated payloads from a history, keeping the rows that a merge would keep."""
    kept = _group_by_payload(history, history.columns)
    return kept.select("*", "stored.*").selectExpr(*map(quote, history.columns))


def apply_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert a merge's changes by payload. Doing so twice changes nothing more."""
    payload = build_payload_struct(history.columns)
    untouched = history.select("*", payload).join(
        changes.select(payload), "payload", "left_anti"
    )
    return untouched.drop("payload").unionByName(changes.drop("change_type"))


def build_payload_struct(columns: list[str]) -> Column:
    """All columns but the tracking dates as one ``payload``, in which nulls compare equal."""
    fields = ", ".join(
        quote(name) for name in columns if name not in TRACKING_DATE_COLUMNS
    )
    return expr(f"struct({fields}) AS payload")


def _group_by_payload(
    rows: DataFrame,
    columns: list[str],
    *aggregates: Column,
    implied: Sequence[str] = (),
) -> DataFrame:
    """One row per payload, with the dates of its preferred stored row, if any, in ``stored``.

    ``implied`` columns follow from the payload. Naming them lets Spark reuse a partitioning.
    """
    preferred = min_date_struct("rep_date", "removal_date", "add_date").alias("stored")
    grouped = rows.groupBy(*implied, build_payload_struct(columns)).agg(
        preferred, *aggregates
    )
    return grouped.drop(*PAIR_KEY).selectExpr("payload.*", "* EXCEPT (payload)")


def _merge_one_run(rows: DataFrame, columns: list[str], runs: Calendar) -> MergeResult:
    """With one run, a pair's timeline follows from the narrow columns of the inputs.

    The wide rows are shuffled once, for both meeting their timeline and being grouped by payload.
    """
    is_closing = (count("seen") == 0) & (F.max("rep_date") < runs.date_at(0))
    timelines, largest_pair = materialize_with_metric(
        rows.groupBy(*PAIR_KEY).agg(
            F.min("add_date").alias("pair_added"),
            F.max("rep_date").alias("pair_reported"),
            runs.only(when(is_closing, 0)).pack().alias("closing"),
            count("*").alias("pair_rows"),
        ),
        F.max("pair_rows"),
    )
    timelines = timelines.drop("pair_rows")
    hot = find_hot_keys(rows, PAIR_KEY, largest_pair or 0)
    joined = hot.join(
        hot.spread(rows, "rows", salt=F.hash(build_payload_struct(columns))), timelines
    )
    seen = runs.unpack("seen").union_agg().alias("seen")
    versions = _group_by_payload(
        joined, columns, seen, implied=[*timelines.columns, *hot.pieces]
    )
    versions = _with_report_dates(versions, runs).withColumns(
        {"gained": runs.everything().pack(), "pair_kept": col("pair_reported")}
    )
    reports = versions.select("rep_date", "inserted_in")
    return MergeResult(_with_tracking_dates(versions, runs), reports, columns, runs)


def _build_merge_result(
    undated: DataFrame, columns: list[str], runs: Calendar
) -> MergeResult:
    """Date saved versions. Summarising their pairs also tells whether any is too large to join."""
    versions = _with_report_dates(undated, runs)
    sizes = Observation()
    timelines = materialize(_build_affected_pair_timelines(versions, runs, sizes))
    joined = lookup_join(
        versions, timelines, PAIR_KEY, "left", at_most=sizes.get["largest_pair"] or 0
    )
    reports = versions.select("rep_date", "inserted_in")
    return MergeResult(
        _with_tracking_dates(joined, runs), reports, columns, runs, undated
    )


def _with_report_dates(versions: DataFrame, runs: Calendar) -> DataFrame:
    inserted_in = when(isnull("stored.rep_date"), runs.unpack("seen").first())
    rep_date = coalesce("stored.rep_date", runs.date_at(inserted_in))
    return versions.withColumns({"inserted_in": inserted_in, "rep_date": rep_date})


def _build_affected_pair_timelines(
    versions: DataFrame, runs: Calendar, sizes: Observation
) -> DataFrame:
    """The timelines of the pairs with a row to insert, close or realign, which are usually few.

    A timeline has the pair's stored dates, the runs in which it ``gained`` a version, and the runs
    that would be ``closing`` its open rows. The first run still sees the report dates of repeated
    rows; later runs see only those of the kept ones. ``sizes`` gets the number of versions of the
    ``largest_pair``, affected or not.
    """
    pairs = versions.groupBy(*PAIR_KEY).agg(
        F.min("earliest_add_date").alias("pair_added"),
        F.max("latest_rep_date").alias("pair_reported"),
        F.max("stored.rep_date").alias("pair_kept"),
        expr("max(stored.add_date) > min(earliest_add_date) AS misaligned"),
        expr("bool_or(stored.removal_date IS NULL) AS has_open_rows"),
        runs.unpack("seen").union_agg().alias("present"),
        runs.only(col("inserted_in")).union_agg().alias("gained"),
        count("*").alias("pair_rows"),
    )
    pairs = pairs.observe(sizes, F.max("pair_rows").alias("largest_pair"))

    def first_run_after(name: str) -> Column:
        return when(isnull(name), 0).otherwise(runs.position(f"date_add({name}, 1)"))

    # A run cannot close a pair that has a stored report on or after the run's own date.
    after_reports = greatest(
        first_run_after("pair_kept"), least(first_run_after("pair_reported"), lit(1))
    )
    closing = runs.since(col("after_reports")) - runs.unpack("present")
    closes = col("has_open_rows") & runs.unpack("closing").any()
    return (
        pairs.withColumn("after_reports", after_reports)
        .withColumn("closing", closing.pack())
        .filter(runs.unpack("gained").any() | closes | col("misaligned"))
        .select(
            *PAIR_KEY, "pair_added", "pair_reported", "pair_kept", "gained", "closing"
        )
    )


def _with_tracking_dates(versions: DataFrame, runs: Calendar) -> DataFrame:
    """Date versions by their pair's timeline. Those without one keep their stored dates."""
    inserted_in = col("inserted_in")
    closed_in = col("closed_in")
    gained = runs.unpack("gained")
    closing = runs.unpack("closing") & runs.since(coalesce(inserted_in, lit(0)))
    first_gained = runs.date_at(gained.first())
    last_gained = runs.date_at((gained - runs.since(closed_in)).last())
    last_reported = when(closed_in == 0, col("pair_reported")).when(
        closed_in > 0, greatest(col("pair_kept"), last_gained)
    )
    closed_on = removal_date(col("last_reported"), runs.date_at(closed_in))
    return (
        versions.withColumn(
            "closed_in", when(isnull("stored.removal_date"), closing.first())
        )
        .withColumn("last_reported", last_reported)
        .withColumns(
            {
                "removal_date": coalesce("stored.removal_date", closed_on),
                "add_date": coalesce("pair_added", "stored.add_date", first_gained),
                "realigned": col("stored.add_date") != col("pair_added"),
            }
        )
    )
