"""Expire old releases to limit the storage used by copies of the history and panel."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from listpanel.jobs import state
from listpanel.operators.feeds import stack
from listpanel.sources.paths import SharedPath
from listpanel.sources.store import Release, Store


@dataclass(frozen=True)
class ExpiryResult:
    """Expired paths that were ``removed``, and those ``left`` for their owner to clean up."""

    removed: list[str]
    left: list[str]


def expire(spark: SparkSession, state_dir: str, keep: int) -> ExpiryResult:
    """Delete all but the latest ``keep`` completed releases, and any data only they reference.

    Data shared with a retained release, adopted tables and any in-progress release are preserved.
    Release files are deleted before their data, so an interrupted expiry never leaves a partially
    readable release, and the next expiry completes the cleanup.

    Only paths written by the running program are deleted. Paths written by earlier programs are
    left untouched and reported for the storage system's retention tooling.
    """
    result = ExpiryResult([], [])
    for path in Store(spark, state_dir).expired_paths(keep):
        (
            result.removed if SharedPath(spark, path).remove_if_own() else result.left
        ).append(path)
    return result


def get_release_sizes(store: Store) -> DataFrame:
    """Return the latest ``run_date`` and stored row counts for each readable ``release``."""

    def build_row_indicators(release: Release) -> DataFrame:
        history = state.saved_history(release)
        indicator_dfs = [
            store.spark.sql(
                "SELECT 0 AS history_rows, 0 AS open_rows, 0 AS panel_rows"
            ),
            history.selectExpr(
                "1 AS history_rows", "int(removal_date IS NULL) AS open_rows"
            ),
        ]
        if state.PANEL_CSV in release.tables:
            indicator_dfs.append(
                state.saved_panel(release).selectExpr("1 AS panel_rows")
            )
        run_date = lit(release.facts.get("merged_through")).cast("date")
        return stack(indicator_dfs).withColumns(
            {"release": lit(release.number), "run_date": run_date}
        )

    sums = (
        F.sum(name).alias(name) for name in ("history_rows", "open_rows", "panel_rows")
    )
    return (
        stack(map(build_row_indicators, store.releases()))
        .groupBy("release", "run_date")
        .agg(*sums)
    )
