"""Publish the history and panel to two fixed paths, replacing the previous edition.

Both datasets are first written in full to hidden staging paths next to their targets, then renamed
into place. A failed write leaves the published data intact, and no path ever mixes files from two
editions. The swap takes four renames, so use a file system with atomic directory renames.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Iterable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number

from listpanel.errors import StateConflict
from listpanel.jobs import state
from listpanel.operators.panel import build_panel
from listpanel.session import run_concurrently
from listpanel.sources import csv_tables
from listpanel.sources.csv_records import read_csv_records
from listpanel.sources.paths import SharedPath
from listpanel.sources.store import Release

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Publication:
    """Output paths for the history (a folder of CSV files) and the panel (one sorted CSV file)."""

    history_path: str
    panel_path: str

    def publish(self, release: Release) -> list[str]:
        """Publish a release as the current edition, using the legacy headers.

        The previous edition is deleted if this program wrote it. Otherwise it is only moved to
        hidden sibling paths, which are returned. Raises :class:`StateConflict` if a target path
        contains anything other than CSV data.
        """
        spark = release.store.spark
        targets = SharedPath(spark, self.history_path), SharedPath(
            spark, self.panel_path
        )
        _validate_targets(*targets)
        with ExitStack() as cleanup:
            staged_history, staged_panel = (
                _hidden_sibling_path(target, "staged").reserve() for target in targets
            )
            cleanup.callback(staged_history.remove_if_own)
            cleanup.callback(staged_panel.remove_if_own)
            _write_csv_outputs(
                release, staged_history.qualified(), staged_panel.qualified()
            )
            (panel_file,) = (
                name for name in staged_panel.names() if name.endswith(".csv")
            )
            superseded_paths = _swap_staged_paths(
                zip((staged_history, staged_panel.child(panel_file)), targets)
            )
        retained_paths = [
            path.qualified() for path in superseded_paths if not path.remove_if_own()
        ]
        for path in retained_paths:
            logger.warning(
                "an edition that this program did not write is kept at %s", path
            )
        return retained_paths

    def catch_up(self, release: Release) -> None:
        """Publish a release, unless a marker file shows that the paths already hold its history."""
        if not self._receipt(release).exists():
            self.publish(release)
            self._receipt(release).write_text(f"release {release.number}\n")

    def records(self, spark: SparkSession) -> DataFrame:
        """Read the header and records of each published ``dataset`` as ``record_text``.

        ``record_no`` is 0 for headers, starts at 1 for panel records, and is null for history
        records, which are unordered. The header shared by all history files is returned once.
        """
        history, panel = run_concurrently(
            spark,
            lambda: read_csv_records(spark, self.history_path, distinct_headers=True),
            lambda: read_csv_records(spark, self.panel_path),
        )
        history = history.selectExpr(
            "'history' AS dataset", "if(line = 0, 0L, NULL) AS record_no", "record_text"
        )
        record_no = row_number().over(Window.orderBy("line")) - 1
        return history.union(panel.select(lit("panel"), record_no, "record_text"))

    def _receipt(self, release: Release) -> SharedPath:
        targets = (
            SharedPath(release.store.spark, p)
            for p in (self.history_path, self.panel_path)
        )
        edition_key = [
            release.folders(state.HISTORY),
            *((t.qualified(), t.stamp()) for t in targets),
        ]
        return release.store.path(
            f"editions/{hashlib.sha256(repr(edition_key).encode()).hexdigest()}"
        )


def _validate_targets(history_path: SharedPath, panel_path: SharedPath) -> None:
    shorter, longer = sorted(
        (f"{path.qualified()}/" for path in (history_path, panel_path)), key=len
    )
    if longer.startswith(shorter):
        raise ValueError("history and panel need separate paths")
    for target in (history_path, panel_path):
        names = [] if target.is_file() else target.names()
        if not all(
            name.endswith(".csv") or name.startswith(("_", ".")) for name in names
        ):
            raise StateConflict(
                f"{target.qualified()} holds something other than a data set"
            )


def _hidden_sibling_path(target: SharedPath, label: str) -> SharedPath:
    return target.sibling(f".{target.name}.{label}-{uuid.uuid4().hex[:12]}")


def _write_csv_outputs(
    release: Release, history_folder: str, panel_folder: str
) -> None:
    history = state.saved_history(release)

    def write_history() -> None:
        csv_tables.write_csv(csv_tables.with_legacy_headers(history), history_folder)

    def write_panel() -> None:
        has_saved_panel = state.PANEL_CSV in release.tables
        panel = state.saved_panel(release) if has_saved_panel else build_panel(history)
        # The panel has one row per country and date, so one task suffices for any history size.
        sorted_panel = panel.repartition(1).sortWithinPartitions("country", "date")
        csv_tables.write_csv(
            csv_tables.with_legacy_headers(sorted_panel), panel_folder, whole=True
        )

    run_concurrently(release.store.spark, write_history, write_panel)


def _swap_staged_paths(
    replacements: Iterable[tuple[SharedPath, SharedPath]],
) -> list[SharedPath]:
    """Move staged paths to their targets, rolling back on failure. Return the old data's paths."""
    superseded_paths = []
    with ExitStack() as rollback:
        for staged, target in replacements:
            if target.exists():
                superseded_paths.append(_hidden_sibling_path(target, "superseded"))
                target.move_to(superseded_paths[-1])
                rollback.callback(superseded_paths[-1].move_to, target)
            staged.move_to(target)
            rollback.callback(target.move_to, staged)
        rollback.pop_all()
    return superseded_paths
