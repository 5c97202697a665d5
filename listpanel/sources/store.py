"""Versioned storage for Parquet and CSV tables, with atomic multi-table commits.

A job writes each table to a new directory and then publishes a *release*, a small JSON manifest
listing the current directories. Readers see all of a job's tables or none, an interrupted job
leaves the previous release intact, and nothing is overwritten::

    <root>/releases/00000007.json
    <root>/history/00000007-<id>/part-*.parquet
    <root>/panel_csv/00000007-<id>/part-*.csv

Each root supports a single writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from listpanel.errors import MissingState, StateConflict
from listpanel.sources import layers
from listpanel.sources.paths import SharedPath
from listpanel.sources.scratch import new_scratch_path

_DEFAULT_PARTITION = "all"
_TABLE_FOLDER_PATTERN = re.compile(r"(\d{8})-[0-9a-f]{12}")
_NUMBERED_FILE_PATTERN = re.compile(r"(\d{8})(-.*)?\.json")


@dataclass(frozen=True)
class Store:
    """A store of versioned releases under one root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared scratch directory, for runs with disposable state."""
        return cls(spark, new_scratch_path(spark, "state"))

    def path(self, relative_path: str) -> SharedPath:
        """Resolve a path relative to the root."""
        return SharedPath(self.spark, f"{self.root}/{relative_path}")

    def current(self) -> Release:
        """Return the latest release. Raises :class:`MissingState` if none has been published."""
        version = self._newest_number()
        if version == 0:
            raise MissingState(f"nothing has been saved in {self.root}")
        return self.release(version)

    def release(self, version: int) -> Release:
        """Load a release by its 1-based version. Raises :class:`MissingState` if it has expired."""
        manifest = self.path(_get_release_path(version))
        if not manifest.exists():
            raise MissingState(f"{self.root} has no release {version}")
        return Release(self, version, **json.loads(manifest.read_text()))

    def releases(self) -> Iterator[Release]:
        """Iterate over the unexpired releases, newest first."""
        return map(self.release, reversed(self._numbers()))

    def draft(self, resume: str | None = None) -> Draft:
        """Start the next release as a copy of the current one.

        If a job saved progress on that release under the label ``resume``, resume from there.
        """
        version = self._newest_number() + 1
        progress_paths = [_get_progress_path(version, resume)] if resume else []
        for manifest in map(
            self.path, [*progress_paths, _get_release_path(version - 1)]
        ):
            if manifest.exists():
                return Draft(self, version, **json.loads(manifest.read_text()))
        return Draft(self, version)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a release that replaces one table, and return the saved table."""
        draft = self.draft()
        saved_df = draft.write(name, df)
        draft.publish()
        return saved_df

    def save_parts(self, name: str, df: DataFrame, partition_by: str) -> Release:
        """Publish a release that replaces only the table partitions present in ``df``."""
        draft = self.draft()
        draft.replace_parts(name, df, partition_by)
        return draft.publish()

    def expired_paths(self, keep: int = 1) -> list[str]:
        """List the paths not needed by the latest ``keep`` releases: manifests first, then data."""
        # If a release is published between these calls, this order may retain extra data
        # directories, but never a manifest whose data has expired.
        folders = self.expired_folders(keep)
        return self._expired_files(keep) + folders

    def expired_folders(self, keep: int = 1) -> list[str]:
        """List the table directories not referenced by the latest ``keep`` releases.

        External tables and the in-progress release's directories are excluded, so the returned
        paths are safe to delete while a job or stream is running.
        """
        retained_versions = self._kept_numbers(keep)
        referenced = {
            SharedPath(self.spark, folder).qualified()
            for release in map(self.release, retained_versions)
            for name in release.tables
            for folder in release.folders(name)
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for folder in self._written_folders(through=max(retained_versions, default=0)):
            if folder.qualified() in referenced_parents:
                partitions = [
                    name for name in folder.names() if name.startswith("part=")
                ]
                candidates += [
                    folder.child(partition).qualified() for partition in partitions
                ]
            else:
                candidates.append(folder.qualified())
        return [folder for folder in candidates if folder not in referenced]

    def _expired_files(self, keep: int) -> list[str]:
        """List manifests older than the latest ``keep`` releases, and superseded progress files."""
        retained = self._kept_numbers(keep)
        cutoffs = {
            "releases": min(retained, default=0),
            "drafts": max(retained, default=0) + 1,
        }
        return [
            self.path(f"{folder}/{name}").qualified()
            for folder, cutoff in cutoffs.items()
            for name in self.path(folder).names()
            if (match := _NUMBERED_FILE_PATTERN.fullmatch(name))
            and int(match[1]) < cutoff
        ]

    def _written_folders(self, through: int) -> Iterator[SharedPath]:
        """Yield the table directories written for releases up to and including ``through``."""
        for table in self.path("").names():
            for name in self.path(table).names():
                if (match := _TABLE_FOLDER_PATTERN.fullmatch(name)) and int(
                    match[1]
                ) <= through:
                    yield self.path(f"{table}/{name}")

    def _kept_numbers(self, keep: int) -> list[int]:
        if keep < 1:
            raise ValueError("at least the current release must be kept")
        return self._numbers()[-keep:]

    def _numbers(self) -> list[int]:
        matches = map(_NUMBERED_FILE_PATTERN.fullmatch, self.path("releases").names())
        return [int(match[1]) for match in matches if match]

    def _newest_number(self) -> int:
        return max(self._numbers(), default=0)


@dataclass(frozen=True)
class Release:
    """A consistent snapshot of tables, with the metadata their job recorded in ``facts``."""

    store: Store
    number: int
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a Parquet table, optionally restricted to the given partitions."""
        return layers.apply_deltas(self._base(name, partitions), self._deltas(name))

    def read_entities(
        self,
        name: str,
        entities: layers.EntityKeys | None,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but filtered to the given entities. Pass None to read all of them."""
        df = self.read(name, partitions)
        return df if entities is None else entities.select(df)

    def parts(self, name: str) -> list[str]:
        """Return a table's sorted partition names, including empty partitions."""
        return sorted(self._entry(name)["parts"])

    def folder(self, name: str) -> str:
        """Return the directory of an unpartitioned table or CSV dataset."""
        (folder,) = self.folders(name, [_DEFAULT_PARTITION])
        return folder

    def folders(self, name: str, partitions: Iterable[str] | None = None) -> list[str]:
        """List a table's base and delta directories. ``partitions`` filters the base ones."""
        deltas = self._entry(name).get("deltas", [])
        delta_dirs = [
            f"{self.store.root}/{d[kind]}" for d in deltas for kind in ("keys", "rows")
        ]
        return self._base_folders(name, partitions) + delta_dirs

    def _base(self, name: str, partitions: Iterable[str] | None) -> DataFrame:
        reader = self.store.spark.read.schema(self._schema(name))
        return reader.parquet(*self._base_folders(name, partitions))

    def _deltas(self, name: str) -> list[layers.Delta]:
        schema = self._schema(name)
        key_schema = StructType(
            [column for column in schema if column.name == layers.KEY_COLUMN]
        )
        return [
            layers.Delta(
                self._scan(key_schema, delta["keys"]), self._scan(schema, delta["rows"])
            )
            for delta in self._entry(name).get("deltas", [])
        ]

    def _scan(self, schema: StructType, *folders: str) -> DataFrame:
        paths = (f"{self.store.root}/{folder}" for folder in folders)
        return self.store.spark.read.schema(schema).parquet(*paths)

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def _base_folders(self, name: str, partitions: Iterable[str] | None) -> list[str]:
        entry = self._entry(name)
        prefix = "" if entry.get("external") else f"{self.store.root}/"
        selected = entry["parts"] if partitions is None else partitions
        return [
            prefix + folder for p in selected for folder in entry["parts"].get(p, [])
        ]

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self.tables:
            raise MissingState(f"no {name} has been saved in {self.store.root}")
        return self.tables[name]


class Draft(Release):
    """An uncommitted release, invisible to readers until :meth:`publish` is called."""

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace an entire table and return the saved table."""
        df.write.parquet(self.new_folder(name))
        self.tables[name]["schema"] = df.schema.jsonValue()
        return self.read(name)

    def replace_entities(
        self, name: str, df: DataFrame, entities: layers.EntityKeys | None = None
    ) -> None:
        """Replace the given entities' rows by adding a delta. Pass None to replace all rows.

        An entity in ``entities`` with no rows in ``df`` is deleted. Layers are compacted as needed.
        """
        if entities is None:
            self.write(name, layers.cluster_by_entity(df))
        elif entities.listed != []:
            self._add_delta(name, layers.Delta(entities.table, df))
            self._compact_if_due(name)

    def replace_part(self, name: str, partition: str, df: DataFrame) -> None:
        """Replace or add one partition of a table without rewriting the others."""
        folder = self._unused_folder(name)
        df.write.parquet(f"{self.store.root}/{folder}")
        entry = self.tables.setdefault(name, {"parts": {}})
        entry["parts"][partition], entry["schema"] = [folder], df.schema.jsonValue()

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column | str,
        partitions: Iterable[str] = (),
    ) -> list[str]:
        """Replace partitions of a table that is partitioned by date, month or label.

        Partitions present in ``df`` are replaced and their names returned. Any others listed in
        ``partitions`` are emptied. A column named ``part`` is only used for partitioning and is
        not stored.
        """
        written = self._write_parts(name, df, partition_by)
        self.tables[name]["parts"].update({p: [] for p in partitions})
        self.tables[name]["parts"].update(
            {p: [folder] for p, folder in written.items()}
        )
        return list(written)

    def append_parts(
        self, name: str, df: DataFrame, partition_by: Column | str
    ) -> list[str]:
        """Append rows to a table partitioned by date or month, and return the affected partitions.

        Once a partition has too many directories, the smaller ones are compacted.
        """
        written = self._write_parts(name, df, partition_by)
        for partition, folder in written.items():
            folders = self.tables[name]["parts"].setdefault(partition, [])
            folders.append(folder)
            if len(folders) > layers.MAX_DELTAS + 1:
                self._compact_part(name, folders)
        return list(written)

    def clear(self, name: str) -> None:
        """Truncate a table, dropping all partitions and rows but keeping its schema."""
        self.tables[name] = {"parts": {}, "schema": self._entry(name)["schema"]}

    def leave_out(self, *names: str) -> None:
        """Drop tables from this release. They remain readable in earlier releases."""
        for name in names:
            self.tables.pop(name, None)

    def adopt(self, name: str, path: str) -> DataFrame:
        """Register existing Parquet data as an external table, without copying it."""
        location = SharedPath(self.store.spark, path)
        if not location.exists():
            raise MissingState(f"there is no table at {path}")
        self.tables[name] = {
            "parts": {_DEFAULT_PARTITION: [location.qualified()]},
            "schema": self.store.spark.read.parquet(path).schema.jsonValue(),
            "external": True,
        }
        return self.read(name)

    def share(self, name: str, source: str) -> None:
        """Shallow-clone the ``source`` table as ``name``, reusing its current data files."""
        self.tables[name] = deepcopy(self._entry(source))

    def new_folder(self, name: str) -> str:
        """Reserve and return the output path for replacing an entire table or CSV dataset."""
        self.tables[name] = {"parts": {_DEFAULT_PARTITION: [self._unused_folder(name)]}}
        return self.folder(name)

    def save_progress(self, label: str, **facts: Any) -> None:
        """Checkpoint the draft so ``Store.draft(resume=label)`` can resume an interrupted job."""
        self.facts.update(facts)
        self._save_as(_get_progress_path(self.number, label))

    def publish(self, **facts: Any) -> Release:
        """Commit the draft as the current release, adding the JSON-serializable ``facts``."""
        self.facts.update(facts)
        self._save_as(_get_release_path(self.number))
        return Release(self.store, self.number, self.tables, self.facts)

    def _add_delta(self, name: str, delta: layers.Delta) -> None:
        delta_entry = {
            "keys": self._unused_folder(name),
            "rows": self._unused_folder(name),
        }
        for df, folder in zip(delta, delta_entry.values()):
            layers.cluster_by_entity(df).write.parquet(f"{self.store.root}/{folder}")
        self._entry(name).setdefault("deltas", []).append(delta_entry)
        delta_entry["size"] = max(df.count() for df in self._deltas(name)[-1])

    def _compact_if_due(self, name: str) -> None:
        entry = self.tables[name]
        if "size" not in entry:
            entry["size"] = self._base(name, None).count()
        start = layers.find_compaction_start(
            [entry["size"], *(d["size"] for d in entry["deltas"])]
        )
        if start == 0:
            self.replace_entities(name, self.read(name))
        elif start is not None:
            merged_delta = layers.merge_deltas(self._deltas(name)[start - 1 :])
            del entry["deltas"][start - 1 :]
            self._add_delta(name, merged_delta)

    def _compact_part(self, name: str, folders: list[str]) -> None:
        start = layers.find_compaction_start(
            [self.store.path(folder).size() for folder in folders]
        )
        if start is not None:
            df = self._scan(self._schema(name), *folders[start:])
            folders[start:] = [self._unused_folder(name)]
            df = layers.cluster_by_entity(df) if layers.KEY_COLUMN in df.columns else df
            df.write.parquet(f"{self.store.root}/{folders[-1]}")

    def _write_parts(
        self, name: str, df: DataFrame, by: Column | str
    ) -> dict[str, str]:
        """Write partitioned data and return a mapping of partition names to directories.

        The source partition column stays in the files, so any set of partitions reads as one table.
        """
        folder = self._unused_folder(name)
        output_df = df.withColumn(
            "part", (col(by) if isinstance(by, str) else by).cast("string")
        )
        output_df.write.partitionBy("part").parquet(f"{self.store.root}/{folder}")
        self.tables.setdefault(name, {"parts": {}})["schema"] = df.drop(
            "part"
        ).schema.jsonValue()
        return {
            child.removeprefix("part="): f"{folder}/{child}"
            for child in self.store.path(folder).names()
            if child.startswith("part=")
        }

    def _unused_folder(self, name: str) -> str:
        folder = f"{name}/{self.number:08d}-{uuid.uuid4().hex[:12]}"
        self.store.path(folder).reserve()
        return folder

    def _save_as(self, relative_path: str) -> None:
        """Write the manifest to a temp file and rename it, so readers never see a partial write."""
        temp_file = self.store.path(f"drafts/{uuid.uuid4().hex}.tmp").reserve()
        temp_file.write_text(json.dumps({"tables": self.tables, "facts": self.facts}))
        try:
            temp_file.move_to(self.store.path(relative_path))
        except FileExistsError as error:
            raise StateConflict(f"another job has already written {error}") from error


def _get_release_path(version: int) -> str:
    return f"releases/{version:08d}.json"


def _get_progress_path(version: int, label: str) -> str:
    return f"drafts/{version:08d}-{label}.json"
