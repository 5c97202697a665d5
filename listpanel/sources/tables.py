"""Read the Parquet tables in a data directory with explicit schemas."""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from listpanel.errors import MissingState
from listpanel.functions.calendar import Calendar
from listpanel.operators.feeds import Feeds, clean
from listpanel.schemas import (
    ARRIVAL_COLUMNS,
    ENTITIES,
    FEEDS,
    HISTORY_COLUMNS,
    INDICATOR_COLUMNS,
    RECORD_COLUMNS,
    Feed,
    build_schema,
)
from listpanel.sources.paths import SharedPath


@dataclass(frozen=True)
class DataFolder:
    """A data directory in which each ``<table>.parquet`` is a file or a directory of files.

    Only the requested tables need to exist. ``files_per_batch`` limits how many files a stream
    reads from each table per micro-batch; by default, a micro-batch reads all new files.
    """

    spark: SparkSession
    root: str
    files_per_batch: int | None = None

    @property
    def history_path(self) -> str:
        """The path to the initial history table."""
        return self._path("prior_history")

    def history(self) -> DataFrame:
        """Read the initial history table that the jobs start from."""
        return self._read("prior_history", HISTORY_COLUMNS)

    def records(self) -> DataFrame:
        """Read the raw CSV records of deliveries archived as text."""
        return self._read("feed_records", RECORD_COLUMNS)

    def indicators(self) -> DataFrame:
        """Read the external indicators by country and year."""
        return self._read("country_years", INDICATOR_COLUMNS)

    @cached_property
    def runs(self) -> Calendar:
        """The dates of all archived downloads, including those with no clean rows."""
        return Calendar.of(self.raw(ENTITIES), "run_date")

    @property
    def first_run(self) -> datetime.date:
        """The date of the earliest archived download."""
        if not self.runs:
            raise MissingState(f"no download is archived in {self.root}")
        return self.runs.dates[0]

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw archived rows."""
        return self._read(f"feed_{feed.name}", (*feed.columns, *ARRIVAL_COLUMNS))

    def clean(self, feed: Feed) -> DataFrame:
        """Read and clean a feed."""
        return clean(self.raw(feed), feed)

    def latest(self, feed: Feed) -> DataFrame:
        """Return a feed's clean rows for the latest run."""
        return self.clean(feed).filter(self.runs[-1:].contains("run_date"))

    def raw_feeds(self) -> Feeds:
        """Read all four raw feeds."""
        return Feeds._make(map(self.raw, FEEDS))

    def feeds(self) -> Feeds:
        """Read and clean all four feeds."""
        return self.raw_feeds().map(clean)

    def stream(self, feed: Feed) -> DataFrame:
        """Stream a feed's raw rows as files arrive in its table."""
        reader = self.spark.readStream.schema(
            build_schema((*feed.columns, *ARRIVAL_COLUMNS))
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = self._path(f"feed_{feed.name}")
        if SharedPath(self.spark, path).is_file():
            # A file stream source needs a directory or glob, so use a glob matching only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.parquet(path)

    def streams(self) -> Feeds:
        """Return all four raw feeds as streaming DataFrames."""
        return Feeds._make(map(self.stream, FEEDS))

    def _read(self, table_name: str, columns: tuple[str, ...]) -> DataFrame:
        return self.spark.read.schema(build_schema(columns)).parquet(
            self._path(table_name)
        )

    def _path(self, table_name: str) -> str:
        path = f"{self.root}/{table_name}.parquet"
        if not SharedPath(self.spark, path).exists():
            raise MissingState(f"there is no table at {path}")
        return path
