"""Read landed deliveries: directories containing the eight headerless CSV files of a download."""

from __future__ import annotations

import datetime
import hashlib
import logging
import re
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from listpanel.errors import DeliveryRefused
from listpanel.functions.records import (
    field_value,
    may_have_bad_record_boundary,
    record_error_reason,
    with_fields,
)
from listpanel.operators.feeds import Feeds, stack
from listpanel.schemas import (
    FEEDS,
    FILES,
    NUMBER_COLUMNS,
    RECORD_COLUMNS,
    Feed,
    FeedFile,
    build_schema,
)
from listpanel.session import run_concurrently
from listpanel.sources.csv_records import CR_LF, LF, read_csv_records, sniff_line_end
from listpanel.sources.paths import SharedPath
from listpanel.sources.scratch import materialize_with_metric

logger = logging.getLogger(__name__)

_DATED_FOLDER_PATTERN = re.compile(r"(?:run_date=)?(\d{4}-\d\d-\d\d)")
_UNEXPECTED_FILE = "unexpected.txt"


@dataclass(frozen=True)
class DeliveryContents:
    """A delivery's parsed feeds and record counts. ``damage`` summarizes bad records per feed."""

    feeds: Feeds
    kept_records: int
    bad_records: int
    damage: list[str]


@dataclass(frozen=True)
class Delivery:
    """A single download. Each of its eight files may also be a directory of part files.

    Records may end in any mix of LF and CRLF, and quoted fields may contain either. A byte-order
    mark (BOM) at the start of a file is stripped; anywhere else it is treated as data.
    """

    spark: SparkSession
    folder: str
    run_date: datetime.date

    @cached_property
    def identity(self) -> str:
        """A fingerprint that changes when any file in the delivery is rewritten."""
        stats = [(path.qualified(), *path.stamp()) for path in map(self._path, FILES)]
        return (
            f"{self.run_date}-{hashlib.sha256(repr(stats).encode()).hexdigest()[:16]}"
        )

    @cached_property
    def missing(self) -> list[FeedFile]:
        """The expected files that are missing or empty."""
        return [file for file in FILES if self._path(file).size() == 0]

    def require_all_files(self) -> None:
        """Raise :class:`DeliveryRefused` if a file is missing or empty."""
        if self.missing:
            raise self.refusal(
                f"missing or empty: {', '.join(file.path for file in self.missing)}"
            )

    def read(self) -> Feeds:
        """Read clean, typed rows. Raises :class:`DeliveryRefused` on missing or malformed files."""
        self.require_all_files()
        contents = self.load()
        if contents.bad_records:
            raise self.refusal(f"bad records: {'; '.join(contents.damage)}")
        return contents.feeds

    def load(self) -> DeliveryContents:
        """Parse the available files into scratch tables, counting bad records in the same pass."""
        staged = run_concurrently(
            self.spark, *(partial(self._stage, feed) for feed in FEEDS)
        )
        feed_dfs, feed_metrics = zip(*staged)
        return DeliveryContents(
            Feeds._make(
                df.withColumn("run_date", lit(self.run_date)) for df in feed_dfs
            ),
            kept_records=sum(metrics.kept for metrics in feed_metrics),
            bad_records=sum(metrics.bad for metrics in feed_metrics),
            damage=[
                f"{metrics.bad} in {feed.name} ({', '.join(sorted(metrics.reasons))})"
                for feed, metrics in zip(FEEDS, feed_metrics)
                if metrics.bad
            ],
        )

    def records(self) -> DataFrame:
        """Return the raw text of every record in the available files, for diagnostics."""
        files = [file for file in FILES if file not in self.missing]
        if not files:
            raise self.refusal("it holds none of the expected files")
        dfs = run_concurrently(
            self.spark, *(partial(self._record_texts, file) for file in files)
        )
        tagged_dfs = (
            df.withColumn("file_name", lit(file.name)) for file, df in zip(files, dfs)
        )
        metadata = {
            "record_id": monotonically_increasing_id(),
            "run_date": lit(self.run_date),
        }
        return stack(tagged_dfs).withColumns(metadata).select(*RECORD_COLUMNS)

    def refusal(self, reason: str) -> DeliveryRefused:
        """Build the exception used to reject this delivery."""
        return DeliveryRefused(
            f"delivery of {self.run_date} in {self.folder}: {reason}"
        )

    def _path(self, file: FeedFile) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/{file.path}")

    def _record_texts(self, file: FeedFile, *, guess: bool = False) -> DataFrame:
        """Read raw records. ``guess`` allows CRLF splitting; ``in_doubt`` flags suspect splits."""
        path = f"{self.folder}/{file.path}"
        if file in self.missing:
            return self.spark.sql("SELECT '' AS record_text, false AS in_doubt").filter(
                "false"
            )
        if guess and sniff_line_end(self.spark, path) == CR_LF:
            lines_df = self.spark.read.text(path, lineSep=CR_LF).toDF("record_text")
            return lines_df.withColumn("in_doubt", may_have_bad_record_boundary())
        return read_csv_records(self.spark, path).selectExpr(
            "record_text", "false AS in_doubt"
        )

    def _stage(self, feed: Feed, *, guess: bool = True) -> tuple[DataFrame, Row]:
        """Materialize a feed's typed rows and return them with their validation metrics.

        The publisher ends records with CRLF and uses a bare LF for line breaks within fields. Files
        that start with this convention are split on CRLF in a single pass. If any resulting record
        boundary is suspect, the feed is read again with the quote-aware parser.
        """
        records_df = stack(
            self._record_texts(file, guess=guess).withColumn(
                "program_cat", lit(file.program_cat)
            )
            for file in FILES
            if file.feed is feed
        )
        second_column = feed.columns[1]
        error = record_error_reason(
            lit(len(feed.columns)), lit(second_column in NUMBER_COLUMNS)
        )
        typed_columns = [
            field_value(position).try_cast(column.dataType).alias(column.name)
            for position, column in enumerate(build_schema(feed.columns))
        ]
        parsed_df = (
            with_fields(records_df)
            .withColumn("fault", error)
            .select(*typed_columns, "program_cat", "fault", "in_doubt")
            .filter(f"{second_column} IS NOT NULL OR fault IS NOT NULL OR in_doubt")
        )
        metrics_expr = struct(
            count_if(isnull("fault")).alias("kept"),
            count("fault").alias("bad"),
            collect_set("fault").alias("reasons"),
            bool_or("in_doubt").alias("in_doubt"),
        )
        staged_df, metrics = materialize_with_metric(parsed_df, metrics_expr)
        if metrics.in_doubt:
            return self._stage(feed, guess=False)
        return staged_df.drop("fault", "in_doubt"), metrics


def find_deliveries(spark: SparkSession, landing_dir: str) -> list[Delivery]:
    """List the deliveries in a landing directory, in date order.

    Each is a directory named like ``2024-01-31`` or ``run_date=2024-01-31``. Other entries are
    ignored, so a download can be written under a temporary name and renamed once complete.
    """
    deliveries: dict[datetime.date, Delivery] = {}
    for name in SharedPath(spark, landing_dir).names():
        folder = f"{landing_dir}/{name}"
        date_match = _DATED_FOLDER_PATTERN.fullmatch(name)
        if date_match and not SharedPath(spark, folder).is_file():
            with suppress(ValueError):
                run_date = datetime.date.fromisoformat(date_match[1])
                deliveries.setdefault(run_date, Delivery(spark, folder, run_date))
    return [deliveries[run_date] for run_date in sorted(deliveries)]


@contextmanager
def skipping_refusal() -> Iterator[None]:
    """Log and suppress :class:`DeliveryRefused` so that later deliveries are still processed."""
    try:
        yield
    except DeliveryRefused as error:
        logger.warning("refused %s", error)


def read_accepted(spark: SparkSession, deliveries: Iterable[Delivery]) -> Feeds:
    """Union the clean rows of all deliveries, skipping rejected deliveries."""

    def try_read(delivery: Delivery) -> Feeds | None:
        with skipping_refusal():
            return delivery.read()
        return None

    results = run_concurrently(
        spark, *(partial(try_read, delivery) for delivery in deliveries)
    )
    accepted = [feeds for feeds in results if feeds is not None]
    return Feeds._make(map(stack, zip(*accepted))) if accepted else Feeds.empty(spark)


def restore_deliveries(
    records_df: DataFrame, landing_dir: str, lf_files: Collection[str] = ()
) -> list[Delivery]:
    """Restore archived text records to a landing directory for replay as new deliveries.

    Records end in CRLF, except in the files named in ``lf_files``. ``landing_dir`` must not exist
    yet. Returns the deliveries in date order.
    """
    spark = records_df.sparkSession
    name = col("file_name")
    text = col("record_text")
    file_paths = {file.name: file.path for file in FILES}
    carriage_return = when(name.isin(list(lf_files)), "").otherwise("\r")
    # Prepend an empty record so a BOM is never at the start of a file, where readers would drop it.
    prefix = when(
        text.startswith("\ufeff"), concat(carriage_return, lit(LF))
    ).otherwise("")
    lines_df = records_df.select(
        "run_date",
        when(name.isin(list(file_paths)), name)
        .otherwise(_UNEXPECTED_FILE)
        .alias("file_name"),
        concat(prefix, text, carriage_return).alias("line"),
    )
    lines_df.write.partitionBy("run_date", "file_name").text(landing_dir, lineSep=LF)
    deliveries = find_deliveries(spark, landing_dir)
    for folder in (SharedPath(spark, delivery.folder) for delivery in deliveries):
        for partition_dir in folder.names():
            file_name = partition_dir.removeprefix("file_name=")
            folder.child(partition_dir).move_to(
                folder.child(file_paths.get(file_name, file_name))
            )
    return deliveries
