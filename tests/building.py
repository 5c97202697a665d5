"""Builders for small test tables and files. All names and places are fictional."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listpanel import Feeds
from listpanel.schemas import ARRIVAL_COLUMNS, FEEDS, FILES, Feed, build_schema

parse_date = datetime.date.fromisoformat

RUN_DATE = parse_date("2024-01-31")
END_OF_FILE = b"\x1a"


def make_arrow_table(columns: Sequence[str], rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the library's column types. Missing values default to null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(build_schema(columns)))


def table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(columns, rows), build_schema(columns))


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_feed_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Build feed rows, defaulting to the SDN list, ``RUN_DATE`` and an on-time arrival."""
    with_defaults = [
        {"program_cat": "SDN", "run_date": RUN_DATE, **row} for row in rows
    ]
    return [
        {
            "landed_at": datetime.datetime.combine(row["run_date"], datetime.time(17)),
            **row,
        }
        for row in with_defaults
    ]


def make_feed_df(spark: SparkSession, feed: Feed, rows: Iterable[Mapping]) -> DataFrame:
    """Build the DataFrame for one feed, with defaults from :func:`make_feed_rows`."""
    return table(spark, (*feed.columns, *ARRIVAL_COLUMNS), make_feed_rows(rows))


def make_feeds(spark: SparkSession, **rows_by_feed: Iterable[Mapping]) -> Feeds:
    """Build all four feeds from rows keyed by feed name. Omitted feeds are empty."""
    return Feeds._make(
        make_feed_df(spark, feed, rows_by_feed.get(feed.name, [])) for feed in FEEDS
    )


def write_delivery(directory: Path, contents: Mapping[str, bytes | None]) -> str:
    """Write a delivery. Unspecified files contain only the EOF marker; ``None`` omits a file."""
    for file in FILES:
        content = contents.get(file.name, END_OF_FILE)
        if content is not None:
            (directory / file.path).parent.mkdir(parents=True, exist_ok=True)
            (directory / file.path).write_bytes(content)
    return str(directory)


def write_listing_delivery(directory: Path, countries: Mapping[int, str]) -> str:
    """Write a delivery that lists each entity number with one address in the given country."""
    entities = "".join(f"{n},NAME {n}\r\n" for n in countries)
    addresses = "".join(
        f"{n},{n}0,Street,Town,{country}\r\n" for n, country in countries.items()
    )
    return write_delivery(
        directory, {"sdn.csv": entities.encode(), "add.csv": addresses.encode()}
    )
