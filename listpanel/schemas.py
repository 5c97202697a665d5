"""The publisher's file layouts and the schemas of the tables derived from them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MAIN_LIST = "SDN"
CONSOLIDATED_LIST = "NSDN"
LISTS = (MAIN_LIST, CONSOLIDATED_LIST)

NUMBER_COLUMNS = ("ent_num", "add_num", "alt_num")
TRACKING_DATE_COLUMNS = ("rep_date", "removal_date", "add_date")
METRICS = ("levels", "additions", "removals", "change")

_COLUMN_TYPES = {
    **dict.fromkeys((*NUMBER_COLUMNS, "record_id", "population"), LongType()),
    **dict.fromkeys((*TRACKING_DATE_COLUMNS, "run_date", "date"), DateType()),
    **dict.fromkeys((*METRICS, "data_year"), IntegerType()),
    "landed_at": TimestampNTZType(),
    "gdp": DoubleType(),
}


def build_schema(columns: Iterable[str]) -> StructType:
    """Build a schema for ``columns``. Each name has one type across tables, string by default."""
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in columns]
    )


@dataclass(frozen=True)
class Feed:
    """A source file layout: its positional columns and record key."""

    name: str
    key: str
    columns: tuple[str, ...]

    @property
    def fields(self) -> tuple[str, ...]:
        """The columns after the entity number. The first is always populated in a valid record."""
        return self.columns[1:]

    @property
    def text_columns(self) -> tuple[str, ...]:
        """All columns except the numeric record identifiers."""
        return tuple(name for name in self.columns if name not in NUMBER_COLUMNS)


# The publisher's four layouts, with columns in file order.
ENTITIES = Feed(
    name="entities",
    key="ent_num",
    columns=(
        "ent_num",
        "sdn_name",
        "sdn_type",
        "program",
        "title",
        "call_sign",
        "vess_type",
        "tonnage",
        "grt",
        "vess_flag",
        "vess_owner",
        "remarks",
    ),
)
ADDRESSES = Feed(
    name="addresses",
    key="add_num",
    columns=("ent_num", "add_num", "address", "locality", "country", "add_remarks"),
)
ALIASES = Feed(
    name="aliases",
    key="alt_num",
    columns=("ent_num", "alt_num", "alt_type", "alt_name", "alt_remarks"),
)
COMMENTS = Feed(name="comments", key="ent_num", columns=("ent_num", "remarks_cont"))
FEEDS = (ENTITIES, ADDRESSES, ALIASES, COMMENTS)


@dataclass(frozen=True)
class FeedFile:
    """A file in a delivery, with its path relative to the delivery directory."""

    path: str
    feed: Feed
    program_cat: str

    @property
    def name(self) -> str:
        """The file name without its directory."""
        return self.path.rpartition("/")[2]


# The eight files in a delivery, using the publisher's file names.
FILES = (
    FeedFile("sdn.csv", ENTITIES, MAIN_LIST),
    FeedFile("add.csv", ADDRESSES, MAIN_LIST),
    FeedFile("alt.csv", ALIASES, MAIN_LIST),
    FeedFile("sdn_comments.csv", COMMENTS, MAIN_LIST),
    FeedFile("consolidated/cons_prim.csv", ENTITIES, CONSOLIDATED_LIST),
    FeedFile("consolidated/cons_add.csv", ADDRESSES, CONSOLIDATED_LIST),
    FeedFile("consolidated/cons_alt.csv", ALIASES, CONSOLIDATED_LIST),
    FeedFile("consolidated/cons_comments.csv", COMMENTS, CONSOLIDATED_LIST),
)

# Additions and removals are tracked per entity-country pair; a payload is a flattened record.
PAIR_KEY = ("ent_num", "country")
PAYLOAD_COLUMNS = (
    "ent_num",
    *(name for feed in FEEDS for name in feed.fields),
    "program_cat",
)

SNAPSHOT_COLUMNS = (*PAYLOAD_COLUMNS, "rep_date")
HISTORY_COLUMNS = (*PAYLOAD_COLUMNS, *TRACKING_DATE_COLUMNS)
PANEL_COLUMNS = ("country", "date", "yrqtr", "yrmon", *METRICS)
ARRIVAL_COLUMNS = ("program_cat", "run_date", "landed_at")
RECORD_COLUMNS = ("record_id", "run_date", "file_name", "record_text")
INDICATOR_COLUMNS = ("country", "data_year", "world_region", "population", "gdp")


def order_history_columns(columns: Iterable[str]) -> list[str]:
    """Return history columns in schema order, followed by any other columns in input order."""
    rank = {name: index for index, name in enumerate(HISTORY_COLUMNS)}
    return sorted(columns, key=lambda name: rank.get(name, len(rank)))
