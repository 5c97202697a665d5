"""Validation of deliveries stored as raw CSV text, one row per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from listpanel.functions.records import field_value, record_error_reason, with_fields
from listpanel.schemas import ADDRESSES, ALIASES, FEEDS, FILES, Feed

_FILE_NAMES = [file.name for file in FILES]


def inspect_records(records: DataFrame) -> DataFrame:
    """Return the records of the eight expected files, with an error ``reason`` if invalid.

    ``is_placeholder`` marks records whose second field is null.
    """

    def belongs_to(*feeds: Feed) -> Column:
        return col("file_name").isin(
            [file.name for file in FILES if file.feed in feeds]
        )

    field_count = coalesce(
        *(when(belongs_to(feed), len(feed.columns)) for feed in FEEDS)
    )
    return with_fields(records.filter(col("file_name").isin(_FILE_NAMES))).select(
        *records.columns,
        record_error_reason(
            field_count, second_is_number=belongs_to(ADDRESSES, ALIASES)
        ).alias("reason"),
        field_value(1).isNull().alias("is_placeholder"),
    )


def bad_records(records: DataFrame) -> DataFrame:
    """Return the records that fail their delivery, with the error reason and original text."""
    invalid_records = inspect_records(records).filter("reason IS NOT NULL")
    return invalid_records.select(
        "record_id", "run_date", "file_name", "reason", "record_text"
    )


def validate_deliveries(records: DataFrame) -> DataFrame:
    """Return record counts and a status per expected file, and whether its delivery is accepted."""
    file_counts = (
        inspect_records(records)
        .groupBy("run_date", "file_name")
        .agg(
            count("*").alias("records"),
            count("reason").alias("bad"),
            count_if(isnull("reason") & col("is_placeholder")).alias("dropped"),
        )
    )
    expected_files = records.select("run_date").distinct()
    expected_files = expected_files.withColumn("file_name", explode(lit(_FILE_NAMES)))
    status = (
        when(col("records") == 0, "missing").when(col("bad") > 0, "bad").otherwise("ok")
    )
    all_ok = bool_and(col("status") == "ok").over(Window.partitionBy("run_date"))
    return (
        expected_files.join(file_counts, ["run_date", "file_name"], "left")
        .fillna(0)
        .withColumns({"kept": expr("records - bad - dropped"), "status": status})
        .withColumn("accepted", all_ok)
    )
