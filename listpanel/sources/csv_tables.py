"""Read and write the history and panel as the CSV datasets that researchers exchange.

A dataset is a directory of UTF-8 part files, each with a header. Spark's defaults would trim values
and escape with backslashes, causing unchanged rows to be detected as new versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    lower,
    raise_error,
    regexp_replace,
    size,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from listpanel.errors import MissingState
from listpanel.functions.records import field_value, with_fields
from listpanel.schemas import (
    NUMBER_COLUMNS,
    PAIR_KEY,
    PANEL_COLUMNS,
    PAYLOAD_COLUMNS,
    TRACKING_DATE_COLUMNS,
    order_history_columns,
    build_schema,
)
from listpanel.sources.csv_records import read_csv_records
from listpanel.sources.paths import SharedPath

# Fields may contain line breaks, so most readers cannot split a file. Cap the file size instead.
RECORDS_PER_FILE = 250_000

# Without the second option, Spark's parser treats U+0000 as an escape character and drops it.
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_RECORD_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Header names that existing consumers expect, for columns whose headers are not lowercase.
_LEGACY_HEADERS = {
    **{name: name.capitalize() for name in (*PAYLOAD_COLUMNS, "rep_date", "date")},
    "sdn_name": "SDN_name",
    "sdn_type": "SDN_type",
    "grt": "GRT",
}


def with_legacy_headers(rows: DataFrame) -> DataFrame:
    """Rename history or panel columns to their legacy headers, such as ``Country`` and ``Date``."""
    return rows.withColumnsRenamed(_LEGACY_HEADERS)


def write_csv(rows: DataFrame, path: str, *, whole: bool = False) -> None:
    """Write a new dataset, preserving values exactly. ``whole`` writes one file per partition."""
    max_records = 0 if whole else RECORDS_PER_FILE
    rows.write.options(
        header=True, maxRecordsPerFile=max_records, **_RECORD_CSV_OPTIONS
    ).csv(path)


def write_panel_csv(panel: DataFrame, path: str) -> None:
    """Write the panel as a new dataset, globally sorted by country and date."""
    write_csv(panel.orderBy("country", "date"), path)


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved panel, preserving country names even if they match a null token."""
    return _read(spark, path, build_schema(PANEL_COLUMNS)).fillna({"country": ""})


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed history from a CSV file or dataset written by this library or by pandas.

    Columns are matched by header name, ignoring order and case; unknown columns are appended as
    strings. Null tokens become null. The job fails on an unparseable number or date, a record with
    extra fields, or a part file with a mismatched header. A single large file is read in parallel.
    """
    header = [name.lower() for name in _read(spark, path).columns]
    missing_columns = [
        name for name in (*PAIR_KEY, *TRACKING_DATE_COLUMNS) if name not in header
    ]
    if missing_columns:
        raise ValueError(
            f"{path} is not a history: it lacks {', '.join(missing_columns)}"
        )
    values = {name: field_value(position) for position, name in enumerate(header)}
    names = array(
        *(coalesce(lower(value), lit(name)) for name, value in values.items())
    )
    is_header = col("line") == 0
    is_malformed = (size("fields") > len(header)) | (is_header & (names != lit(header)))
    error = raise_error(concat(lit("does not fit the header: "), col("record_text")))
    is_data_row = when(is_malformed, error).otherwise(
        ~is_header & (col("record_text") != "")
    )
    records_df = with_fields(read_csv_records(spark, path)).where(is_data_row)
    columns = order_history_columns(header)
    untyped_df = records_df.select(*(values[name].alias(name) for name in columns))
    cast_columns = [
        name for name in columns if name in (*NUMBER_COLUMNS, *TRACKING_DATE_COLUMNS)
    ]
    return untyped_df.withColumns({name: _cast_or_fail(name) for name in cast_columns})


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset from :func:`write_csv`, adding each row's CSV text as ``record_text``."""
    df = _read(spark, path, schema, lineSep=_RECORD_CSV_OPTIONS["lineSep"])
    return df.withColumn("record_text", to_csv(struct("*"), _RECORD_CSV_OPTIONS))


def _read(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: str
) -> DataFrame:
    """Read CSV, failing if a part file's header does not match the schema."""
    if not SharedPath(spark, path).exists():
        raise MissingState(f"there is no CSV data at {path}")
    reader = spark.read.options(header=True, multiLine=True, enforceSchema=False)
    return reader.options(**_QUOTE_ESCAPE_OPTIONS, **options).csv(path, schema=schema)


def _cast_or_fail(name: str) -> Column:
    raw_value = col(name)
    if name in TRACKING_DATE_COLUMNS:
        parsed_value = raw_value.try_cast("date")
    else:
        # pandas writes 12 as 12.0 in columns with nulls. A double loses precision on large values.
        parsed_value = regexp_replace(raw_value, r"\.0*\z", "").try_cast("long")
    error = raise_error(concat(lit(f"unreadable {name}: "), raw_value))
    return when(raw_value.isNotNull(), coalesce(parsed_value, error))
