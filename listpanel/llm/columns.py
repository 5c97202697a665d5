"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    encode,
    get,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

MAX_ID = 2**63 - 1
BYTES_PER_CODE_POINT = 4


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def document_key() -> Column:
    """Build a key that sorts documents by id, with a text hash to distinguish null or duplicate ids."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return struct(doc_id.alias("doc_id"), xxhash64("text").alias("text_hash"))


def stash_input_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Select the working columns, then all input columns under temporary names to avoid collisions."""
    stashed_names = (f"_input_{i}" for i in range(len(rows.columns)))
    return rows.select(*working_columns.values(), "*").toDF(
        *working_columns, *stashed_names
    )


def get_stashed_column(input_df: DataFrame, name: str) -> Column:
    """Reference a column renamed by :func:`stash_input_columns` to avoid shuffling large values twice."""
    return col(f"_input_{[column.lower() for column in input_df.columns].index(name)}")


def restore_input_columns(
    rows: DataFrame, input_df: DataFrame, **results: Column
) -> DataFrame:
    """Undo :func:`stash_input_columns` and add the result columns, replacing any of the same name."""
    columns = {name: col(f"_input_{i}") for i, name in enumerate(input_df.columns)}
    for name in input_df.columns:
        if name.lower() in results and name not in results:
            del columns[name]
    return rows.select(
        *(column.alias(name) for name, column in (columns | results).items())
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a value that is evaluated once, however often array functions reference it."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_sums(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes.

    ``combine`` can be any associative operation with 0 as its identity element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, scan_step)

    return bind_once(numbers, scan)


def encode_utf32(text: Column) -> Column:
    """Encode text at four bytes per code point, which unlike a string allows constant-time indexing."""
    return encode(text, "UTF-32")
