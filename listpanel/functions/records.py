"""Parsing and record validation for the publisher's CSV dialect.

Quotes are escaped by doubling, and backslashes are literal. Records are parsed with string
functions, because Spark's CSV parser fails on very wide records and reads some characters, such as
a byte-order mark, differently at the start of a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

from listpanel.functions.text import NULL_TOKENS

_FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+")?+[^,]*+),'
_NUMBER_PATTERN = r"\A *[0-9]{1,18} *\z"
_VALID_QUOTING_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|[^,"\n]*+)(?:,|\z))*+\z'


def with_fields(records_df: DataFrame) -> DataFrame:
    """Split ``record_text`` into a raw ``fields`` array, preserving empty fields and quotes."""
    text = coalesce("record_text", lit(""))
    regex_fields = regexp_extract_all(concat(text, lit(",")), lit(_FIELD_PATTERN), 1)
    fields = when(text.contains('"'), regex_fields).otherwise(split(text, ","))
    # Wrap in a generator so each record is parsed once, however many filters reference its fields.
    return records_df.withColumn("fields", explode(array(fields)))


def field_value(position: int) -> Column:
    """Return the unquoted ``fields`` element at a position; null if missing or a null token."""
    field = f"get(fields, {position})"
    null_tokens_sql = ", ".join(f"'{token}', '\"{token}\"'" for token in NULL_TOKENS)
    max_token_length = max(map(len, NULL_TOKENS)) + 2
    return expr(f"""CASE
            WHEN octet_length({field}) <= {max_token_length} AND {field} IN ({null_tokens_sql}) THEN NULL
            WHEN startswith({field}, '"') AND endswith({field}, '"')
            THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
            ELSE {field}
        END""")


def record_error_reason(max_fields: Column, second_is_number: Column) -> Column:
    """Return the validation error for a record's ``fields``, or null if the record is valid.

    A record whose second field is null is a placeholder line, so its first field is not validated.
    """
    first_field = field_value(0)
    second_field = field_value(1)
    return (
        when(size("fields") > max_fields, "too_many_fields")
        .when(
            second_field.isNotNull() & ~first_field.rlike(_NUMBER_PATTERN),
            "bad_ent_num",
        )
        .when(second_is_number & ~second_field.rlike(_NUMBER_PATTERN), "bad_number")
    )


def may_have_bad_record_boundary() -> Column:
    """Check whether ``record_text`` may be several concatenated records or a partial record."""
    text = col("record_text")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    return when(text.contains("\n"), ~text.rlike(_VALID_QUOTING_PATTERN)).otherwise(
        quote_count % 2 == 1
    )
