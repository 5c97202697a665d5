"""Null handling, normalisation and parsing for the publisher's text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    split,
    trim,
    when,
)

# The strings that pandas treats as null when reading a CSV file.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The publisher's placeholder for an empty field. Cleaning treats it as data and preserves it.
NULL_PLACEHOLDER = "-0-"

_NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)
_MAX_NULL_TOKEN_LENGTH = max(map(len, NULL_TOKENS))


def _null_token_predicate_sql(name: str) -> str:
    """Build the null token predicate, checking length first to avoid hashing longer values."""
    quoted = quote(name)
    return f"octet_length({quoted}) <= {_MAX_NULL_TOKEN_LENGTH} AND {quoted} IN ({_NULL_TOKENS_SQL})"


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_null_token(name: str) -> Column:
    """Check whether the value is a null token. Returns null for null input."""
    return expr(_null_token_predicate_sql(name))


def nullify_null_token(name: str) -> Column:
    """Replace null tokens with null, leaving other values unchanged."""
    return expr(f"if({_null_token_predicate_sql(name)}, NULL, {quote(name)})")


def nullify_blank(text: Column | str) -> Column:
    """Replace null tokens, the null placeholder and space-only values with null."""
    value = col(text) if isinstance(text, str) else text
    is_token = array_contains(expr(f"array({_NULL_TOKENS_SQL})"), value)
    return when(~is_token & ~trim(value).isin("", NULL_PLACEHOLDER), value)


def normalise_text(text: Column | str) -> Column:
    """Lowercase the text and separate its words with single spaces. Blank values become empty.

    This removes differences in case, punctuation and spacing. Accents and word order are preserved.
    """
    normalised = regexp_replace(lower(nullify_blank(text)), r"[^\p{L}\p{N}]+", " ")
    return coalesce(trim(normalised), lit(""))


def parse_program_codes(name: str = "program") -> Column:
    """Split a value such as ``ALPHA] [BETA`` into distinct, non-blank codes. Never returns null."""
    codes = split(trim(coalesce(name, lit(""))), r" *\] \[ *")
    return array_except(codes, expr(f"array({_NULL_TOKENS_SQL}, '{NULL_PLACEHOLDER}')"))
