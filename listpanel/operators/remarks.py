"""Reassemble free-text entity remarks and parse them into typed items."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat_ws,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from listpanel.functions.text import normalise_text, nullify_blank
from listpanel.operators.feeds import main_records, with_min_child_value

LINK_LABEL = "Linked To:"

# Prefixes that the publisher uses to mark an item's type.
ITEM_LABELS = (
    "DOB",
    "POB",
    "nationality",
    "Passport",
    "Tax ID",
    "Registration Number",
    "Hull Number",
    "Serial Number",
    "Website",
    LINK_LABEL,
)

_LABEL_PATTERN = rf"\A({'|'.join(map(re.escape, ITEM_LABELS))}) "


def with_full_remarks(entities: DataFrame, comments: DataFrame) -> DataFrame:
    """Append each entity's longest comment to the truncated ``remarks`` of its primary record."""
    longest_first = struct((-length("remarks_cont")).alias("shortness"), "remarks_cont")
    non_blank = comments.filter(nullify_blank("remarks_cont").isNotNull())
    records = with_min_child_value(
        main_records(entities), non_blank, longest_first, "comment"
    )
    full_remarks = concat_remarks("remarks", "comment.remarks_cont")
    return records.withColumn("remarks", full_remarks).drop("comment")


def concat_remarks(remarks_col: str, continuation_col: str) -> Column:
    """Concatenate remarks and their continuation with no separator, as they may split mid-word."""
    return concat_ws("", nullify_blank(remarks_col), nullify_blank(continuation_col))


def remark_items(records: DataFrame) -> DataFrame:
    """Explode each record's ``remarks`` into numbered items, with their label as ``kind``."""
    label = col("label")
    return (
        records.select(
            "ent_num", posexplode(_pieces("remarks")).alias("index", "piece")
        )
        .withColumn("label", regexp_extract("piece", _LABEL_PATTERN, 1))
        .select(
            "ent_num",
            (col("index") + 1).alias("item_no"),
            when(label == "", "other").otherwise(label).alias("kind"),
            trim(substr("piece", length(label) + 1)).alias("item_value"),
        )
    )


def extract_linked_names(remarks_col: str = "remarks") -> Column:
    """Return the distinct, non-empty normalised names that the remarks link to."""
    prefix = f"{LINK_LABEL} "
    links = F.filter(_pieces(remarks_col), lambda item: item.startswith(prefix))
    names = transform(
        links, lambda item: normalise_text(trim(substr(item, lit(len(prefix)))))
    )
    return array_distinct(array_remove(names, ""))


def _pieces(remarks_col: str) -> Column:
    items = split(regexp_replace(remarks_col, r"\.\z", ""), "; ")
    return array_remove(transform(items, lambda item: trim(item)), "")
