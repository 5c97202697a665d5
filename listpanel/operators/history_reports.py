"""Data quality checks and reports computed from the stored history."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from listpanel.functions.countries import map_panel_country
from listpanel.functions.text import normalise_text
from listpanel.operators.feeds import stack
from listpanel.operators.panel import build_lifetimes, get_panel_dates
from listpanel.schemas import (
    ADDRESSES,
    ALIASES,
    COMMENTS,
    ENTITIES,
    PAIR_KEY,
    PAYLOAD_COLUMNS,
    TRACKING_DATE_COLUMNS,
)

# Maps each amendment flag to the columns checked for new values in later versions of a pair.
AMENDMENT_ASPECTS = {
    "new_details": ENTITIES.fields,
    "new_program": ("program",),
    "new_address": ADDRESSES.fields,
    "new_alias": ALIASES.fields,
    "new_comment": COMMENTS.fields,
    "new_list": ("program_cat",),
}


def audit_history(history: DataFrame) -> DataFrame:
    """Count integrity violations per pair and rule. A valid history returns no rows."""
    not_month_end = " OR ".join(
        f"{name} != last_day({name})" for name in TRACKING_DATE_COLUMNS
    )
    violation_exprs = {
        "repeated_payload": f"count(*) - count(DISTINCT struct({', '.join(PAYLOAD_COLUMNS)}))",
        "several_add_dates": "count(DISTINCT add_date) - 1",
        "added_after_report": "count_if(add_date > rep_date)",
        "removed_too_early": "count_if(removal_date <= rep_date)",
        "not_month_end": f"count_if({not_month_end})",
    }
    return (
        history.groupBy(*PAIR_KEY)
        .agg(*(F.expr(expr).alias(rule) for rule, expr in violation_exprs.items()))
        .unpivot(list(PAIR_KEY), list(violation_exprs), "rule_name", "offences")
        .filter("offences > 0")
    )


def audit_country_labels(history: DataFrame, indicators: DataFrame) -> DataFrame:
    """Report how the panel maps each country label and whether it joins to the indicators.

    An unmatched label gets a ``suggestion`` if it differs only in case or punctuation.
    """
    labels = (
        history.groupBy(col("country").alias("raw_country"))
        .agg(count_distinct("ent_num").alias("entities"))
        .withColumn("country", map_panel_country("raw_country"))
        .withColumn("folded", when(isnotnull("country"), normalise_text("country")))
    )
    spellings = indicators.groupBy(normalise_text("country").alias("folded")).agg(
        collect_set("country").alias("spellings")
    )
    treatment = (
        when(isnull("country"), "excluded")
        .when(col("country") != col("raw_country"), "recoded")
        .otherwise("kept")
    )
    has_match = coalesce(array_contains("spellings", col("country")), lit(False))
    return labels.join(spellings, "folded", "left").select(
        "raw_country",
        "country",
        treatment.alias("treatment"),
        "entities",
        has_match.alias("has_indicators"),
        when(~has_match, array_min("spellings")).alias("suggestion"),
    )


def reconcile_panel(history: DataFrame) -> DataFrame:
    """Reconcile each country's final panel level with its number of open listings.

    ``final_level`` equals ``open_lifetimes`` minus ``lost_additions`` plus ``lost_removals``.
    """
    dates = get_panel_dates(history)
    is_open = isnull("removal_date")
    is_addition_counted = dates.contains("add_date")
    is_removal_counted = ~is_open & dates[1:].contains("removal_date")
    final_level = count_if(is_addition_counted) - count_if(is_removal_counted)
    return (
        build_lifetimes(history)
        .groupBy("country")
        .agg(
            final_level.cast("int").alias("final_level"),
            count_if(is_open).alias("open_lifetimes"),
            count_distinct(when(is_open, col("ent_num"))).alias("open_entities"),
            count_if(~is_addition_counted).alias("lost_additions"),
            count_if(~is_open & ~is_removal_counted).alias("lost_removals"),
        )
    )


def summarize_amendments(history: DataFrame) -> DataFrame:
    """Count versions and flag new values for each report date after a pair's first."""
    versions = history.select(*PAYLOAD_COLUMNS, "rep_date").distinct()
    first_occurrences = [
        history.groupBy(*dict.fromkeys((*PAIR_KEY, *columns)))
        .agg(F.min("rep_date").alias("rep_date"))
        .select(*PAIR_KEY, "rep_date", lit(aspect).alias("aspect"))
        for aspect, columns in AMENDMENT_ASPECTS.items()
    ]
    flags = [
        bool_or(col("aspect").eqNullSafe(name)).alias(name)
        for name in AMENDMENT_ASPECTS
    ]
    # The window runs after aggregation, so it sees only one row per pair and date.
    return (
        stack([versions.select(*PAIR_KEY, "rep_date"), *first_occurrences])
        .groupBy(*PAIR_KEY, "rep_date")
        .agg(count_if(isnull("aspect")).alias("versions"), *flags)
        .withColumn("earliest", F.min("rep_date").over(Window.partitionBy(*PAIR_KEY)))
        .filter("rep_date > earliest")
        .drop("earliest")
    )


def get_listings_as_of(history: DataFrame, as_of_date: datetime.date) -> DataFrame:
    """Return the pairs active on a date, with the name and program of their latest active row."""
    not_removed = isnull("removal_date") | (col("removal_date") > as_of_date)
    latest_first = struct((-unix_date("rep_date")).alias("age"), "sdn_name", "program")
    active_by_pair = history.filter(
        (col("rep_date") <= as_of_date) & not_removed
    ).groupBy(*PAIR_KEY)
    names = active_by_pair.agg(
        F.min("add_date").alias("add_date"),
        F.max("rep_date").alias("rep_date"),
        F.min(latest_first).alias("newest"),
    ).select(*PAIR_KEY, "add_date", "rep_date", "newest.sdn_name", "newest.program")
    counts = active_by_pair.agg(
        count_distinct("add_num").alias("addresses"),
        count_distinct("alt_num").alias("aliases"),
    )
    return names.join(counts, list(PAIR_KEY))
