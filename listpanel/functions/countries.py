"""Mapping from address country labels to panel countries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class CountryRules:
    """Rules for merging labels into one country and excluding non-country labels.

    Merges are applied first, so exclusions only see the merged name. Matching is exact.
    """

    merged: Mapping[str, tuple[str, ...]]
    excluded_prefixes: tuple[str, ...] = ()
    excluded_labels: tuple[str, ...] = ()


# Rules used by the published panel so that it can be joined to international statistics.
PUBLISHED_RULES = CountryRules(
    merged={
        "West Bank and Gaza": (
            "West Bank",
            "Region: Gaza",
            "Region: West Bank",
            "Palestinian",
        ),
    },
    excluded_prefixes=("-", "Region"),
    excluded_labels=("undetermined",),
)


def map_panel_country(
    col_name: str = "country", rules: CountryRules = PUBLISHED_RULES
) -> Column:
    """Map a country label to its panel country, or to null if it is excluded."""
    label = col(col_name)
    country = label
    for canonical_name, aliases in rules.merged.items():
        country = when(label.isin(list(aliases)), canonical_name).otherwise(country)
    is_excluded = country.isin(list(rules.excluded_labels))
    for prefix in rules.excluded_prefixes:
        is_excluded |= country.startswith(prefix)
    return when(~is_excluded, country)
