"""Impute an entity's country from the features of its own record.

Each feature (the ``clue`` column), such as a program, a flag or a place named in the remarks, votes
for the most frequent country among labelled entities with that feature. The vote's weight increases
with its accuracy. The model consists only of counts, so an entity's own label can be subtracted
exactly, giving a leave-one-out prediction for each labelled entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from listpanel.functions.calendar import Calendar
from listpanel.functions.text import nullify_blank, parse_program_codes
from listpanel.operators.feeds import country_members, main_records
from listpanel.operators.skew import lookup_join
from listpanel.sources.scratch import materialize

# Patterns for places in remarks: an identifier's issuer, a nationality and a place of birth.
_PLACE_PATTERNS = {
    "issuer": r"\(([^()]+)\)",
    "nationality": r"nationality ([^;.]+)",
    "birthplace": r"POB (?:[^;,]*, )?([^;.]+)",
}

# Pseudocount of other-country entities added to each feature to down-weight rare features.
_VOTE_SMOOTHING = 2


def impute_countries(
    entities: DataFrame, addresses: DataFrame, run: Calendar
) -> DataFrame:
    """Return a ``predicted_country`` for each entity in one run with at most one panel country."""
    known_countries = (
        country_members(entities, addresses, run)
        .groupBy("ent_num")
        .agg(F.min("country").alias("known_country"), count("*").alias("countries"))
    )
    features = materialize(
        main_records(entities.filter(run.contains("run_date")))
        .join(known_countries, "ent_num", "left")
        .filter("countries IS NULL OR countries = 1")
        .select("ent_num", "known_country", explode(_extract_features()).alias("clue"))
    )
    votes = _compute_leave_one_out_votes(
        lookup_join(features, _count_labels_by_feature(features), ["clue"], "left")
    )
    ranking_key = when(isnotnull("country"), struct(-col("weight"), "country"))
    return (
        votes.groupBy("ent_num", "known_country", "country")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("ent_num", "known_country")
        .agg(min_by("country", ranking_key).alias("predicted_country"))
    )


def _extract_features() -> Column:
    """Return a record's distinct features. A constant feature votes for the most common country."""
    codes = parse_program_codes()
    feature_arrays = {
        "anyone": array(lit("")),
        "program": array("program"),
        "first code": F.slice(codes, 1, 1),
        "code": codes,
        "flag": array(nullify_blank("vess_flag")),
        **{
            name: regexp_extract_all(coalesce("remarks", lit("")), lit(pattern))
            for name, pattern in _PLACE_PATTERNS.items()
        },
    }

    def prefix_values(name: str) -> Column:
        return transform(
            feature_arrays[name], lambda value: concat(lit(f"{name}: "), value)
        )

    return array_distinct(array_compact(concat(*map(prefix_values, feature_arrays))))


def _count_labels_by_feature(features: DataFrame) -> DataFrame:
    """Return the labelled entity count and the two most frequent countries for each feature.

    Leaving one entity out lowers a single count by one, so only the top two can rank first.
    """
    ranked_countries = sort_array(
        collect_list(struct((-col("count")).alias("deficit"), "country"))
    )
    return (
        features.filter("known_country IS NOT NULL")
        .groupBy("clue", col("known_country").alias("country"))
        .count()
        .groupBy("clue")
        .agg(
            F.sum("count").alias("labelled"),
            F.slice(ranked_countries, 1, 2).alias("leaders"),
        )
    )


def _compute_leave_one_out_votes(features: DataFrame) -> DataFrame:
    """Compute votes excluding the entity's own label. Decimals keep sums order-independent."""

    def exclude_own_label(candidate: Column) -> Column:
        own_count = candidate["country"].eqNullSafe(col("known_country")).cast("int")
        return candidate.withField("deficit", candidate["deficit"] + own_count)

    support = -col("leader.deficit")
    training_count = col("labelled") - isnotnull("known_country").cast("int")
    odds = support / (training_count - support + _VOTE_SMOOTHING)
    return features.withColumn(
        "leader", array_min(transform("leaders", exclude_own_label))
    ).select(
        "ent_num",
        "known_country",
        when(support > 0, col("leader.country")).alias("country"),
        odds.cast("decimal(28, 9)").alias("weight"),
    )
