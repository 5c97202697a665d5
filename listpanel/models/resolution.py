"""Which entity numbers denote the same real entity.

A *rule* derives keys from an entity's records, such as its name together with its birth date. The
entities that share a key form a *block*. How far a rule can be trusted is learned from the data,
with identifiers as witnesses: in a block of true duplicates, the members that have passport, tax or
registration numbers have the same ones. The blocks of trusted rules are then merged, including
those whose members have no identifier. Blocks are rated by aggregation, never pair by pair. Every
name, birth date and address of an entity is evidence, and no resulting group contradicts itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    isnotnull,
    length,
    lit,
    log2,
    map_from_arrays,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from listpanel.functions.scripts import transliterate_to_latin
from listpanel.functions.text import normalise_text
from listpanel.operators import graph
from listpanel.operators.feeds import Feeds, filter_with_entity_number, stack
from listpanel.operators.names import fuzzy_match_names
from listpanel.operators.places import ADDRESS_KEY, with_normalized_address
from listpanel.operators.remarks import concat_remarks, remark_items, with_full_remarks
from listpanel.operators.skew import skew_join, find_hot_keys, lookup_join
from listpanel.session import run_concurrently
from listpanel.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metric,
)

IDENTIFIER_KINDS = (
    "Passport",
    "Tax ID",
    "Registration Number",
    "Hull Number",
    "Serial Number",
)

# Before any evidence: the chance that two entities with the same key of a rule are the same.
PRIOR_CONFIDENCE = {
    "identifier": 0.95,
    "name_and_birth_date": 0.9,
    "name_and_address": 0.8,
    "main_name": 0.7,
    "similar_main_name": 0.55,
    "any_name": 0.3,
    "similar_short_main_name": 0.3,
    "similar_name": 0.25,
    "similar_short_name": 0.1,
    "weak_name": 0.05,
    "name_but_for_numbers": 0.05,
}

# The number of witnessed comparisons that weigh as much as the prior.
_PRIOR_WEIGHT = 4

_BLOCKING_KEY = ("rule", "key")


def resolve_entities(
    feeds: Feeds, history: DataFrame, min_trust: float = 0.5, long_name: int = 12
) -> DataFrame:
    """Every entity of the feeds and the history, with the numbers that denote the same one.

    ``resolved_id`` is the smallest of those numbers and ``resolved_size`` their count. A merged
    entity also has its most trusted rule in ``matched_by``, and that trust in ``confidence``.
    No group has conflicting identifiers or birth dates, and similar names alone form no chain.
    Names are similar within two edits if both have ``long_name`` characters, and else within one.
    """
    evidence = [
        partial(materialize, extract(feeds, history))
        for extract in (
            _extract_names,
            _extract_identifiers_and_birth_dates,
            _extract_addresses,
        )
    ]
    names, items, places = run_concurrently(history.sparkSession, *evidence)
    births = (
        items.filter("kind = 'DOB'")
        .selectExpr("ent_num", "item_value AS fact")
        .distinct()
    )
    keys = materialize(_keys(names, items, births, places, long_name))
    identities = materialize(_resolve_identities(keys))
    holders, holder_count = materialize_counted(_drop_singleton_keys(keys))
    crowded = find_hot_keys(holders, _BLOCKING_KEY, holder_count)
    blocks = _with_confidence(materialize(_blocks(holders, identities)))
    accepted = blocks.filter((col("trust") >= min_trust) & (col("identities") <= 1))
    matches = crowded.lookup(holders, accepted).selectExpr(
        "ent_num AS src", "first_member AS dst", "rule", "trust"
    )
    edges = _prune_similarity_chains(materialize(matches.filter("src != dst")))

    nodes = (
        filter_with_entity_number(stack([feeds.entities, history]))
        .select("ent_num")
        .distinct()
    )
    groups, edges = _resolve_group_conflicts(materialize(edges), identities, births)
    reasons = (
        edges.selectExpr("stack(2, src, dst) AS ent_num", "rule", "trust")
        .groupBy("ent_num")
        .agg(F.max(struct("trust", "rule")).alias("best"))
    )
    return nodes.join(groups.join(reasons, "ent_num"), "ent_num", "left").selectExpr(
        "ent_num",
        "coalesce(group_id, ent_num) AS resolved_id",
        "coalesce(group_size, 1) AS resolved_size",
        "best.rule AS matched_by",
        "best.trust AS confidence",
    )


def _extract_names(feeds: Feeds, history: DataFrame) -> DataFrame:
    """Each entity's names in Latin form. Main names have a ``type``; an alias may be ``weak``."""
    main = stack([feeds.entities, history]).selectExpr(
        "ent_num", "sdn_name AS name", "coalesce(sdn_type, '') AS type", "false AS weak"
    )
    aliases = stack([feeds.aliases, history]).selectExpr(
        "ent_num", "alt_name", "NULL", "alt_remarks <=> 'weak'"
    )
    written = filter_with_entity_number(main.union(aliases)).distinct()
    return written.withColumns(
        {
            "name": transliterate_to_latin("name"),
            "type": when(isnotnull("type"), normalise_text("type")),
        }
    )


def _extract_identifiers_and_birth_dates(feeds: Feeds, history: DataFrame) -> DataFrame:
    """The identifiers and birth dates in any version of each entity's whole remarks."""
    stored = history.select(
        "ent_num", concat_remarks("remarks", "remarks_cont").alias("remarks")
    )
    downloaded = with_full_remarks(feeds.entities, feeds.comments).select(
        "ent_num", "remarks"
    )
    items = remark_items(stored.union(downloaded).distinct())
    # A number without its issuer in brackets may be the stump of remarks that were cut off.
    is_identifier = col("kind").isin(*IDENTIFIER_KINDS) & col("item_value").contains(
        ")"
    )
    return items.filter(is_identifier | (col("kind") == "DOB")).drop("item_no")


def _extract_addresses(feeds: Feeds, history: DataFrame) -> DataFrame:
    """Each distinct street address of each entity, as a ``fact``."""
    addresses = filter_with_entity_number(stack([feeds.addresses, history])).select(
        "ent_num", *ADDRESS_KEY
    )
    places = with_normalized_address(addresses.distinct())
    return places.select(
        "ent_num", concat_ws("|", *ADDRESS_KEY).alias("fact")
    ).distinct()


def _keys(
    names: DataFrame,
    items: DataFrame,
    births: DataFrame,
    places: DataFrame,
    long_name: int,
) -> DataFrame:
    """The distinct ``rule`` and ``key`` values of each entity."""
    words = array_join(sort_array(split("name", " ")), " ")
    names = names.filter("name != ''").withColumn("words", words)
    by_name = names.selectExpr(
        "ent_num",
        """stack(3,
            'main_name', words || '|' || type,
            'any_name', if(weak, NULL, words),
            'weak_name', if(weak, words, NULL)
        ) AS (rule, key)""",
    )
    by_identifier = items.filter("kind != 'DOB'").selectExpr(
        "ent_num", "'identifier' AS rule", "kind || ' ' || item_value AS key"
    )
    # Only a name and a fact that each have several holders can make a key that has. That spares
    # nearly all of names times addresses, and the join cuts what is left of a large entity.
    facts = stack(
        rows.withColumn("rule", lit(rule))
        for rule, rows in {
            "name_and_birth_date": births,
            "name_and_address": places,
        }.items()
    )
    by_name_and_fact = skew_join(
        materialize(
            _filter_multivalued_groups(
                names.select("ent_num", "words"), "ent_num", per=["words"]
            )
        ),
        materialize(_filter_multivalued_groups(facts, "ent_num", per=["rule", "fact"])),
        ["ent_num"],
    ).selectExpr("ent_num", "rule", "words || '|' || fact AS key")
    keys = [
        by_name.dropna(),
        by_identifier,
        by_name_and_fact,
        _build_similarity_keys(names, long_name),
    ]
    return stack(keys).distinct()


def _drop_singleton_keys(keys: DataFrame) -> DataFrame:
    """The rows whose key may have a second holder. Few have, so they are found by hashes alone."""
    hashed = keys.withColumn("block", xxhash64(*_BLOCKING_KEY))
    sizes = hashed.groupBy("block").count().filter("count > 1")
    repeated, largest = materialize_with_metric(sizes, F.max("count"))
    hot = find_hot_keys(hashed, ["block"], largest or 0)
    return hot.lookup(hashed, repeated.select("block"), "left_semi").drop("block")


def _filter_multivalued_groups(
    rows: DataFrame, column: str, per: Sequence[str]
) -> DataFrame:
    """The distinct rows of the groups in which a column has more than one value."""
    hashed = xxhash64(column)
    varied = rows.groupBy(*per).agg((F.min(hashed) != F.max(hashed)).alias("varies"))
    return lookup_join(
        rows, varied.filter("varies").drop("varies"), per, "left_semi"
    ).distinct()


def _build_similarity_keys(names: DataFrame, long_name: int) -> DataFrame:
    """Keys that the bearers of similar names share.

    Numbers are set apart from a name's ``letters`` and must agree. A numbered fleet is therefore
    one name to the search, and only the rule for names that differ in numbers ties it together.
    """
    names = names.selectExpr(
        "ent_num",
        "type",
        "name AS spelling",
        "regexp_replace(name, '[0-9]+', '#') AS letters",
        "array_join(regexp_extract_all(name, '[0-9]+', 0), ' ') AS numbers",
    )
    long_names = names.filter(length("letters") >= long_name)
    couples = fuzzy_match_names(long_names.select("letters")).selectExpr(
        "explode(array(name, near_name)) AS letters", "name || '|' || near_name AS stem"
    )
    two_edits = skew_join(long_names, materialize(couples), ["letters"])
    one_edit = (
        names.filter(length("letters") <= long_name)
        .selectExpr("*", "explode(sequence(1, length(letters) + 1)) AS gap")
        .selectExpr("*", "overlay(letters, '', gap, 1) AS stem")
    )
    stems = stack(
        [
            two_edits.selectExpr("*", "'similar' AS kind"),
            one_edit.selectExpr("*", "'similar_short' AS kind"),
        ]
    )
    similar = stems.selectExpr(
        "ent_num",
        "spelling",
        """stack(2,
            kind || '_main_name', stem || '|' || numbers || '|' || type,
            kind || '_name', stem || '|' || numbers
        ) AS (rule, key)""",
    )
    renumbered = names.filter("numbers != ''").selectExpr(
        "ent_num", "spelling", "'name_but_for_numbers'", "letters"
    )
    keys = materialize(similar.dropna().union(renumbered))
    return _filter_multivalued_groups(keys, "spelling", per=_BLOCKING_KEY).drop(
        "spelling"
    )


def _resolve_identities(holders: DataFrame) -> DataFrame:
    """For each entity with an identifier, the smallest that shared identifiers tie it to."""
    identified = holders.filter("rule = 'identifier'").withColumnRenamed(
        "ent_num", "node"
    )
    groups = graph.connected_components(
        identified.select("node").distinct(),
        graph.build_star_edges(identified, ["key"]),
    )
    return groups.selectExpr("node AS ent_num", "group_id AS identity")


def _prune_similarity_chains(edges: DataFrame) -> DataFrame:
    """Let an entity follow one similar name only, to an entity that follows none itself."""
    is_similarity = col("rule").startswith("similar")
    smaller_first = bitwise_not("dst").alias("smaller_first")
    best = F.max(struct("trust", smaller_first, "dst", "rule")).alias("best")
    followed = edges.filter(is_similarity).groupBy("src").agg(best)
    stars = followed.select("src", "best.dst", "best.rule", "best.trust").join(
        followed.selectExpr("src AS dst"), "dst", "left_anti"
    )
    return edges.filter(~is_similarity).unionByName(stars)


def _resolve_group_conflicts(
    edges: DataFrame, identities: DataFrame, births: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The components of the edges, and the edges, after each conflict has cost its weakest ones.

    A group is in conflict if it has two identities, or if no birth date fits all who have one.
    Entities of one identity count as one there, so edges of shared identifiers always stay.
    """
    while True:
        linked = edges.selectExpr("stack(2, src, dst) AS node").distinct()
        components = graph.connected_components(linked, edges)
        groups = materialize(components.withColumnRenamed("node", "ent_num"))
        members = groups.join(identities, "ent_num", "left")
        by_identifier = members.groupBy("group_id").agg(
            expr("min(identity) != max(identity)")
        )
        by_birth = (
            members.join(births, "ent_num")
            .groupingSets([["group_id"], ["group_id", "fact"]], "group_id", "fact")
            .agg(count_distinct(coalesce("identity", "ent_num")).alias("dated"))
            .groupBy("group_id")
            .agg(expr("max(dated) > max(dated) FILTER (WHERE fact IS NOT NULL)"))
        )
        conflicts = (
            by_identifier.union(by_birth).toDF("group_id", "clashes").filter("clashes")
        )
        conflicts, conflict_count = materialize_counted(conflicts.distinct())
        if not conflict_count:
            return groups, edges
        placed = edges.join(groups.selectExpr("ent_num AS src", "group_id"), "src")
        weakest = (
            placed.filter("rule != 'identifier'")
            .groupBy("group_id")
            .agg(F.min("trust").alias("weakest"))
            .join(conflicts, "group_id")
        )
        survives = "weakest IS NULL OR trust > weakest OR rule = 'identifier'"
        rated = lookup_join(placed, weakest, ["group_id"], "left")
        edges = materialize(rated.filter(survives).select(*edges.columns))


def _blocks(holders: DataFrame, identities: DataFrame) -> DataFrame:
    """The keys with several holders: how many are ``witnessed``, and by how many ``identities``."""
    return (
        lookup_join(holders, identities, ["ent_num"], "left")
        .groupBy(*_BLOCKING_KEY)
        .agg(
            count("*").alias("members"),
            F.min("ent_num").alias("first_member"),
            count("identity").alias("witnessed"),
            count_distinct("identity").alias("identities"),
        )
        .filter("members > 1")
    )


def _with_confidence(blocks: DataFrame) -> DataFrame:
    """Add how often witnesses agree in the blocks of the same rule and about the same size.

    Identifiers cannot vouch for themselves, so their rule keeps its prior.
    """
    blocks = blocks.withColumn("size_class", ceil(log2("members")))
    record = (
        blocks.filter("rule != 'identifier' AND witnessed > 1")
        .groupBy("rule", "size_class")
        .agg(
            expr("sum(witnessed - 1) AS comparisons"),
            expr("sum(witnessed - identities) AS agreements"),
        )
    )
    priors = map_from_arrays(
        lit(list(PRIOR_CONFIDENCE)), lit(list(PRIOR_CONFIDENCE.values()))
    )
    prior = F.pow(priors[col("rule")], col("members") - 1)
    trust = (col("agreements") + _PRIOR_WEIGHT * prior) / (
        col("comparisons") + _PRIOR_WEIGHT
    )
    # The record has at most 63 size classes for each rule.
    rated = blocks.join(broadcast(record), ["rule", "size_class"], "left")
    return rated.fillna(0).withColumn("trust", trust)
