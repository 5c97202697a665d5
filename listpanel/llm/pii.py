"""Finding personal data by fixed rules and by contexts learned from the corpus.

The rules find e-mail addresses, IP addresses, card numbers and phone numbers. Their finds, tokens
that are shaped like secret keys, and any seeds of the caller start a bootstrapping (Agichtein and
Gravano 2000): the words around known identifiers become patterns, patterns are scored by what they
surround across the whole corpus, and the trusted ones vouch for identifiers that no rule knows.
Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    forall,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from listpanel.llm.columns import (
    bind_once,
    document_key,
    restore_input_columns,
    prefix_sums,
    stash_input_columns,
)
from listpanel.llm.tables import saved
from listpanel.operators.skew import find_hot_keys
from listpanel.sources.scratch import materialize, materialize_counted

LEARNED_PREFIX = "likely_"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    parts = split(value, r"\.")
    return forall(parts, lambda part: coalesce(part.try_cast("int") <= 255, lit(False)))


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add(total: Column, place: Column) -> Column:
            weighted = substring(digits, -place, 1).cast("int") * (2 - place % 2)
            return total + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add)
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return bind_once(_extract_digits(value), passes_luhn)


class _PiiRule(NamedTuple):
    """A pattern, a string that each of its matches holds, and a test that a match must pass."""

    kind: str
    pattern: str
    clue: str
    is_valid: Callable[[Column], Column]


# Possessive repeats and look-behinds change no match. They keep the search linear and free of
# recursion on very long runs of letters or digits.
_RULES = (
    _PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    _PiiRule(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", ".", _is_ip
    ),
    _PiiRule("card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_card_number),
    _PiiRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)
PII_KINDS = tuple(rule.kind for rule in _RULES)

# What may be an identifier: six or more digits in groups, or a token with a digit, @ or underscore.
_CANDIDATE_PATTERN = (
    r"(?<![\w@.+/-])(?:"
    r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){5,}+(?![\w@])"
    r"|(?=[A-Za-z.+/-]*+[0-9@_])(?=[\w@.+/-]{5})[\w@]++(?:[.+/-][\w@]++)*+)"
)

# Shapes of secret keys: the published prefixes of some services, or a long mix of letters and
# digits.
_API_KEY_PATTERN = (
    r"\A(?:(?:AKIA|ASIA)[A-Z0-9]{16}|(?:gh[pousr]_|xox[abprs]-|[rs]k[_-]|AIza)[\w-]{20,}+"
    r"|(?=[0-9]*+[A-Za-z])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{32,}+)\z"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """How cautiously patterns are learned.

    A pattern's confidence in a kind is the summed confidence of its distinct identifiers of that
    kind, divided by that of all its known identifiers plus ``unknown_weight`` for each unknown one
    plus ``prior``. It is trusted from ``min_confidence`` on. An identifier keeps the confidence of
    the best pattern that first vouched for it. Each pass leads one step further from the seeds, and
    passes go on until one finds nothing new, unless ``iterations`` limits them. A pattern's words
    are the nearest two on either side within ``context_chars`` characters.
    """

    iterations: int | None = None
    min_confidence: float = 0.8
    unknown_weight: float = 0.1
    prior: float = 2.0
    context_chars: int = 60


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``spans`` to every row, each with ``kind``, ``start``, ``end`` and ``learned``.

    Offsets count code points from 0 and ends are exclusive. Spans are ordered by start and then as
    in :data:`KINDS`. Each rule takes its leftmost matches that do not overlap, so spans of
    different rules may overlap. A learned span overlaps no other, and its kind is that of its seeds
    after ``likely_``; a key-shaped token is a ``likely_secret``. ``seeds`` may add known
    identifiers as ``kind`` and ``value``, of any kinds.

    A null or empty text has no span. Copies of a text get the same spans and teach nothing more.
    Texts of any length are searched whole. Other columns stay. An empty table gives an empty one.
    """
    text = coalesce("text", lit(""))
    rows = stash_input_columns(docs, key=document_key(), text=text)
    learned = _learned_spans(rows.select("key", "text"), seeds, bootstrap)
    rows = rows.withColumn("ruled", _find_rule_spans(col("text"))).drop("text")

    def describe(span: Column) -> Column:
        is_learned = (span["rule"] == len(_RULES)).alias("learned")
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")), is_learned
        )

    spans = sort_array(concat("ruled", coalesce("learned", array())))
    spans = transform(bind_once(spans, _drop_overlapping_learned_spans), describe)
    return restore_input_columns(rows.join(learned, "key", "left"), docs, spans=spans)


def _find_matches(text: Column, pattern: str) -> Column:
    """Each match's ``value``, ``start`` and ``end``, and the text ``before`` and ``after`` it.

    Offsets are sums of the lengths of matches and gaps, so the text is not searched per match.
    """

    def locate(values: Column, gaps: Column) -> Column:
        advances = transform(values, lambda value, n: length(gaps[n]) + length(value))
        return transform(
            prefix_sums(advances),
            lambda end, n: struct(
                values[n].alias("value"),
                (end - length(values[n])).alias("start"),
                end.alias("end"),
                gaps[n].alias("before"),
                gaps[n + 1].alias("after"),
            ),
        )

    def locate_any(values: Column) -> Column:
        located = bind_once(split(text, pattern), lambda gaps: locate(values, gaps))
        return when(size(values) > 0, located).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_any)


def _build_span(start: Column, rule: int, end: Column, kind: Column) -> Column:
    fields = {"start": start, "rule": lit(rule), "end": end, "kind": kind}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _find_rule_spans(text: Column) -> Column:
    def spans(number: int, rule: _PiiRule) -> Column:
        valid = F.filter(
            _find_matches(text, rule.pattern),
            lambda match: rule.is_valid(match["value"]),
        )
        found = transform(
            valid, lambda m: _build_span(m["start"], number, m["end"], lit(rule.kind))
        )
        return when(text.contains(rule.clue), found).otherwise(array())

    found = concat(*(spans(number, rule) for number, rule in enumerate(_RULES)))
    return when(_contains_any(text, "0123456789@"), found).otherwise(array())


def _contains_any(text: Column, characters: str) -> Column:
    return ~text.rlike(rf"\A[^{characters}]*+\z")


def _drop_overlapping_learned_spans(spans: Column) -> Column:
    """Of spans in order of start, drop the learned ones that overlap another."""

    def sift(reached: Column) -> Column:
        def is_kept(span: Column, n: Column) -> Column:
            overlaps = (get(reached, n - 1) > span["start"]) | (
                get(spans, n + 1)["start"] < span["end"]
            )
            return (span["rule"] < len(_RULES)) | ~overlaps.eqNullSafe(True)

        return F.filter(spans, is_kept)

    return bind_once(prefix_sums(spans["end"], greatest), sift)


def _extract_mentions(docs: DataFrame, context_chars: int) -> DataFrame:
    """Each candidate identifier in each text, with the patterns of the words around it."""

    def words(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)

    def with_context(match: Column) -> Column:
        before = reverse(words(right(match["before"], lit(context_chars))))
        after = words(left(match["after"], lit(context_chars)))
        return match.withField("before", before).withField("after", after)

    def phrase(*parts: Column) -> Column:
        return concat(*(concat(part, lit(" ")) for part in parts))

    last = get("before", 0)
    second_last = get("before", 1)
    first = get("after", 0)
    second = get("after", 1)
    slot = lit("_")
    patterns = array(
        phrase(last, slot),
        phrase(second_last, last, slot),
        phrase(last, slot, first),
        phrase(slot, first, second),
    )
    text = col("text")
    return (
        docs.filter(_contains_any(text, "0123456789@_"))
        .select(
            "key",
            inline(transform(_find_matches(text, _CANDIDATE_PATTERN), with_context)),
        )
        .select(
            "key", "start", "end", "value", array_compact(patterns).alias("patterns")
        )
    )


def _seed_kind(value: Column) -> Column:
    """The kind of the first rule that finds something inside a candidate, if any does."""

    def kind_if_found(rule: _PiiRule) -> Column:
        matches = regexp_extract_all(value, lit(rule.pattern), 0)
        return when(exists(matches, rule.is_valid), rule.kind)

    return coalesce(*map(kind_if_found, _RULES))


@saved
def _learned_spans(
    docs: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """For each document ``key``, the mentions of identifiers that no rule accounts for."""
    mentions, mention_count = materialize_counted(
        _extract_mentions(docs, bootstrap.context_chars)
    )
    edges, edge_count = materialize_counted(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    value = col("value")
    shape = when(value.rlike(_API_KEY_PATTERN), "secret").otherwise(_seed_kind(value))
    given = mentions.select("value").distinct().withColumn("kind", shape)
    if seeds is not None:
        given = given.union(seeds.select("value", "kind"))
    known = materialize(
        given.dropna()
        .groupBy("value")
        .agg(F.min("kind").alias("kind"), lit(1.0).alias("trust"))
    )
    hot_values = find_hot_keys(edges, ["value"], edge_count)
    hot_patterns = find_hot_keys(edges, ["pattern"], edge_count)
    for _ in islice(count(), bootstrap.iterations):
        judged = materialize(hot_values.lookup(edges, known, "left"))
        unknown = judged.filter("kind IS NULL").select("value", "pattern")
        vouched = hot_patterns.lookup(
            unknown, materialize(select_trusted_patterns(judged, bootstrap))
        )
        best = vouched.groupBy("value").agg(
            F.max(struct("trust", "kind")).alias("best")
        )
        found, found_count = materialize_counted(best.select("value", "best.*"))
        if not found_count:
            break
        known = materialize(known.unionByName(found))

    unruled = known.filter(_seed_kind(col("value")).isNull())
    found = find_hot_keys(mentions, ["value"], mention_count).lookup(mentions, unruled)
    kind = concat(lit(LEARNED_PREFIX), "kind")
    span = _build_span(col("start"), len(_RULES), col("end"), kind)
    return found.groupBy("key").agg(collect_set(span).alias("learned"))


def select_trusted_patterns(edges: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """The ``kind`` and ``trust`` of good patterns, from edges with those of their identifiers."""
    # Decimals add up alike in any order, so a pattern at the threshold is judged alike every time.
    weight = coalesce("trust", lit(bootstrap.unknown_weight)).cast("decimal(8, 6)")
    by_kind = edges.groupBy("pattern", "kind").agg(F.sum(weight).alias("support"))
    best = F.max(when(col("kind").isNotNull(), struct("support", "kind")))
    trust = best["support"].cast("double") / (
        F.sum("support").cast("double") + bootstrap.prior
    )
    scored = by_kind.groupBy("pattern").agg(
        best["kind"].alias("kind"), trust.alias("trust")
    )
    return scored.filter(col("trust") >= bootstrap.min_confidence)
