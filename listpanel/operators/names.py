"""Entity resolution by exact and fuzzy name matching."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bool_and,
    broadcast,
    call_function,
    col,
    isnotnull,
    length,
    levenshtein,
    lit,
    pmod,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from listpanel.functions.text import normalise_text
from listpanel.operators import graph
from listpanel.operators.feeds import stack
from listpanel.operators.skew import skew_join, find_hot_keys, lookup_join
from listpanel.session import get_shuffle_partitions
from listpanel.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metric,
)

MAX_EDIT_DISTANCE = 2

# More blocks give more signatures per name, and fewer false-positive candidates.
_NUM_BLOCKS = 8

# Signature buckets with more names than this are subdivided instead of compared pairwise.
_CROWDED = 64

# Hot probe signatures are estimated from a sample of the names. This affects only load balancing.
_SAMPLING_INTERVAL = 64

# Signatures are truncated: they do not compress, and a collision only costs an extra comparison.
_SIGNATURE_BITS = 40

# Broadcast the signatures of up to this many oversized buckets. Above that, use a shuffle join.
_MAX_BROADCAST_ROWS = 2_000_000

# The upper bits of a name's id, each holding the parity of its count of a group of characters.
_PARITY_BITS = 32


def group_by_shared_names(history: DataFrame) -> DataFrame:
    """Group entities into connected components by shared name, ignoring weak aliases."""
    names = (
        history.selectExpr(
            "ent_num AS node",
            "explode(array(sdn_name, if(alt_remarks = 'weak', NULL, alt_name)))",
        )
        .distinct()
        .select("node", normalise_text("col").alias("name"))
        .filter("name != ''")
    )
    nodes = history.selectExpr("ent_num AS node").distinct()
    components = graph.connected_components(
        nodes, graph.build_star_edges(names, ["name"])
    )
    return components.withColumnRenamed("node", "ent_num")


def renumbered_entities(history: DataFrame, min_length: int = 8) -> DataFrame:
    """Match removed entities to similarly named ones added on or after their removal date."""
    listing_spans = history.groupBy("ent_num").agg(
        F.min("add_date").alias("entered_on"),
        when(bool_and(isnotnull("removal_date")), F.max("removal_date")).alias(
            "left_on"
        ),
    )
    names = (
        history.select("ent_num", "sdn_name")
        .distinct()
        .withColumn("name", normalise_text("sdn_name"))
    )
    name_spans, first_removal_date = materialize_with_metric(
        lookup_join(names.drop("sdn_name"), listing_spans, ["ent_num"]),
        F.min("left_on"),
    )
    name_spans = name_spans.filter(length("name") >= min_length)
    removed = name_spans.filter("left_on IS NOT NULL").selectExpr(
        "ent_num AS old_num", "name", "left_on"
    )
    added = name_spans.filter(col("entered_on") >= lit(first_removal_date)).selectExpr(
        "ent_num AS new_num", "name AS near_name", "entered_on"
    )
    name_matches = fuzzy_match_names(removed.select("name"), added.select("near_name"))

    # Filter on dates before joining the new entities, so that join produces only real matches.
    dated_matches = materialize(
        name_matches.join(
            added.select("near_name", "entered_on").distinct(), "near_name"
        )
    )
    valid_matches = skew_join(removed, dated_matches, ["name"]).filter(
        "entered_on >= left_on"
    )
    return (
        skew_join(valid_matches, added, ["near_name", "entered_on"])
        .filter("old_num != new_num")
        .groupBy("old_num", "new_num", "left_on", "entered_on")
        .agg(F.min("distance").alias("distance"))
        .select("old_num", "new_num", "distance", "left_on", "entered_on")
    )


def fuzzy_match_names(
    probe_names: DataFrame, index_names: DataFrame | None = None
) -> DataFrame:
    """Match each probe ``name`` to every indexed ``near_name`` within Levenshtein distance two.

    Each input has a single column. Without ``index_names``, ``probe_names`` is self-joined and
    each matching pair of different names is returned once.

    Names are split into blocks. Two edits affect at most two blocks and change the length of each
    by at most one (if both fall in the same block, an adjacent block counts as the second). Matching
    names are therefore identical once some two blocks are removed, and that remainder is hashed
    into a signature. Only names that share a signature and pass a character parity filter are
    compared. Oversized signature buckets are subdivided by splitting the two removed blocks in the
    same way. There are no false negatives.
    """
    length_deltas, is_self_join = (
        list(product((0, 1, -1), repeat=2)),
        index_names is None,
    )
    probe_names = _assign_name_ids(probe_names)
    if is_self_join:
        # The other deltas are redundant by symmetry: they only swap the two names.
        index_names, length_deltas = probe_names, [
            (i, j) for i, j in length_deltas if i >= 0 and i + j >= 0
        ]
    else:
        index_names = _assign_name_ids(index_names)
    candidates = _generate_candidate_pairs(probe_names, index_names, length_deltas)
    if is_self_join:
        candidates = candidates.selectExpr(
            "greatest(id, near_id) AS id", "least(id, near_id) AS near_id"
        )
    matches = (
        candidates.union(probe_names.select("id", "id"))
        .distinct()
        .join(probe_names, "id")
        .join(index_names.toDF("near_id", "near_name"), "near_id")
        .withColumn("distance", levenshtein("name", "near_name", MAX_EDIT_DISTANCE))
        .filter("distance >= 0")
    )
    if not is_self_join:
        return matches.select("name", "near_name", "distance")
    is_ordered = (
        "if(len(name) = len(near_name), name > near_name, len(name) > len(near_name))"
    )
    return matches.filter("id != near_id OR name > near_name").selectExpr(
        f"if({is_ordered}, name, near_name) AS name",
        f"if({is_ordered}, near_name, name) AS near_name",
        "distance",
    )


def _assign_name_ids(names: DataFrame) -> DataFrame:
    """Deduplicate the non-null names and assign each ``name`` a hash-based ``id``."""
    distinct_names = names.toDF("name").dropna().distinct()
    return materialize(
        distinct_names.select(_hash_name(col("name")).alias("id"), "name")
    )


def _hash_name(name: Column) -> Column:
    """Build an id with character parities in the upper bits and a hash in the lower bits.

    One edit flips at most two parity bits. Ids of different names may collide.
    """

    def flip_parity_bit(acc: Column, character: Column) -> Column:
        bit = F.ascii(character) % _PARITY_BITS + (64 - _PARITY_BITS)
        return acc.bitwiseXOR(call_function("shiftleft", lit(1).cast("long"), bit))

    characters = array_remove(split(name, ""), "")
    return aggregate(
        characters, shiftrightunsigned(xxhash64(name), _PARITY_BITS), flip_parity_bit
    )


def _generate_candidate_pairs(
    probe_names: DataFrame,
    index_names: DataFrame,
    length_deltas: Sequence[tuple[int, ...]],
) -> DataFrame:
    """Return candidate pairs whose ``id`` and ``near_id`` differ. May contain duplicates."""
    probe_texts, index_texts = (
        names.selectExpr("id", "0L AS signature", "name AS text", "int(NULL) AS grown")
        for names in (probe_names, index_names)
    )
    parity_distance = (
        f"bit_count(shiftrightunsigned(id ^ near_id, {64 - _PARITY_BITS}))"
    )

    def join_on_signature(
        left: DataFrame, right: DataFrame, self_join_index: bool
    ) -> DataFrame:
        # Force a sort-merge join: Spark underestimates the signatures from the size of the names,
        # and might broadcast them.
        left, right = (
            df.select("signature", "id").hint("merge") for df in (left, right)
        )
        sample = left.filter(pmod("id", lit(_SAMPLING_INTERVAL)) == 0)
        hot_keys = find_hot_keys(sample, ["signature"], cost=_SAMPLING_INTERVAL)
        index = right.repartition("signature")
        near_ids = index.withColumnRenamed("id", "near_id")
        matched = hot_keys.lookup(left, near_ids)
        if self_join_index:
            matched = matched.unionByName(index.join(near_ids, "signature"))
        candidates = matched.filter(
            f"id != near_id AND {parity_distance} <= {2 * MAX_EDIT_DISTANCE}"
        )
        return candidates.select("id", "near_id")

    candidate_dfs = []
    while True:
        # In a self-join's first pass, zero-delta probes equal the index. Reuse it to save a shuffle.
        self_join_index = probe_names is index_names and not candidate_dfs
        probe_deltas = [
            delta for delta in length_deltas if any(delta) or not self_join_index
        ]
        probes, indexed = _generate_signatures(
            probe_texts, probe_deltas
        ), _generate_signatures(index_texts, [(0, 0)])
        bucket_sizes = (
            indexed.filter(col("left_out") > MAX_EDIT_DISTANCE)
            .groupBy("signature")
            .count()
        )
        oversized, oversized_count = materialize_counted(
            bucket_sizes.filter(col("count") > _CROWDED).drop("count")
        )
        if not oversized_count:
            return stack(
                [*candidate_dfs, join_on_signature(probes, indexed, self_join_index)]
            )
        join_fn = lookup_join
        if oversized_count <= _MAX_BROADCAST_ROWS:
            join_fn, oversized = DataFrame.join, broadcast(oversized)
        small_buckets = join_fn(indexed, oversized, ["signature"], "left_anti")
        candidate_dfs.append(join_on_signature(probes, small_buckets, self_join_index))
        probe_texts, index_texts = (
            materialize(join_fn(df, oversized, ["signature"], "left_semi").distinct())
            for df in (probes.union(indexed) if self_join_index else probes, indexed)
        )


def _generate_signatures(
    texts: DataFrame, length_deltas: Sequence[tuple[int, ...]]
) -> DataFrame:
    """Generate signatures by removing blocks i and j from each text, for each pair of length deltas.

    The remainder is hashed into ``signature``, and the removed blocks become the new ``text``.
    ``grown`` records their total length delta, and later passes try only that total. For adjacent
    blocks only the total matters, so one representative pair of deltas is used per total.
    """
    delta_by_total = {sum(delta): delta for delta in [*length_deltas, (0, 0)]}
    deltas_sql = ", ".join(
        str((*delta, delta in delta_by_total.values())) for delta in length_deltas
    )

    def get_block_start(block: str) -> str:
        return f"int(({block}) * size DIV {_NUM_BLOCKS})"

    # Repartition explicitly: texts explode into many signatures, so the input size must not
    # determine parallelism.
    return (
        texts.repartition(get_shuffle_partitions(texts.sparkSession), "id")
        .selectExpr("id", "signature", "text", "grown", "length(text) AS chars")
        .selectExpr(
            "*", f"inline(array({deltas_sql})) AS (grown_i, grown_j, stands_for_total)"
        )
        .filter("grown IS NULL OR grown = grown_i + grown_j")
        .selectExpr("*", "chars - grown_i - grown_j AS size")
        .selectExpr("*", f"explode(sequence(1, {_NUM_BLOCKS - 1})) AS j")
        .selectExpr("*", "explode(sequence(0, j - 1)) AS i")
        .filter("i < j - 1 OR stands_for_total")
        .selectExpr(
            "*",
            f"{get_block_start('i')} AS i_from",
            f"{get_block_start('i + 1')} + grown_i AS i_to",
            f"{get_block_start('j')} + grown_i AS j_from",
            f"{get_block_start('j + 1')} + grown_i + grown_j AS j_to",
        )
        .selectExpr(
            "id",
            f"""xxhash64(signature, size, i, j, left(text, i_from),
                substr(text, i_to + 1, j_from - i_to), right(text, chars - j_to)
            ) & {2**_SIGNATURE_BITS - 1} AS signature""",
            """if(i_to = j_from, substr(text, i_from + 1, j_to - i_from),
                substr(text, i_from + 1, i_to - i_from) || substr(text, j_from + 1, j_to - j_from)
            ) AS text""",
            "i_to - i_from + j_to - j_from AS left_out",
            "grown_i + grown_j AS grown",
        )
    )
