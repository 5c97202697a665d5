"""Frequent itemset mining over the programs that entities are listed under."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode, product, sort_array

from listpanel.functions.text import parse_program_codes
from listpanel.sources.scratch import materialize, materialize_with_metric


def find_frequent_combinations(
    history: DataFrame, min_support: float = 0.001, min_entities: int = 2
) -> DataFrame:
    """Find frequent itemsets of two or more program codes, over each entity's full history.

    ``lift`` is the ratio of an itemset's support to that expected if its codes were independent.
    """
    baskets, basket_count = materialize_with_metric(
        history.select("ent_num", explode(parse_program_codes()).alias("code"))
        .distinct()
        .groupBy("ent_num")
        .agg(collect_list("code").alias("items")),
        count("*"),
    )
    min_count = max(min_entities, math.ceil(Fraction(str(min_support)) * basket_count))
    # FPGrowth rounds its count threshold up. Subtract 0.5 to avoid a floating-point off-by-one.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(basket_count, min_count))
    itemsets = materialize(
        fp_growth.fit(baskets)
        .freqItemsets.filter(col("freq") >= min_count)
        .select(
            sort_array("items").alias("codes"),
            col("freq").alias("entities"),
            (col("freq") / basket_count).alias("support"),
        )
    )
    code_support = itemsets.filter("size(codes) = 1").selectExpr(
        "codes[0] AS code", "support AS alone"
    )
    return (
        itemsets.filter("size(codes) > 1")
        .withColumn("code", explode("codes"))
        .join(code_support, "code")
        .groupBy("codes", "entities", "support")
        .agg((col("support") / product("alone")).alias("lift"))
    )
