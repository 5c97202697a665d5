"""Addresses shared by multiple entities. All functions take the cleaned rows of a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_distinct, inline, struct

from listpanel.functions.text import normalise_text
from listpanel.operators import graph
from listpanel.operators.feeds import (
    filter_with_entity_number,
    filter_to_listed_entities,
)

ADDRESS_KEY = ("address", "locality", "country")


def with_normalized_address(addresses: DataFrame) -> DataFrame:
    """Normalise the address key columns and drop rows without a street address."""
    # Use a generator so predicate pushdown does not repeat the normalisation inside the filter.
    normalised_key = inline(
        array(struct(*(normalise_text(name).alias(name) for name in ADDRESS_KEY)))
    )
    other_columns = [name for name in addresses.columns if name not in ADDRESS_KEY]
    return addresses.select(*other_columns, normalised_key).filter("address != ''")


def shared_addresses(entities: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the addresses shared by at least two listed entities."""
    return (
        with_normalized_address(filter_to_listed_entities(entities, addresses))
        .groupBy(*ADDRESS_KEY)
        .agg(
            count_distinct("ent_num").alias("entities"),
            count_distinct("add_num").alias("address_numbers"),
            F.min("ent_num").alias("first_entity"),
        )
        .filter("entities > 1")
    )


def build_address_edges(entities: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build edges connecting the listed entities that share an address."""
    entity_addresses = with_normalized_address(
        filter_to_listed_entities(entities, addresses)
    ).withColumnRenamed("ent_num", "node")
    return graph.build_star_edges(entity_addresses, ADDRESS_KEY)


def address_networks(entities: DataFrame, addresses: DataFrame) -> DataFrame:
    """Assign each listed entity to its connected component in the shared-address graph."""
    nodes = filter_with_entity_number(entities).selectExpr("ent_num AS node").distinct()
    components = graph.connected_components(
        nodes, build_address_edges(entities, addresses)
    )
    return components.toDF("ent_num", "network_id", "network_size")
