"""Entity-level tables: profiles, master records, versions and changes.

Window functions here operate on primary records, of which an entity has at most one per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    translate,
    when,
)

from listpanel.functions.calendar import Calendar
from listpanel.functions.countries import map_panel_country
from listpanel.functions.text import nullify_blank, parse_program_codes
from listpanel.operators.feeds import (
    get_latest_records,
    main_records,
    filter_with_entity_number,
    filter_to_listed_entities,
    stack,
)
from listpanel.schemas import ENTITIES

_RECORD_COLUMNS = (*ENTITIES.fields, "program_cat")


def build_entity_profiles(
    entities: DataFrame, addresses: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Build one nested row per entity listed in a single run, combining its rows from both lists.

    Values are deduplicated across the cluster before being collected into per-entity arrays.
    Addresses are only counted.
    """
    details = stack(
        [
            addresses.withColumn("country", map_panel_country()),
            aliases.withColumn("alias", nullify_blank("alt_name")),
        ]
    ).select("run_date", "program_cat", "ent_num", "country", "add_num", "alias")
    detail_facets = filter_to_listed_entities(entities, details).selectExpr(
        "ent_num",
        "stack(3, 'countries', country, 'aliases', alias, 'addresses', string(add_num))"
        " AS (facet, value)",
    )
    listing_facets = (
        filter_with_entity_number(entities)
        .withColumn("code", explode_outer(parse_program_codes()))
        .selectExpr(
            "ent_num",
            "stack(2, 'lists', program_cat, 'programs', code) AS (facet, value)",
        )
    )
    array_aggs = [
        sort_array(collect_list(when(col("facet") == name, col("value")))).alias(name)
        for name in ("lists", "programs", "countries", "aliases")
    ]
    facets = (
        listing_facets.union(detail_facets)
        .filter("value IS NOT NULL")
        .distinct()
        .groupBy("ent_num")
        .agg(*array_aggs, count_if(col("facet") == "addresses").alias("addresses"))
    )
    names = main_records(entities, through="sdn_type").select(
        "ent_num", "sdn_name", "sdn_type"
    )
    return names.join(facets, "ent_num")


def upsert_master_records(
    existing_master: DataFrame | None, entities: DataFrame, all_runs: Calendar
) -> DataFrame:
    """Upsert complete runs into a master table, keeping the latest record for each entity.

    Entities missing from the last of ``all_runs`` are retained with ``is_listed`` set to false.
    """
    records = get_latest_records(entities)
    if existing_master is not None:
        records = (
            stack([records.withColumn("arrived", lit(True)), existing_master])
            .groupBy("ent_num")
            .agg(
                F.min("first_run").alias("first_run"),
                F.max(struct("last_run", "arrived", *_RECORD_COLUMNS)).alias("latest"),
            )
            .select("ent_num", "first_run", "latest.*")
        )
    is_listed = all_runs[-1:].contains("last_run").alias("is_listed")
    return records.select(
        "ent_num", *_RECORD_COLUMNS, "first_run", "last_run", is_listed
    )


def versions(entities: DataFrame, runs: Calendar) -> DataFrame:
    """Build SCD Type 2 rows, one per span of consecutive runs with an unchanged primary record.

    ``valid_to`` is exclusive, and null for a version that is still current.
    """
    timeline = _with_run_position(main_records(entities), runs).withColumn(
        "record", struct(*_RECORD_COLUMNS)
    )
    entity_window = Window.partitionBy("ent_num").orderBy("position")
    unbounded_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = timeline.withColumns(
        {
            "previous": _get_previous_run_value("record"),
            "row_no": row_number().over(entity_window),
            "rows": count("*").over(unbounded_window),
        }
    ).filter("NOT record <=> previous")
    run_count = coalesce(lead("row_no").over(entity_window), col("rows") + 1) - col(
        "row_no"
    )
    return version_starts.select(
        "ent_num",
        row_number().over(entity_window).alias("version_no"),
        col("run_date").alias("valid_from"),
        runs.date_at((col("position") + run_count).cast("int")).alias("valid_to"),
        "record.*",
    )


def detect_field_changes(entities: DataFrame, runs: Calendar) -> DataFrame:
    """Return each field that changed in an entity's primary record between consecutive runs."""
    fields = ENTITIES.fields
    stack_args = ", ".join(f"'{name}', old.{name}, new.{name}" for name in fields)
    return (
        _with_run_position(main_records(entities), runs)
        .withColumn("new", struct(*fields))
        .withColumn("old", _get_previous_run_value("new"))
        .filter("old != new")
        .selectExpr(
            "ent_num",
            "run_date",
            f"stack({len(fields)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def list_transfers(entities: DataFrame, runs: Calendar) -> DataFrame:
    """Return entities whose list membership changed since the previous run."""
    return (
        _with_run_position(main_records(entities, through="sdn_name"), runs)
        .withColumn("from_list", _get_previous_run_value("membership"))
        .filter("from_list != membership")
        .selectExpr(
            "ent_num", "run_date", "from_list", "membership AS to_list", "sdn_name"
        )
    )


def vessel_fleets(entities: DataFrame, runs: Calendar) -> DataFrame:
    """Aggregate listed vessel counts, gross tonnage and flag changes by run and flag."""
    cleaned_grt = translate("grt", ", ", "")
    tonnage = when(cleaned_grt.rlike(r"\A[0-9]{1,9}\z"), cleaned_grt.try_cast("long"))
    vessels = main_records(entities, through="vess_flag").filter("sdn_type = 'vessel'")
    return (
        _with_run_position(vessels, runs)
        .withColumns({"flag": nullify_blank("vess_flag"), "tons": tonnage})
        .withColumn("previous_flag", _get_previous_run_value("flag"))
        .groupBy("run_date", "flag")
        .agg(
            count("*").alias("vessels"),
            count("tons").alias("measured"),
            coalesce(F.sum("tons"), lit(0)).alias("total_grt"),
            count_if(col("flag") != col("previous_flag")).alias("reflagged"),
        )
    )


def _with_run_position(records: DataFrame, runs: Calendar) -> DataFrame:
    run_records = records.filter(runs.contains("run_date"))
    return run_records.withColumn("position", runs.position("run_date"))


def _get_previous_run_value(column_name: str) -> Column:
    """Return the entity's value in the previous run, or null if it was not listed in that run."""
    entity_window = Window.partitionBy("ent_num").orderBy("position")
    is_adjacent = lag("position").over(entity_window) == col("position") - 1
    return when(is_adjacent, lag(column_name).over(entity_window))
