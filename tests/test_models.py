"""Test models for holdout accuracy, data leakage and reproducibility."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from listpanel import Calendar, DataFolder
from listpanel.models import delisting, forecast, imputation, resolution, trajectories
from listpanel.operators.research_panels import build_resolved_panel
from listpanel.plans import estimates
from listpanel.plans.definitions import get_sql_definition
from listpanel.schemas import ENTITIES, HISTORY_COLUMNS, METRICS
from tests.building import RUN_DATE, make_feeds, make_df, table
from tests.comparing import assert_same_rows, collect_rows, run_sql

MAIN_RECORDS_SQL = f"({get_sql_definition('main_records')})"


def area_under_curve(outcomes, scores) -> float:
    outcomes = np.array(outcomes)
    scores = np.array(scores)
    return (np.sign(scores[outcomes][:, None] - scores[~outcomes]).mean() + 1) / 2


def make_panel(spark, levels_by_country: dict[str, list[int]]):
    rows = [
        (country, RUN_DATE + datetime.timedelta(days=30 * n), level)
        for country, series in levels_by_country.items()
        for n, level in enumerate(series)
    ]
    return make_df(spark, "country STRING, date DATE, levels INT", rows)


def query_levels_by_country(data_dir) -> dict[str, list[int]]:
    panel_sql = get_sql_definition("country_panel")
    query = f"SELECT country, list(levels ORDER BY date) FROM ({panel_sql}) GROUP BY country"
    return dict(run_sql(data_dir, query)[1])


def test_delisting_risk_beats_program_removal_rate_baseline(spark, large_data):
    query = f"""
        SELECT ent_num, coalesce(share, 0) FROM {MAIN_RECORDS_SQL}
        JOIN ({get_sql_definition("runs")}) USING (run_date)
        LEFT JOIN (
            SELECT program, count(removal_date) / count(*) AS share FROM prior_history GROUP BY 1
        ) USING (program)
        WHERE run_no = (SELECT ceil(count(DISTINCT run_date) / 2) FROM feed_entities)"""
    removal_rates = dict(run_sql(large_data, query)[1])
    entities, outcomes, risks = zip(
        *collect_rows(estimates.delisting_risk(spark, large_data))
    )
    assert sorted(entities) == sorted(removal_rates)
    assert 0 <= min(risks) <= max(risks) <= 1
    baseline_auc = area_under_curve(
        outcomes, [removal_rates[entity] for entity in entities]
    )
    assert area_under_curve(outcomes, risks) > baseline_auc


def test_delisting_risk_is_independent_of_later_runs_and_partitioning(
    spark, unruly_data
):
    data = DataFolder(spark, unruly_data)
    entities = data.clean(ENTITIES)
    truncated_df = entities.filter(data.runs[:4].contains("run_date")).repartition(5)
    scores = [
        collect_rows(
            delisting.backtest_risk(data.history(), df, data.runs), "ent_num", "risk"
        )
        for df in (entities, truncated_df)
    ]
    assert scores[0]
    assert_same_rows(*scores)


def test_delisting_risk_is_zero_without_past_removals(spark):
    feeds = make_feeds(spark, entities=[{"ent_num": 1, "sdn_name": "A"}])
    history = table(spark, HISTORY_COLUMNS, [])
    assert collect_rows(
        delisting.predict_delisting_risk(history, feeds.entities, Calendar([RUN_DATE]))
    ) == [(1, 0)]


def test_rare_feature_affects_risk_at_high_cardinality(spark):
    next_run = RUN_DATE + datetime.timedelta(days=29)
    programs = ["] [".join(f"P{n}-{k}" for k in range(50)) for n in range(100)]
    base_entities = [
        (n, programs[n % 100], ["individual", "vessel"][n // 100]) for n in range(200)
    ]
    retained_entities = [
        *base_entities,
        (200, "RARE", "vessel"),
        (201, "OTHER", "vessel"),
    ]
    rows = [(RUN_DATE, *row) for row in [*retained_entities, (202, "RARE", "vessel")]]
    rows += [(next_run, *row) for row in retained_entities]
    columns = ("run_date", "ent_num", "program", "sdn_type")
    feeds = make_feeds(
        spark, entities=[dict(zip(columns, row), sdn_name="X") for row in rows]
    )
    history = table(spark, HISTORY_COLUMNS, [])
    runs = Calendar([RUN_DATE, next_run])
    risks = dict(
        collect_rows(
            delisting.predict_delisting_risk(
                history, feeds.entities, runs, horizon_days=29
            )
        )
    )
    assert risks[200] > 2 * risks[201]
    assert sum(risks.values()) == pytest.approx(1, abs=0.1)


def test_imputation_beats_program_mode_baseline(spark, large_data):
    query = f"""
        SELECT ent_num, program, min(country) FROM {MAIN_RECORDS_SQL}
        LEFT JOIN ({get_sql_definition("country_members")}) USING (ent_num, run_date)
        WHERE run_date = (SELECT max(run_date) FROM feed_entities)
        GROUP BY ALL HAVING count(country) <= 1"""
    entities = run_sql(large_data, query)[1]
    rows = collect_rows(estimates.country_imputation(spark, large_data))
    assert_same_rows(
        [row[:2] for row in rows], [(n, country) for n, _, country in entities]
    )
    assert {row[2] for row in rows} <= {row[1] for row in rows} - {None}

    country_counts = defaultdict(Counter)
    labelled = [
        (program, country) for _, program, country in entities if program and country
    ]
    for program, country in labelled:
        country_counts[program][country] += 1
    baseline_correct = 0
    for program, country in labelled:
        train_counts = country_counts[program] - Counter([country])
        baseline_correct += country == max(
            sorted(train_counts), key=train_counts.get, default=None
        )
    assert sum(actual == predicted for _, actual, predicted in rows) > baseline_correct


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ({}, [None, None, None]),
        ({0: "B"}, [None, "B", "B"]),
        ({0: "B", 1: "A"}, ["A", "B", "A"]),
    ],
)
def test_imputation_has_no_label_leakage(spark, labels, expected):
    feeds = make_feeds(
        spark,
        entities=[
            {"ent_num": n, "sdn_name": "X", "program": f"P{n}"} for n in range(3)
        ],
        addresses=[
            {"ent_num": n, "add_num": n, "country": label}
            for n, label in labels.items()
        ],
    )
    result = imputation.impute_countries(
        feeds.entities, feeds.addresses, Calendar([RUN_DATE])
    )
    assert_same_rows(
        result, [(n, labels.get(n), imputed) for n, imputed in enumerate(expected)]
    )


def test_forecast_beats_last_value_baseline(spark, large_data):
    series = query_levels_by_country(large_data)
    rows = collect_rows(estimates.levels_forecast(spark, large_data))
    holdout = [
        (name, n, levels[n - 4]) for name, levels in series.items() for n in (1, 2, 3)
    ]
    assert_same_rows([(name, n, level) for name, _, n, level, _ in rows], holdout)
    squared_error = sum((level - predicted) ** 2 for *_, level, predicted in rows)
    assert squared_error < sum(
        (level - series[name][-4]) ** 2 for name, _, level in holdout
    )


def test_forecast_extrapolates_trend_without_holdout_leakage(spark):
    panel = make_panel(spark, {"A": [*range(0, 40, 2), 999, -5, 0], "B": [7] * 23})
    result = forecast.backtest_levels(panel).select("country", "horizon", "forecast")
    expected = [("A", n, 38.0 + 2 * n) for n in (1, 2, 3)] + [
        ("B", n, 7.0) for n in (1, 2, 3)
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(("dates", "forecasts"), [(5, []), (6, [(4.0,)] * 3)])
def test_forecast_requires_at_least_six_dates(spark, dates, forecasts):
    result = forecast.backtest_levels(make_panel(spark, {"A": [4] * dates}))
    assert collect_rows(result, "forecast") == forecasts


def test_clusters_are_a_converged_k_means_solution(spark, large_data):
    series = query_levels_by_country(large_data)
    scaled = {
        name: np.array(levels) / max(levels)
        for name, levels in series.items()
        if max(levels) > 0
    }
    rows = collect_rows(estimates.country_trajectory_clusters(spark, large_data))
    members = defaultdict(list)
    for country, cluster, _ in rows:
        members[cluster].append(country)
    assert sorted(row[0] for row in rows) == sorted(scaled)
    assert len(members) == 4 and all(
        name == min(group) for name, group in members.items()
    )
    centroids = {
        name: np.mean([scaled[c] for c in group], axis=0)
        for name, group in members.items()
    }
    for country, cluster, distance in rows:
        distances = {
            name: np.linalg.norm(scaled[country] - c) for name, c in centroids.items()
        }
        assert distance == pytest.approx(distances[cluster], abs=1e-9)
        assert distance <= min(distances.values()) + 1e-9


def test_clustering_groups_proportional_series_and_excludes_non_positive_series(spark):
    panel = make_panel(spark, {"A": [1, 3], "B": [3, 1], "C": [2, 6], "D": [0, -1]})
    expected = [("A", "A", 0.0), ("B", "B", 0.0), ("C", "A", 0.0)]
    assert_same_rows(trajectories.cluster_trajectories(panel), expected)
    assert (
        collect_rows(
            trajectories.cluster_trajectories(panel.filter(col("country") == "D"))
        )
        == []
    )


def test_resolution_learns_match_rules_from_identifiers(spark):
    # All names and passport numbers are synthetic. Among entities with passports, a misspelt or
    # transliterated name indicates a match, while a shared alias does not.
    entities, aliases, expected = [], [], []
    for n, letter in enumerate("BDFGKLMNPRST"):
        name = f"{letter * 5}OV, {letter * 4}A"
        variant = name.translate(str.maketrans("BDFGKLMNPRSTOVA", "БДФГКЛМНПРСТОВА"))
        spellings = [
            name,
            variant if n % 2 else name.replace("OV", "EV"),
            f"{letter * 9} LTD",
        ]
        for offset, (spelling, identity_offset) in enumerate(zip(spellings, (0, 0, 2))):
            passport = (
                f"Passport X{3 * n + identity_offset} (Arcadia)." if n < 10 else None
            )
            entities.append(
                {"ent_num": 3 * n + offset, "sdn_name": spelling, "remarks": passport}
            )
            expected.append(
                (3 * n + offset, 3 * n + identity_offset, 1 if identity_offset else 2)
            )
        aliases += [
            {"ent_num": 3 * n + k, "alt_num": n, "alt_name": letter} for k in (0, 2)
        ]
    feeds = make_feeds(spark, entities=entities, aliases=aliases)
    result = resolution.resolve_entities(feeds, table(spark, HISTORY_COLUMNS, []))
    assert_same_rows(result.select("ent_num", "resolved_id", "resolved_size"), expected)


def test_resolution_uses_all_evidence_without_merging_conflicting_entities(spark):
    # All names, numbers and places are synthetic.
    entities = []
    aliases = []
    addresses = []
    expected = []

    def add_entity(name, remarks=None, *, alias=None, streets=(), same_as=None):
        n = len(entities)
        entities.append({"ent_num": n, "sdn_name": name, "remarks": remarks})
        aliases.extend(
            [{"ent_num": n, "alt_num": n, "alt_name": alias}] if alias else []
        )
        addresses.extend(
            {"ent_num": n, "add_num": k, "address": s} for k, s in enumerate(streets)
        )
        expected.append((n, n if same_as is None else same_as))
        return n

    # Shared passports label misspelt names and aliases as matches. The last pairs have no passport.
    for k, letter in enumerate("BDFGKLMN"):
        passports = [
            f"Passport {prefix}{k} (Arcadia)." if k < 7 else None for prefix in "XY"
        ]
        first_id = add_entity(
            f"{letter * 9}OV", passports[0], alias=f"{letter * 12} HOLDING"
        )
        add_entity(
            f"EAST {letter * 5}",
            passports[0],
            alias=f"{letter * 12} HOLDNG",
            same_as=first_id,
        )
        add_entity(
            f"IVAN {letter * 7}EV",
            passports[1],
            same_as=add_entity(f"IVAN {letter * 7}OV", passports[1]),
        )

    for k in range(1, 21):
        add_entity(
            f"PACIFIC TRADER {k:02}",
            f"Hull Number H{k} (Arcadia)." if k in (1, 20) else None,
        )

    address_match_id = add_entity(
        "WHOLESALE", alias="ORBIT", streets=["1 Own Rd", "5 Shared St"]
    )
    add_entity(
        "CARRIERS",
        alias="ORBIT",
        streets=["2 Other Rd", "5 Shared St"],
        same_as=address_match_id,
    )
    dob_match_id = add_entity(
        "QUILLON", "DOB 01 Jan 1960; DOB 02 Feb 1962.", alias="THE HERON"
    )
    add_entity("ZEBEDEE", "DOB 02 Feb 1962.", alias="THE HERON", same_as=dob_match_id)

    add_entity("COMMON NAME", "DOB 03 Mar 1970.")
    add_entity("COMMON NAME", "DOB 04 Apr 1980.")

    # The middle entity matches two with conflicting passports, so only the stronger match is kept.
    left_id = add_entity(
        "LEFT WING", "Passport L1 (Arcadia).", alias="MERIDIAN", streets=["9 Bridge St"]
    )
    add_entity(
        "RIGHT FLANK", alias="MERIDIAN", streets=["9 Bridge St"], same_as=left_id
    )
    add_entity("RIGHT FLANK", "Passport R1 (Arcadia).")

    chain_start_id = add_entity("AAAAAA SHIPPING")
    add_entity("AAAAZZ SHIPPING", same_as=chain_start_id)
    add_entity("AAZZZZ SHIPPING")

    feeds = make_feeds(spark, entities=entities, aliases=aliases, addresses=addresses)
    result = resolution.resolve_entities(feeds, table(spark, HISTORY_COLUMNS, []))
    assert_same_rows(result.select("ent_num", "resolved_id"), expected)


def test_singleton_blocking_keys_are_not_scored(spark, monkeypatch):
    # Synthetic names; only the last is shared by two entities.
    names = ["ALDER", "BIRCHWOOD", "CYPRESS", "CYPRESS"]
    entities = [{"ent_num": n, "sdn_name": name} for n, name in enumerate(names)]
    original_blocks = resolution._blocks
    scored_entities = set()

    def spy_blocks(entity_keys, identities):
        scored_entities.update(collect_rows(entity_keys, "ent_num"))
        return original_blocks(entity_keys, identities)

    monkeypatch.setattr(resolution, "_blocks", spy_blocks)
    feeds = make_feeds(spark, entities=entities)
    result = resolution.resolve_entities(feeds, table(spark, HISTORY_COLUMNS, []))
    assert_same_rows(
        result.select("ent_num", "resolved_id"), [(0, 0), (1, 1), (2, 2), (3, 2)]
    )
    assert scored_entities == {(2,), (3,)}


def test_resolution_links_renumbered_entities_without_overmerging(spark, small_data):
    rows = collect_rows(
        estimates.entity_resolution(spark, small_data), "ent_num", "resolved_id"
    )
    resolved_ids = dict(rows)
    assert len(resolved_ids) == len(rows)
    pairs = run_sql(small_data, get_sql_definition("renumbered_entities"))[1]
    assert pairs and all(
        resolved_ids[old] == resolved_ids[new] for old, new, *_ in pairs
    )
    assert len(set(resolved_ids.values())) > 0.9 * len(resolved_ids)


def test_resolved_panel_deduplicates_entities_and_ignores_renumbering(spark):
    next_run = RUN_DATE + datetime.timedelta(days=29)
    listings = [
        (1, RUN_DATE),
        (2, next_run),
        (3, RUN_DATE),
        (4, RUN_DATE),
        (4, RUN_DATE),
        (5, next_run),
        (None, next_run),
    ]
    rows = [{"ent_num": n, "run_date": run} for n, run in listings]
    feeds = make_feeds(
        spark,
        entities=[{**row, "sdn_name": "X"} for row in rows],
        addresses=[{**row, "add_num": 1, "country": "Arcadia"} for row in rows],
    )
    resolved_df = make_df(
        spark, "ent_num LONG, resolved_id LONG", [(1, 1), (2, 1), (3, 3), (4, 3)]
    )
    panel = build_resolved_panel(
        feeds.entities, feeds.addresses, Calendar([RUN_DATE, next_run]), resolved_df
    )
    assert_same_rows(
        panel.select("date", *METRICS), [(RUN_DATE, 2, 0, 0, 0), (next_run, 2, 1, 1, 0)]
    )
