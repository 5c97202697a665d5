"""Delisting risk model for listed entities.

A logistic regression estimates the daily delisting hazard from an entity's programs, type and list.
A daily hazard lets one model train on entities observed for anything from weeks to years, and lets
all entities with the same features be aggregated into two weighted training rows.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    concat,
    concat_ws,
    count_if,
    datediff,
    exp,
    explode,
    expm1,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    log1p,
    struct,
    when,
)

from listpanel.functions.calendar import Calendar
from listpanel.functions.text import nullify_blank, parse_program_codes
from listpanel.operators.feeds import get_latest_records, filter_with_entity_number
from listpanel.operators.panel import get_panel_dates
from listpanel.sources.scratch import materialize, materialize_with_metric

HALF_YEAR_DAYS = 183

_FEATURE_COLUMNS = ("program", "sdn_type", "program_cat")

# L2 regularization strength, as the number of exits at which a coefficient is shrunk by half.
_PRIOR_EXIT_COUNT = 2.0


def backtest_risk(
    history: DataFrame,
    entities: DataFrame,
    runs: Calendar,
    horizon_days: int = HALF_YEAR_DAYS,
) -> DataFrame:
    """Score the entities in the middle run and flag those absent from the last run as delisted."""
    scores = predict_delisting_risk(
        history, entities, runs[: math.ceil(len(runs) / 2)], horizon_days
    )
    last_run = filter_with_entity_number(entities).filter(
        runs[-1:].contains("run_date")
    )
    still_listed = last_run.selectExpr("ent_num", "true AS remains").distinct()
    return scores.join(still_listed, "ent_num", "left").selectExpr(
        "ent_num", "remains IS NULL AS delisted", "risk"
    )


def predict_delisting_risk(
    history: DataFrame,
    entities: DataFrame,
    runs: Calendar,
    horizon_days: int = HALF_YEAR_DAYS,
) -> DataFrame:
    """Predict the probability of delisting within the horizon for each entity in the last run.

    The model is trained only on ``history`` and the given ``runs``.
    """
    observations = materialize(
        get_latest_records(
            entities.filter(runs.contains("run_date")), through="program"
        )
        .withColumnRenamed("first_run", "since")
        .withColumn("gone_on", runs.date_at(runs.position("last_run") + 1))
        .selectExpr(
            "*",
            "gone_on IS NOT NULL AS has_left",
            "coalesce(gone_on, last_run) AS until",
        )
    )
    training_df, totals = materialize_with_metric(
        observations.unionByName(
            _build_observation_periods(history), allowMissingColumns=True
        )
        .groupBy(*_FEATURE_COLUMNS)
        .agg(
            count_if("has_left").alias("exits"),
            F.sum(greatest(datediff("until", "since"), lit(1))).alias("days"),
        )
        .select(
            _build_feature_array(),
            expr("stack(2, 1, exits, 0, days) AS (label, weight)"),
        )
        .orderBy("traits", "label", "weight"),
        expr("struct(sum(label * weight) AS exits, sum(weight) AS weight)"),
    )
    listed_df = observations.filter("NOT has_left").select(
        "ent_num", _build_feature_array()
    )
    if not totals.exits:
        return listed_df.selectExpr("ent_num", "0D AS risk")

    vocabulary = sorted(
        feature
        for (feature,) in training_df.select(explode("traits")).distinct().collect()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="traits", outputCol="features"
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_EXIT_COUNT / totals.weight,
        standardization=False,
        tol=1e-9,
    ).fit(vectorizer.transform(training_df))

    # One row per coefficient, so the broadcast table is no larger than the model.
    coefficients = history.sparkSession.createDataFrame(
        pa.table({"trait": vocabulary, "effect": model.coefficients.toArray()})
    )
    daily_odds = exp(F.sum("effect") + model.intercept)
    risk = -expm1(-log1p(daily_odds) * horizon_days)
    # Round the risk, since its last digits depend on task completion order.
    return (
        listed_df.select("ent_num", explode("traits").alias("trait"))
        .join(broadcast(coefficients), "trait")
        .groupBy("ent_num")
        .agg(F.round(risk, 7).alias("risk"))
    )


def _build_observation_periods(history: DataFrame) -> DataFrame:
    """Return each historical entity's latest features, observation period and delisting flag."""
    dates = get_panel_dates(history)
    is_delisted = bool_and(isnotnull("removal_date"))
    end_date = when(is_delisted, F.max("removal_date")).otherwise(
        dates.date_at(len(dates) - 1)
    )
    return (
        history.groupBy("ent_num")
        .agg(
            F.max(struct("rep_date", *_FEATURE_COLUMNS)).alias("latest"),
            F.min("add_date").alias("since"),
            end_date.alias("until"),
            is_delisted.alias("has_left"),
        )
        .select("since", "until", "has_left", "latest.*")
    )


def _build_feature_array() -> Column:
    program_codes = parse_program_codes()
    scalar_features = {
        "first code": get(program_codes, 0),
        "type": nullify_blank("sdn_type"),
        "list": col("program_cat"),
    }
    prefixed_features = [
        concat_ws(": ", lit(name), value) for name, value in scalar_features.items()
    ]
    return concat(array(*prefixed_features), program_codes).alias("traits")
