"""Regression of GDP growth on listings, with country and year fixed effects.

The estimate is an association. It does not show that listings cause growth to change.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    map_from_arrays,
    map_from_entries,
    max_by,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from listpanel.sources.scratch import materialize

# Minimum sum of squares of x, after removing the fixed effects, required to estimate a slope.
MIN_VARIATION = 1e-6

_REGRESSION_VARIABLES = ("x", "y")


def fit_growth_regression(
    panel: DataFrame, indicators: DataFrame, horizons: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Regress growth on listings for each horizon, with standard errors clustered by country.

    Listings are ln(1 + levels) on a year's last panel date, with negative levels clipped to 0.
    Growth is the change in ln(gdp) from the previous year to ``horizon`` years ahead; both GDP
    values must be finite and positive. Horizons without data get zero counts and null estimates.
    """
    estimates = fit_two_way_fixed_effects(
        materialize(_build_observations(panel, indicators, horizons))
    )
    requested_horizons = panel.sparkSession.range(1).select(_explode_horizons(horizons))
    return (
        requested_horizons.join(estimates, "model", "left")
        .fillna(0, ["observations", "units"])
        .withColumnsRenamed({"model": "horizon", "units": "countries"})
    )


def fit_two_way_fixed_effects(observations: DataFrame) -> DataFrame:
    """Fit an OLS regression of ``y`` on ``x`` with ``unit`` and ``period`` fixed effects.

    Each ``model`` is fitted separately. Models and periods must be low-cardinality integers, with
    at most one row per unit and period. The panel may be unbalanced, and units need not be
    connected by common periods. Returns ``observations``, ``units``, ``coefficient`` and
    ``std_error``, which is clustered by unit without a small-sample correction.

    Uses the Frisch-Waugh-Lovell theorem to avoid dummy variables: unit effects are removed by
    demeaning, then period effects are solved exactly from one normal equation per period.
    """
    unit_window = Window.partitionBy("model", "unit")

    def demean(value: Column) -> Column:
        return value - avg(value).over(unit_window)

    demeaned = observations.withColumns(
        {name: demean(col(name)) for name in _REGRESSION_VARIABLES}
    )
    period_effects = _estimate_period_effects(demeaned)
    residuals = observations.withColumns(
        {
            name: demean(col(name) - period_effects[i])
            for i, name in enumerate(_REGRESSION_VARIABLES)
        }
    )
    unit_sums = residuals.groupBy("model", "unit").agg(
        count("*").alias("rows"), expr("sum(x * x) AS xx"), expr("sum(x * y) AS xy")
    )
    is_identified = F.sum("xx") >= MIN_VARIATION
    slope = when(is_identified, F.sum("xy") / F.sum("xx")).alias("coefficient")
    score = col("xy") - col("coefficient") * col("xx")
    return (
        unit_sums.join(unit_sums.groupBy("model").agg(slope), "model")
        .groupBy("model")
        .agg(
            F.sum("rows").alias("observations"),
            count("*").alias("units"),
            F.max("coefficient").alias("coefficient"),
            try_divide(sqrt(F.sum(score * score)), F.sum("xx")).alias("std_error"),
        )
    )


def _explode_horizons(horizons: Sequence[int]) -> Column:
    return explode(lit(sorted(set(horizons))).cast("array<int>")).alias("model")


def _build_observations(
    panel: DataFrame, indicators: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    log_listings = log1p(greatest(max_by("levels", "date"), lit(0)))
    year_end_listings = panel.groupBy("country", year("date").alias("period")).agg(
        log_listings.alias("x")
    )
    log_gdp_by_year = map_from_entries(collect_set(struct("data_year", log("gdp"))))
    country_gdp = (
        indicators.filter((col("gdp") > 0) & (col("gdp") < float("inf")))
        .groupBy("country")
        .agg(log_gdp_by_year.alias("log_gdp"))
    )
    growth_expr = "log_gdp[period + model] - log_gdp[period - 1]"
    return (
        year_end_listings.join(country_gdp, "country")
        .select("*", _explode_horizons(horizons))
        .selectExpr("model", "country AS unit", "period", "x", f"{growth_expr} AS y")
        .filter("y IS NOT NULL")
    )


def _estimate_period_effects(demeaned: DataFrame) -> Column:
    """Return an array column of each row's period effects on x and y, given unit-demeaned rows.

    Only the normal equations are collected to the driver: one row per model and pair of periods.
    """
    unit_periods = collect_list("period").over(Window.partitionBy("model", "unit"))
    is_diagonal = (col("other") == col("period")).cast("int")
    equation_terms = (
        demeaned.withColumn("periods", unit_periods)
        .withColumn("other", explode("periods"))
        .groupBy("model", "period", "other")
        .agg(
            F.sum(is_diagonal - 1 / size("periods")),
            *(F.sum(is_diagonal * col(v)) for v in _REGRESSION_VARIABLES),
        )
    )
    equations = defaultdict(list)
    for model, *entry in equation_terms.collect():
        equations[model].append(entry)

    effects = lit(None).cast("array<double>")
    for model, entries in equations.items():
        entries = np.array(entries)
        periods, indices = np.unique(entries[:, :2].astype(int), return_inverse=True)
        matrix = np.zeros((len(periods), len(periods)))
        rhs = np.zeros((len(periods), 2))
        matrix[indices[:, 0], indices[:, 1]] = entries[:, 2]
        np.add.at(rhs, indices[:, 0], entries[:, 3:])
        # The system is singular (one free effect per connected set of periods); any solution fits.
        solution = np.linalg.lstsq(matrix, rhs, rcond=1e-10)[0]
        effects_by_period = map_from_arrays(
            lit(periods.tolist()), lit(solution.tolist())
        )
        effects = when(
            col("model") == model, effects_by_period[col("period")]
        ).otherwise(effects)
    return effects
