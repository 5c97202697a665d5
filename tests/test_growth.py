"""Test the growth regression against OLS with country and year dummy variables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from listpanel.models.growth import fit_growth_regression, fit_two_way_fixed_effects
from tests.building import parse_date, make_df
from tests.comparing import assert_same_rows

OBSERVATIONS_SCHEMA = "model INT, unit INT, period INT, x DOUBLE, y DOUBLE"


def fit_dummy_variable_ols(rows: list[tuple]) -> tuple:
    units, periods, x, y = np.array(rows).T
    unit_dummies = (units[:, None] == np.unique(units)).astype(float)
    dummies = np.hstack([unit_dummies, periods[:, None] == np.unique(periods)])
    design = np.column_stack([x, dummies])
    coefficients = np.linalg.lstsq(design, y)[0]
    residual_x = x - dummies @ np.linalg.lstsq(dummies, x)[0]
    sum_of_squares = residual_x @ residual_x
    counts = (len(rows), unit_dummies.shape[1])
    if sum_of_squares < 1e-6:
        return *counts, None, None
    scores = (residual_x * (y - design @ coefficients)) @ unit_dummies
    return (
        *counts,
        float(coefficients[0]),
        float(np.sqrt(scores @ scores) / sum_of_squares),
    )


def test_fixed_effects_match_dummy_variable_ols_across_panel_shapes(spark):
    rng = np.random.default_rng(5)
    shapes = {
        "unbalanced": [
            (u, p) for u in range(30) for p in range(8) if rng.random() < 0.5
        ],
        "disconnected": [(u, 10 * (u % 3) + p) for u in range(12) for p in range(3)]
        + [(99, 99)],
        "long chain": [(u, u // 2 + p) for u in range(80) for p in range(2)],
        "saturated": [(u, u + p) for u in range(5) for p in range(2)],
        "one period": [(u, 0) for u in range(5)],
    }

    def simulate_observation(unit: int, period: int) -> tuple:
        x = unit / 9 + rng.normal()
        return unit, period, x, 0.3 * x + period**2 - unit + rng.normal()

    panels = [
        [simulate_observation(*cell) for cell in cells] for cells in shapes.values()
    ]
    panels.append([(u, p, u + 0.5 * p, y) for u, p, _, y in panels[0]])
    rows = [(model, *row) for model, panel in enumerate(panels) for row in panel]
    expected = [
        (model, *fit_dummy_variable_ols(panel)) for model, panel in enumerate(panels)
    ]
    assert [fit[3] is None for fit in expected] == [False] * 3 + [True] * 3
    assert_same_rows(
        fit_two_way_fixed_effects(make_df(spark, OBSERVATIONS_SCHEMA, rows)), expected
    )


def test_regression_uses_year_end_levels_and_valid_gdp(spark):
    levels = {
        "A": (50, 0, 3),
        "B": (50, -2, 0),
        "C": (1, 1, 1),
        "a": (1, 2, 3),
        "D": (1, 1, 1),
    }
    dates = [
        parse_date("2020-06-30"),
        parse_date("2020-12-31"),
        parse_date("2021-03-31"),
    ]
    panel_rows = [
        (country, *row)
        for country, series in levels.items()
        for row in zip(dates, series)
    ]
    gdp = {"A": (1.0, 1.0, 2.0), "B": (3.0, 3.0, 3.0), "C": (1.0, math.nan, 5.0)}
    gdp["D"] = (0.0, 1.0, math.inf)
    gdp_rows = [
        (country, *row)
        for country, series in gdp.items()
        for row in enumerate(series, 2019)
    ]
    estimates_df = fit_growth_regression(
        make_df(spark, "country STRING, date DATE, levels INT", panel_rows),
        make_df(spark, "country STRING, data_year INT, gdp DOUBLE", gdp_rows),
    )
    assert sorted(map(tuple, estimates_df.collect())) == [
        (0, 4, 2, pytest.approx(0.5), pytest.approx(0)),
        (1, 3, 3, None, None),
        (2, 0, 0, None, None),
    ]
