"""Forecasts, yearly retraining and drift over small made-up histories."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tickwise.operators import drift, features
from tickwise.schemas import BAR, FEATURE_COLUMNS


@pytest.fixture(scope="module")
def bars(spark):
    draw, rows = random.Random(1), []
    for ticker, n in (("A", 400), ("B", 300), ("new", 40), ("short", 10)):
        for d in range(n):
            price = 10 + draw.random()
            rows.append((ticker, dt.date(2015, 1, 1) + dt.timedelta(d), price, price + 1, price - 1, price, price, 100.0 + d))
    rows.append(("A", dt.date(2015, 1, 1) + dt.timedelta(399), 99.0, 99.5, 98.0, 99.0, 99.0, 7.0))  # a second bar of the last day
    return spark.createDataFrame(rows, BAR).cache()


def _labelled_years(spark, years, rows_a_year=400):
    draw = random.Random(5)
    rows = []
    for i in range(len(years) * rows_a_year):
        values = [float(draw.randrange(8)) for _ in FEATURE_COLUMNS]
        rows.append((years[i % len(years)], *values, int(values[0] + values[3] + draw.uniform(-3, 3) > 7)))
    return spark.createDataFrame(rows, ", ".join(["year int", *(f"{c} double" for c in FEATURE_COLUMNS), "target int"])).cache()


def test_distances_between_distributions(spark):
    table = lambda *values: spark.createDataFrame([(float(v), 1.0) for v in values], "x double, same double").repartition(3)
    distances = lambda a, b: {r["feature"]: tuple(r)[1:] for r in drift.distribution_distances(a, b, ["x", "same"]).collect()}
    assert distances(table(1, 2, 3, 4), table(3, 4, 5, 6)) == {"x": (4, 4, 0.5), "same": (4, 4, 0.0)}
    assert distances(table(1, 2), table(3, 3, 9))["x"] == (2, 3, 1.0)
    assert distances(table(2, 1, 2, 1), table(1, 2))["x"] == (4, 2, 0.0)
    assert distances(table(1), table(1).filter("false")) == {"x": (1, 0, None), "same": (1, 0, None)}
