"""Related tickers against a direct computation of every pair. All prices are made up."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tickwise.operators import related
from tickwise.schemas import BAR


def made_up_prices():
    """Histories of different spans; some tickers copy or scale another, some stand still, one has a single bar."""
    draw, prices = random.Random(4), {}
    market = [draw.gauss(0, 0.01) for _ in range(60)]
    for i in range(9):
        price, own = 10.0, {}
        for day in range(draw.randint(0, 15), 60):
            price *= 1 + market[day] * i / 4 + draw.gauss(0, 0.01)
            if draw.random() > 0.1:
                own[day] = price
        prices[f"T{i}"] = own
    prices |= {"copy": prices["T3"], "Écopy": {d: 8 * p for d, p in prices["T3"].items()}, "still": dict.fromkeys(range(60), 5.0), "one": {7: 1.0}}
    prices["late"] = {d: 3.0 if d < 55 else 3.0 + d % 2 for d in range(60)}
    return prices


def brute_force(prices, peers, min_days):
    returns = {t: {b: own[b] / own[a] - 1 for a, b in zip(sorted(own), sorted(own)[1:])} for t, own in prices.items()}
    found = {}
    for t in returns:
        ranked = []
        for peer in returns:
            days = sorted(returns[t].keys() & returns[peer].keys())
            x, y = [returns[t][d] for d in days], [returns[peer][d] for d in days]
            if peer != t and len(days) >= min_days and min(x) < max(x) and min(y) < max(y):
                ranked.append((-round(np.corrcoef(x, y)[0, 1], 9), peer.encode(), len(days)))
        found |= {(t, i + 1): (p.decode(), -r, n) for i, (r, p, n) in enumerate(sorted(ranked)[:peers])}
    return found


@pytest.mark.parametrize("block_tickers", [3, 100])
def test_related_tickers_equal_all_pairs(spark, block_tickers):
    prices = made_up_prices()
    rows = [(t, dt.date(2020, 1, 1) + dt.timedelta(d), p, p, p, p, p, 5.0) for t, own in prices.items() for d, p in own.items()]
    series = related.return_series(spark.createDataFrame(rows, BAR))
    found = related.related_tickers(series, 4, 30, block_tickers).collect()
    assert {(r["ticker"], r["rank"]): (r["peer"], pytest.approx(r["r"], abs=2e-9), r["common_days"]) for r in found} == brute_force(prices, 4, 30)


def test_no_bars(spark):
    assert related.related_tickers(related.return_series(spark.createDataFrame([], BAR))).count() == 0
