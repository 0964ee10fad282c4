import datetime as dt
import time
from itertools import combinations

import numpy as np
import pytest

from barflow.operators.portfolio import least_norm_weights, least_variance_mix
from barflow.plans import market
from tests.conftest import data_dir

SCHEMA = "symbol string, date date, close double"


def plain_returns(bars, months=120):
    """Returns of every candidate on the same days, found day by day."""
    last = max(d for _, d, _ in bars)
    start = last.replace(year=last.year - months // 12, day=min(last.day, 28) if last.month == 2 else last.day)
    days = sorted({d for _, d, _ in bars if start < d <= last})
    found = {}
    for symbol in sorted({s for s, _, _ in bars}):
        own = {d: c for s, d, c in bars if s == symbol}
        price, prices = None, []
        for day in sorted(set(own) | set(days)):
            close = own.get(day)
            price = price if close is None or close != close else close
            if day in days:
                prices.append(price)
        if last in own and all(p is not None and 0 < p < float("inf") for p in prices) and len(set(prices)) > 1 and len(days) > 2:
            found[symbol] = [b / a - 1 for a, b in zip(prices, prices[1:])]
    return found


def smallest_deviation(returns):
    """The least deviation over all sets of at most eight series, each with its best weights of any sign."""
    cov = np.atleast_2d(np.cov(returns))
    best = cov.diagonal().min()
    for n in range(2, len(cov) + 1):
        for used in combinations(range(len(cov)), n):
            weights = np.linalg.pinv(cov[np.ix_(used, used)]) @ np.ones(n)
            if weights.sum() > 0 and (weights >= 0).all():
                weights /= weights.sum()
                best = min(best, weights @ cov[np.ix_(used, used)] @ weights)
    return best ** 0.5


def check(found, returns):
    rows = {r.symbol: r for r in found.collect()}
    assert rows.keys() == returns.keys()
    weights = np.array([rows[s].weight for s in returns])
    assert weights.min() >= 0 and abs(weights.sum() - 1) < 1e-6
    values = np.array(list(returns.values()))
    assert np.allclose([rows[s].volatility for s in returns], values.std(axis=1, ddof=1), rtol=1e-9)
    return (weights @ values).std(ddof=1)


@pytest.mark.parametrize("fetched", [1, 3, 64])
def test_equals_search_of_all_sets(spark, fetched):
    random = np.random.default_rng(5)
    common = random.normal(0, 0.01, 60)
    day = lambda k: dt.date(2024, 1, 1) + dt.timedelta(k)
    bars = []
    for n in range(8):
        prices = 10 * np.exp(np.cumsum(common * (0.5 + n / 4) + random.normal(0, 0.004 + n / 1000, 60)))
        bars += [(f"S{n}", day(k), None if (k + n) % 11 == 9 else float(p)) for k, p in enumerate(prices)]
    bars += [("copy", d, c) for s, d, c in bars if s == "S0"]
    bars += [("flat", day(k), 5.0) for k in range(60)] + [("gone", day(k), 5.0 + k % 2) for k in range(59)]
    bars += [("late", day(k), 5.0 + k % 2) for k in range(3, 60)] + [("zero", day(k), float(k)) for k in range(60)]
    bars += [("endless", day(k), float("inf") if k == 7 else 1.0 + k) for k in range(60)]
    returns = plain_returns(bars)
    assert returns.keys() == {"copy", *(f"S{n}" for n in range(8))}
    deviation = check(least_variance_mix(spark.createDataFrame(bars, SCHEMA), fetched=fetched), returns)
    del returns["copy"]
    assert deviation <= smallest_deviation(list(returns.values())) + 2e-6


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_stored_tables(spark, sf):
    bars = [tuple(r) for r in market.single_bars(spark, data_dir(sf)).select("symbol", "date", "close").collect()]
    returns = plain_returns(bars)
    deviation = check(market.min_variance_portfolio(spark, data_dir(sf)), returns)
    cov = np.atleast_2d(np.cov(list(returns.values())))
    weights = np.full(len(cov), 1 / len(cov))  # slow descent that always moves towards the best single series
    for _ in range(20_000):
        slope = cov @ weights
        step = -weights
        step[np.argmin(slope)] += 1
        bend = step @ cov @ step
        weights += step * min(1.0, max(0.0, -(slope @ step) / bend)) if bend > 0 else 0
    assert deviation <= (weights @ cov @ weights) ** 0.5 + 2e-6


def test_too_few_days(spark):
    day = dt.date(2024, 1, 1)
    for rows in ([], [("a", day, 1.0), ("a", day + dt.timedelta(1), 2.0)]):
        assert least_variance_mix(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_many_points_on_few_axes():
    random = np.random.default_rng(2)
    points = random.normal(1, 1, (300, 5)) @ np.diag([1, 1e-3, 10, 1, 1])
    weights = least_norm_weights(points)
    mix = weights @ points
    assert weights.min() >= 0 and abs(weights.sum() - 1) < 1e-9
    assert mix @ mix - (points @ mix).min() <= 2e-6 * max(np.linalg.norm(mix), 1e-6)


def test_hundreds_of_series_share_the_weight():
    random = np.random.default_rng(4)
    points = random.normal(0, 1, (1000, 1500)) * random.uniform(0.01, 0.03, (1000, 1)) / 1500 ** 0.5
    began = time.process_time()
    weights = least_norm_weights(points)
    assert time.process_time() - began < 30  # a full solution per series that joins takes minutes
    mix = weights @ points
    assert (weights > 0).sum() > 500 and weights.min() >= 0 and abs(weights.sum() - 1) < 1e-9
    assert mix @ mix - (points @ mix).min() <= 1e-6 * np.linalg.norm(mix)
    again = least_norm_weights(points[::-1], start=weights[::-1])
    assert np.abs(again[::-1] - weights).max() < 1e-9
