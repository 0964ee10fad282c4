"""Brute-force and property checks of the feature pipeline on series built here."""

import datetime as dt
import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barflow.plans import features

SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume bigint"
START = dt.date(2000, 1, 3)


def _bars(spark, series):
    rows = []
    for sym, closes in series.items():
        for i, c in enumerate(closes):
            rows.append((sym, START + dt.timedelta(days=i), c, c, c, c, None if c is None else 1000 + i))
    return spark.createDataFrame(rows, SCHEMA)


def plain_features(closes):
    """EMA 5/15/30, Wilder averages and RSI by direct recursion, as reference values."""
    out = []
    ema = {s: None for s in (5, 15, 30)}
    gap = None
    g = lo = 0.0
    prev = None
    rsi = None
    for i, x in enumerate(closes):
        for s in ema:
            a = 2.0 / (s + 1)
            if x is None:
                continue
            if ema[s] is None:
                ema[s] = x
            else:
                k = (1 - a) ** (gap + 1)
                ema[s] = (k * ema[s] + a * x) / (k + a)
        gap = 0 if x is not None else (None if gap is None else gap + 1)
        d = None if (x is None or prev is None) else x - prev
        gain = d if d is not None and d > 0 else 0.0
        loss = -d if d is not None and d < 0 else 0.0
        if i == 0:
            g, lo = gain, loss
        else:
            g, lo = (13 * g + gain) / 14, (13 * lo + loss) / 14
        if gain > 0 or loss > 0:
            rsi = 100 * g / (g + lo)
        out.append((dict(ema), g, lo, rsi))
        prev = x
    return out


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


def test_long_gaps_and_flat_runs_match_plain_recursion(spark):
    rnd = random.Random(7)
    closes = [None] * 3 + [50 + rnd.uniform(-5, 5) for _ in range(300)]
    closes += [None] * 700 + [60.0] * 1500 + [60 + rnd.uniform(-5, 5) for _ in range(400)]
    closes += [c if rnd.random() > 0.2 else None for c in (55 + rnd.uniform(-5, 5) for _ in range(600))]
    df = features.feature_frame(_bars(spark, {"A": closes}))
    got = df.orderBy("date").collect()
    want = plain_features(closes)
    assert len(got) == len(want)
    for row, (ema, _, _, rsi) in zip(got, want):
        for s in (5, 15, 30):
            assert _close(row[f"ema_{s}"], ema[s]), (row.date, s, row[f"ema_{s}"], ema[s])
        assert _close(row.rsi, rsi, 1e-7), (row.date, row.rsi, rsi)


def _by_date(row):
    return row.date


closes_strategy = st.lists(st.one_of(st.none(), st.floats(1, 500, allow_nan=False)), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=closes_strategy, b=closes_strategy, seed=st.integers(0, 1000))
def test_order_partitions_and_other_series_do_not_matter(spark, a, b, seed):
    both = _bars(spark, {"A": a, "B": b})
    rows = both.collect()
    random.Random(seed).shuffle(rows)
    shuffled = spark.createDataFrame(rows, SCHEMA).repartition(1 + seed % 5)
    alone = features.feature_frame(_bars(spark, {"A": a})).collect()
    mixed = [r for r in features.feature_frame(shuffled).collect() if r.symbol == "A"]
    for x, y in zip(sorted(alone, key=_by_date), sorted(mixed, key=_by_date)):
        for c in x.asDict():
            vx, vy = x[c], y[c]
            assert (vx == vy) or (isinstance(vx, float) and _close(vx, vy, 1e-12)), (c, vx, vy)
    for r in mixed:
        assert r.rsi is None or 0.0 <= r.rsi <= 100.0


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(closes=closes_strategy, extra=closes_strategy)
def test_appending_bars_keeps_earlier_values(spark, closes, extra):
    short = features.feature_frame(_bars(spark, {"A": closes})).orderBy("date").collect()
    longer = features.feature_frame(_bars(spark, {"A": closes + extra})).orderBy("date").collect()
    for x, y in zip(short, longer[: len(short)]):
        for c in x.asDict():
            vx, vy = x[c], y[c]
            assert (vx == vy) or (isinstance(vx, float) and _close(vx, vy, 1e-12)), (c, vx, vy)


def test_flagship_plan_has_one_series_exchange_and_no_python(spark):
    bars = _bars(spark, {"A": [1.0, 2.0, 3.0]})
    plan = features.trusted_features(bars)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "windowspecdefinition(symbol" in plan
