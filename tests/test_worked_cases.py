"""Sixty weekday bars with values worked out from the formulas, and their edge variants."""

import datetime as dt

import pytest

from barflow.operators import dataset
from barflow.plans import features

SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume bigint"


def sixty(spark, change=None, count=60):
    days, d = [], dt.date(2024, 1, 1)
    while len(days) < count:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    rows = []
    for i, day in enumerate(days):
        c = 20 + (7 * i % 11) + i / 4
        row = {"open": c, "high": c + 1, "low": c - 1, "close": c, "volume": 1000 + 100 * (5 * i % 13)}
        if change and i in change:
            row.update(change[i])
        rows.append(("A", day, row["open"], row["high"], row["low"], row["close"], row["volume"]))
    return spark.createDataFrame(rows, SCHEMA)


def samples(bars):
    return dataset.model_samples(features.model_rows(bars)).orderBy("sample_id").collect()


def test_sixty_bars(spark):
    bars = sixty(spark)
    frame = features.feature_frame(bars).orderBy("date").collect()
    r29, r59 = frame[29], frame[59]
    assert r29.date == dt.date(2024, 2, 9) and r59.date == dt.date(2024, 3, 22)
    assert (r29.close, r29.volume, r59.close, r59.volume) == (32.25, 1200, 40.75, 1900)
    expect = {
        "variation_pct": (-0.104167, -0.08427), "sma_5": (33.15, 39.45), "sma_15": (30.633333, 38.4),
        "sma_30": (28.691667, 36.091667), "ema_5": (32.494083, 40.261354), "ema_15": (30.804461, 38.312177),
        "ema_30": (28.657999, 36.249563), "rsi": (52.774097, 53.169191),
        "vol_variation_pct": (-0.4, 0.357143), "vol_variation_pct_10": (-0.142857, -0.095238),
    }
    for col, (a, b) in expect.items():
        assert r29[col] == pytest.approx(a, abs=1e-6) and r59[col] == pytest.approx(b, abs=1e-6), col
    assert (r29.day_of_week_num, r29.month_num, r59.day_of_week_num, r59.month_num) == (4, 2, 4, 3)
    assert features.trusted_features(bars).count() == 31
    got = samples(bars)
    assert len(got) == 16 and sum(r.split == "train" for r in got) == 12
    assert got[0].y == pytest.approx(0.169231, abs=1e-6) and got[0].date == dt.date(2024, 3, 1)
    assert [r.date for r in got if r.split == "test"][0] == dt.date(2024, 3, 19)
    assert all(len(r.x) == 15 and all(len(v) == 14 for v in r.x) for r in got)


def test_zero_volume(spark):
    bars = sixty(spark, {40: {"volume": 0}})
    frame = features.feature_frame(bars).orderBy("date").collect()
    assert frame[41].vol_variation_pct == float("inf") and frame[50].vol_variation_pct_10 == float("inf")
    assert features.trusted_features(bars).count() == 31
    got = samples(bars)
    assert len(got) == 14 and sum(r.split == "train" for r in got) == 11


def test_missing_high_and_missing_close(spark):
    assert features.trusted_features(sixty(spark, {35: {"high": None}})).count() == 31
    assert len(samples(sixty(spark, {35: {"high": None}}))) == 15
    bars = sixty(spark, {35: {"close": None}})
    frame = features.feature_frame(bars).orderBy("date").collect()
    assert all(r.sma_30 is None for r in frame[35:])
    assert features.trusted_features(bars).count() == 6


@pytest.mark.parametrize("count,trusted,n_samples,n_train", [(29, 0, 0, 0), (44, 15, 0, 0), (45, 16, 1, 0)])
def test_short_series(spark, count, trusted, n_samples, n_train):
    bars = sixty(spark, count=count)
    assert features.trusted_features(bars).count() == trusted
    got = samples(bars)
    assert len(got) == n_samples and sum(r.split == "train" for r in got) == n_train


@pytest.mark.parametrize("closes,expected", [
    ([5.0] * 10, [None] * 10),
    ([float(i) for i in range(1, 11)], [None] + [100.0] * 9),
    ([float(i) for i in range(10, 0, -1)], [None] + [0.0] * 9),
])
def test_rsi_of_constant_rising_and_falling(spark, closes, expected):
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(days=i), c, c, c, c, 1) for i, c in enumerate(closes)]
    frame = features.feature_frame(spark.createDataFrame(rows, SCHEMA)).orderBy("date").collect()
    assert [r.rsi for r in frame] == expected
