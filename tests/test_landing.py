"""Landed-file parsing, validation and cleaning on small files built here."""

import datetime as dt
import re

from pyspark.sql import functions as F

from barflow.functions.keys import decode_key, trusted_key
from barflow.functions.parsing import parse_iso_date, strip_cr
from barflow.plans import features
from barflow.sources import landing

T0 = dt.datetime(2025, 7, 1, 21, 0)


def _lines(spark, files):
    """files: list of (version_id, object_key, landed_at, [line, ...]); the text is made up for the test."""
    rows = []
    for version, key, landed, lines in files:
        folder = key.split("/")[1]
        snap = dt.datetime.strptime(folder, "%d-%m-%Y").date()
        ticker = key.split("raw_")[1][:-4]
        rows += [(version, key, ticker, snap, landed, i, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(
        rows, "version_id bigint, object_key string, ticker string, snapshot_date date, landed_at timestamp, "
              "line_no int, line string")


HEADER = ["Price,Close,High,Low,Open,Volume", "Ticker,AAA.SA,AAA.SA,AAA.SA,AAA.SA,AAA.SA", "Date,,,,,"]


def test_field_order_does_not_matter(spark):
    a = HEADER + ["2024-01-02,10.0,11.0,9.0,9.5,100", "2024-01-03,13.0,14.0,9.5,10.0,200"]
    b = ["Price,Open,High,Low,Close,Volume\r", HEADER[1], HEADER[2],
         "2024-01-02,9.5,11.0,9.0,10.0,100.0\r", "2024-01-03,10.0,14.0,9.5,13.0,200"]
    df = _lines(spark, [(1, "landing/01-07-2025/raw_AAA.csv", T0, a), (2, "landing/01-07-2025/raw_BBB.csv", T0, b)])
    bars = landing.landed_bars(landing.annotate_lines(df)).orderBy("ticker", "date").collect()
    vals = [(r.ticker, r.open, r.high, r.low, r.close, r.volume) for r in bars]
    assert vals[:2] == [(t, o, h, lo, c, v) for t, o, h, lo, c, v in
                        [("AAA", 9.5, 11.0, 9.0, 10.0, 100), ("AAA", 10.0, 14.0, 9.5, 13.0, 200)]]
    assert [v[1:] for v in vals[2:]] == [v[1:] for v in vals[:2]]


def test_bad_file_does_not_stop_good_one(spark):
    good = HEADER + ["2024-01-02,10.0,11.0,9.0,9.5,100"]
    no_close = ["Price,High,Low,Open,Volume", "Ticker,X,X,X,X", "Date,,,,", "2024-01-02,11.0,9.0,9.5,100"]
    error_page = ["<html>Service Unavailable</html>"]
    bad_number = HEADER + ["2024-01-02,1.234,56,11.0,9.0,9.5,100"]
    bad_date = HEADER + ["2019-02-30,10.0,11.0,9.0,9.5,100"]
    two_lines_one_date = HEADER + ["2024-01-02,10.0,11.0,9.0,9.5,100", "2024-01-02,10.5,11.0,9.0,9.5,100"]
    repeated = HEADER + ["2024-01-02,10.0,11.0,9.0,9.5,100", "2024-01-02,10.0,11.0,9.0,9.5,100"]
    files = [(i + 1, f"landing/01-07-2025/raw_F{i}.csv", T0, f) for i, f in
             enumerate([good, no_close, error_page, bad_number, bad_date, two_lines_one_date, repeated])]
    status = {r.ticker: r for r in landing.file_status(landing.annotate_lines(_lines(spark, files))).collect()}
    assert status["F0"].status_code == 200 and status["F0"].reason is None
    for t in ("F1", "F2", "F3", "F4", "F5"):
        assert status[t].status_code == 500 and status[t].reason
    assert status["F6"].status_code == 200 and status["F6"].bar_lines == 1


def test_newest_version_is_current(spark):
    old = HEADER + ["2024-01-02,10.0,11.0,9.0,9.5,100"]
    new = HEADER + ["2024-01-02,12.0,13.0,11.0,11.5,300"]
    key = "landing/01-07-2025/raw_AAA.csv"
    df = _lines(spark, [(7, key, T0, old), (5, key, T0 + dt.timedelta(hours=3), new)])
    cat = landing.landing_catalog(df).collect()[0]
    assert (cat.versions, cat.current_version_id, cat.lines) == (2, 5, 4)
    bars = landing.landed_bars(landing.annotate_lines(df)).collect()
    assert [(b.close, b.volume) for b in bars] == [(12.0, 300)]


def test_key_decoding_and_trusted_key(spark):
    df = spark.createDataFrame([("landing/01-07-2026/raw_%5EIDX+A.csv",)], "k string")
    row = df.select(decode_key("k").alias("d")).select("d", trusted_key("d").alias("t")).collect()[0]
    assert row.d == "landing/01-07-2026/raw_^IDX A.csv"
    assert row.t == "trusted/01-07-2026/clean_^IDX A.parquet"


def test_cleaned_file_matches_bar_features(spark):
    days, d = [], dt.date(2024, 1, 1)
    while len(days) < 60:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    closes = [20 + (7 * i % 11) + i / 4 for i in range(60)]
    body = [f"{days[i]},{c},{c + 1},{c - 1},{c},{1000 + 100 * (5 * i % 13)}" for i, c in enumerate(closes)]
    df = _lines(spark, [(1, "landing/25-03-2024/raw_AAA.csv", T0, HEADER + body)])
    bars = landing.valid_bars(landing.annotate_lines(df)).drop("object_key", "version_id")
    got = features.trusted_features(bars, ("snapshot_date", "ticker"), "date")
    assert got.count() == 31
    last = got.orderBy(F.col("date").desc()).first()
    assert abs(last.ema_30 - 36.249563) < 1e-6 and abs(last.rsi - 53.169191) < 1e-6


def test_lines_are_sorted_once(spark):
    lines = _lines(spark, [(1, "landing/01-07-2025/raw_AAA.csv", T0, [*HEADER, "2025-06-30,1,1,1,1,5"])])
    plan = landing.annotate_lines(lines, current_only=False)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_dates_and_carriage_returns(spark):
    texts = ["2024-02-29", "2023-02-29", "0000-01-01", "0001-01-01", "2024-1-01", "2024-01-01 ", None]
    dates = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_date("t").alias("d")).collect()
    assert [r.d for r in dates] == [dt.date(2024, 2, 29), None, None, dt.date(1, 1, 1), None, None, None]
    lines = spark.createDataFrame([("a\r",), ("a\rb",), ("a",), (None,)], "t string").select(strip_cr("t").alias("x")).collect()
    assert [r.x for r in lines] == ["a", "a\rb", "a", None]
