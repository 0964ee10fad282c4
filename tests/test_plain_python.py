"""Jobs against plain-Python readings of what they return, on stored tables and small made-up cases."""

import datetime as dt
import json
import math
import statistics
from bisect import bisect_right
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from barflow.operators.cleaning import FEATURES
from barflow.plans import extraction_jobs, features, landing_jobs, market
from barflow.sources import landing
from barflow.sources.compaction import restore_snapshot
from barflow.sources.extraction import landed_lines
from barflow.sources.tables import read_table
from tests.conftest import data_dir
from tests.frames import _same
from tests.test_landing_fuzz import DEC, _date, _whole

LINES = "version_id long, object_key string, ticker string, snapshot_date date, landed_at timestamp, line_no int, line string"
HEADER = ["Price,Close,High,Low,Open,Volume", "Ticker,X,X,X,X,X", "Date,,,,,"]


def current_files(lines):
    """object_key -> (version_id, {line_no: line}) of current versions."""
    versions = defaultdict(dict)
    landed = {}
    for r in lines.collect():
        versions[r.object_key, r.version_id][r.line_no] = r.line
        landed[r.object_key, r.version_id] = r.landed_at
    newest = {}
    for (key, version), at in landed.items():
        newest[key] = max(newest.get(key, (at, version)), (at, version))
    return {key: (version, versions[key, version]) for key, (_, version) in newest.items()}


def plain_quarantine(lines):
    out = set()
    for key, (version, numbered) in current_files(lines).items():
        text = {n: x[:-1] if x.endswith("\r") else x for n, x in numbered.items()}
        header = text.get(0, "").split(",")
        if header[0] != "Price" or not {"Close", "High", "Low", "Open", "Volume"} <= set(header[1:]):
            out.add((key, version, 0, numbered.get(0)))
            continue
        by_date = defaultdict(set)
        for n, x in text.items():
            if n >= 3:
                by_date[x.split(",")[0]].add(x)
        for n, x in text.items():
            cells = x.split(",")
            bad = len(cells) != len(header) or _date(cells[0]) is None or any(c and not DEC.fullmatch(c) for c in cells[1:])
            volume = cells[header.index("Volume")] if len(cells) == len(header) else ""
            if n >= 3 and (bad or (volume and _whole(volume) is None) or len(by_date[cells[0]]) > 1):
                out.add((key, version, n, numbered[n]))
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_quarantine(spark, sf):
    found = landing_jobs.landing_quarantine(spark, data_dir(sf)).collect()
    assert len(found) == len({(r.object_key, r.line_no) for r in found}) and all(r.reason for r in found)
    assert {tuple(r)[:4] for r in found} == plain_quarantine(read_table(spark, data_dir(sf), "landing_lines"))
    status = landing_jobs.file_status(spark, data_dir(sf)).where("status_code = 500")
    assert {r.object_key for r in found} == {r.object_key for r in status.collect()}


def landed(spark, *files):
    """(version, ticker, day, bar lines[, header]) as landed lines."""
    rows = []
    for version, ticker, day, body, *header in files:
        date = dt.date(2024, 6, day)
        text = [*(header or HEADER), *body]
        rows += [(version, f"landing/{date:%d-%m-%Y}/raw_{ticker}.csv", ticker, date, dt.datetime(2024, 6, day, 21, version), n, x) for n, x in enumerate(text)]
    return spark.createDataFrame(rows, LINES)


def bars(count, close=10.0):
    return [f"{dt.date(2024, 1, 1) + dt.timedelta(days=k)},{close + k % 3},12.0,8.0,9.0,{100 + k}" for k in range(count)]


def test_quarantine_entries_go_when_the_file_is_repaired(spark, tmp_path):
    out = str(tmp_path / "quarantine")
    twice = ["2024-01-01,1,1,1,1,5\r", "2024-01-01,1,1,1,1,6", "2024-01-01,1,1,1,1,5", "2024-01-02,1,1,1,1,5", "2024-01-02,1,1,1,1,5"]
    bad = landed(spark, (1, "^A +B", 3, twice), (2, "B", 3, ["soon,1,1,1,1,5", "2024-01-01,1,1,1,1,1.5", "2024-01-02,1"]), (3, "C", 4, [], "<html>"), (4, "D", 4, bars(2)))
    entries = lambda rows: sorted((r.ticker, r.line_no, r.line) for r in rows)
    first = entries(landing_jobs.quarantine_lines(spark, bad, out).collect())
    assert first == [("B", 3, "soon,1,1,1,1,5"), ("B", 4, "2024-01-01,1,1,1,1,1.5"), ("B", 5, "2024-01-02,1"), ("C", 0, "<html>"),
                     *(("^A +B", 3 + k, x) for k, x in enumerate(twice[:3]))]
    for _ in range(2):
        landing_jobs.quarantine_lines(spark, landed(spark, (5, "^A +B", 3, bars(2)), (6, "B", 3, ["2024-01-02,1"])), out)
        assert entries(spark.read.parquet(out).collect()) == [("B", 3, "2024-01-02,1"), ("C", 0, "<html>")]


def trusted_files(spark, out):
    """Files with rows in the trusted table, read as plain Parquet."""
    return {(r.ticker, r.snapshot_date.day, r.version_id) for r in spark.read.parquet(f"{out}/trusted").select("ticker", "snapshot_date", "version_id").distinct().collect()}


def test_cleaning_one_day_keeps_the_others(spark, tmp_path):
    out = str(tmp_path)
    clean = lambda *files: landing_jobs.clean_lines_to_trusted(spark, landed(spark, *files), out)
    clean((1, "A", 3, bars(40)), (2, "B", 3, bars(40)))
    clean((3, "A", 4, bars(41)))
    assert trusted_files(spark, out) == {("A", 3, 1), ("B", 3, 2), ("A", 4, 3)}
    status = clean((4, "B", 3, ["cut"]), (5, "A", 4, bars(42)))
    assert trusted_files(spark, out) == {("A", 3, 1), ("A", 4, 5)}
    assert {(r.ticker, r.version_id, r.status_code) for r in status.collect()} == {("A", 1, 200), ("B", 4, 500), ("A", 5, 200)}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_compaction(spark, sf):
    root = data_dir(sf)
    compacted = landing_jobs.snapshot_compaction(spark, root)
    found = compacted.collect()
    ann = landing.annotate_lines(read_table(spark, root, "landing_lines"))
    files = defaultdict(dict)
    for r in landing.file_status(ann).where("status_code = 200").collect():
        files[r.ticker][r.snapshot_date] = {}
    for r in landing.valid_bars(ann).collect():
        files[r.ticker][r.snapshot_date][r.date] = (r.open, r.high, r.low, r.close, r.volume)
    wanted = set()
    for ticker, snapshots in files.items():
        runs = sorted(snapshots)
        for date in {d for held in snapshots.values() for d in held}:
            for values, stretch in groupby(runs, key=lambda run: snapshots[run].get(date)):
                stretch = list(stretch)
                if values:
                    wanted.add((ticker, date, stretch[0], stretch[-1], len(stretch), *values))
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
    day = max(run for snapshots in files.values() for run in snapshots)
    restored = {(r.ticker, r.date): tuple(r)[2:] for r in restore_snapshot(compacted, day).collect() if day in files[r.ticker]}
    assert restored == {(t, d): v for t, snapshots in files.items() for d, v in snapshots.get(day, {}).items()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_trace(spark, sf):
    root = data_dir(sf)
    named = defaultdict(list)
    for e in read_table(spark, root, "arrival_events").collect():
        try:
            records = json.loads(e.payload)["Records"]
        except (ValueError, TypeError, KeyError):
            continue
        for key, version in {(unquote_plus(r["s3"]["object"]["key"]), r["s3"]["object"].get("versionId")) for r in records or []}:
            if version:
                named[key, int(version, 16)].append(e.received_at)
    asked = defaultdict(list)
    for r in read_table(spark, root, "extraction_requests").collect():
        if r.symbol is not None and r.as_of is not None:
            asked[f"landing/{r.as_of:%d-%m-%Y}/raw_{r.symbol.replace('.SA', '')}.csv"].append((r.requested_at, r.request_id))
    wanted = set()
    for key, version, at in {(r.object_key, r.version_id, r.landed_at) for r in read_table(spark, root, "landing_lines").collect()}:
        request = max((r for r in asked[key] if r[0] <= at), default=(None, None))
        notices = named[key, version]
        wanted.add((version, key, request[1], request[0], at, min(notices, default=None), len(notices)))
    found = extraction_jobs.landing_trace(spark, root)
    assert found.columns == ["version_id", "object_key", "request_id", "requested_at", "landed_at", "notified_at", "deliveries"]
    rows = found.collect()
    assert len(rows) == len(wanted) and {tuple(r) for r in rows} == wanted


def test_trace_takes_the_last_request_before_the_landing(spark):
    at = lambda hour: dt.datetime(2024, 6, 3, hour)
    requests = spark.createDataFrame([(5, at(20), "A.SA", dt.date(2024, 6, 3)), (7, at(21), "A", dt.date(2024, 6, 3)), (6, at(21), "A", dt.date(2024, 6, 3)),
                                      (9, at(22), "A", dt.date(2024, 6, 3))], "request_id long, requested_at timestamp, symbol string, as_of date")
    key = "landing/03-06-2024/raw_A.csv"
    versions = spark.createDataFrame([(v, key, at(h)) for v, h in ((1, 19), (2, 20), (3, 21), (4, 23))], "version_id long, object_key string, landed_at timestamp")
    events = spark.createDataFrame([], "delivery_id long, received_at timestamp, message_id string, payload string")
    found = {r.version_id: (r.request_id, r.deliveries) for r in extraction_jobs.trace_landings(versions, requests, events).collect()}
    assert found == {1: (None, 0), 2: (5, 0), 3: (7, 0), 4: (9, 0)}


def plain_risk(series):
    """series: {symbol: [(date, close)]} in date order."""
    returns = {s: {d: math.log(c / b) for (_, b), (d, c) in zip(rows, rows[1:]) if b and c and c / b > 0} for s, rows in series.items()}
    by_date = defaultdict(list)
    for own in returns.values():
        for d, r in own.items():
            by_date[d].append(r)
    out = {}
    for symbol, rows in series.items():
        own, other = list(returns[symbol].values()), [statistics.fmean(by_date[d]) for d in returns[symbol]]
        beta = statistics.covariance(own, other) / statistics.variance(other) if len(own) > 1 and min(other) < max(other) else None
        best, peak = None, None
        for d, c in rows:
            if c is not None:
                peak = (c, d) if peak is None or c >= peak[0] else peak
                if peak[0] > 0 and (best is None or 1 - c / peak[0] > best[0]):
                    best = (1 - c / peak[0], peak[1], d)
        fall, at, trough = best or (None, None, None)
        out[symbol] = [len(own), statistics.stdev(own) if len(own) > 1 else None, beta, fall, at if fall else None, trough if fall else None]
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "made up"])
def test_risk_profile(spark, tmp_path, sf):
    root = data_dir(sf) if sf != "made up" else str(tmp_path)
    if sf == "made up":
        closes = {"A": [1.0, 2.0, None, 0.0, 2.0, 1.0, 3.0], "B": [5.0, 5.0, 5.0], "C": [0.0, 0.0], "D": [None], "E": [4.0, 3.0, 4.0, 3.0]}
        rows = [(s, dt.date(2024, 1, 1 + k), c, c, c, c, 5, dt.datetime(2024, 2, 1)) for s, own in closes.items() for k, c in enumerate(own)]
        schema = "symbol string, date date, open double, high double, low double, close double, volume long, updated_at timestamp"
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/daily_prices.parquet")
    series = defaultdict(list)
    for r in market.current_bars(spark, root).orderBy("symbol", "date").collect():
        series[r.symbol].append((r.date, r.close))
    found = {r.symbol: list(r)[1:] for r in market.risk_profile(spark, root).collect()}
    wanted = plain_risk(series)
    assert found.keys() == wanted.keys()
    assert not [(s, found[s], wanted[s]) for s in found if not _same(found[s], wanted[s], 1e-6)]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_period_bars(spark, sf):
    groups = defaultdict(list)
    for r in market.current_bars(spark, data_dir(sf)).orderBy("symbol", "date").collect():
        groups[r.symbol, "week", r.date - dt.timedelta(days=r.date.weekday())].append(r)
        groups[r.symbol, "month", r.date.replace(day=1)].append(r)
    present = lambda rows, c: [r[c] for r in rows if r[c] is not None] or [None]
    wanted = {key: (present(rows, "open")[0], max(present(rows, "high")), min(present(rows, "low")), present(rows, "close")[-1],
                    sum(present(rows, "volume")) if present(rows, "volume") != [None] else None, len(rows)) for key, rows in groups.items()}
    found = market.period_bars(spark, data_dir(sf)).collect()
    assert len(found) == len(wanted) and {tuple(r)[:3]: tuple(r)[3:] for r in found} == wanted


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_feature_drift(spark, sf):
    series = defaultdict(list)
    for r in features.model_rows(market.bars(spark, data_dir(sf))).orderBy("symbol", "date").collect():
        series[r.symbol].append(r)
    wanted = {}
    for symbol, rows in series.items():
        n_train = int((len(rows) - 15) * 0.8)
        for name in FEATURES if n_train >= 1 else ():
            values = [float(Decimal(repr(float(r[name]))).quantize(Decimal("0.000001"), ROUND_HALF_UP)) for r in rows]
            train, test = sorted(values[:n_train + 15]), sorted(values[n_train + 15:])
            drift = max(abs(bisect_right(train, v) / len(train) - bisect_right(test, v) / len(test)) for v in values)
            wanted[symbol, name] = [len(train), len(test), drift, sum(not train[0] <= v <= train[-1] for v in test) / len(test)]
    found = {(r.symbol, r.feature): list(r)[2:] for r in market.feature_drift(spark, data_dir(sf)).collect()}
    assert found.keys() == wanted.keys() and not [k for k in found if not _same(found[k], wanted[k])]


def test_repair(spark, tmp_path):
    root = str(tmp_path / "tables")
    requests, prices, lines = (read_table(spark, data_dir("odd"), t) for t in ("extraction_requests", "daily_prices", "landing_lines"))
    lost = extraction_jobs.landing_keys(spark, data_dir("odd")).join(lines, "object_key", "left_semi").agg(F.min("object_key")).first()[0]
    for name, table in (("extraction_requests", requests), ("daily_prices", prices), ("landing_lines", lines.where(F.col("object_key") != lost))):
        table.write.parquet(f"{root}/{name}.parquet")
    found = {r.object_key: r for r in extraction_jobs.repair_landings(spark, root, str(tmp_path / "landing"), str(tmp_path / "trusted")).collect()}
    status = {r.object_key: r.status_code for r in landing_jobs.file_status(spark, root).collect()}
    asked = defaultdict(list)
    for r in extraction_jobs.daily_extraction(spark, root).where("status_code = 200").join(read_table(spark, root, "extraction_requests").select("request_id", "requested_at"), "request_id").collect():
        asked[r.object_key].append((r.requested_at, r.request_id, r.row_count))
    wanted = {k: "invalid" for k, code in status.items() if code == 500} | {k: "missing" for k in asked if k not in status}
    assert {k: r.cause for k, r in found.items()} == wanted and set(wanted.values()) == {"invalid", "missing"}
    for key, r in found.items():
        assert (r.request_id, r.bars) == max(asked[key], default=(None, None, 0))[1:]
    repaired = {r.object_key: r.n for r in landed_lines(spark, str(tmp_path / "landing")).groupBy("object_key").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert repaired == {k: r.bars + 3 for k, r in found.items() if r.request_id is not None}
    assert spark.read.parquet(str(tmp_path / "trusted" / "trusted")).count() == sum(r.trusted_rows for r in found.values()) > 0
