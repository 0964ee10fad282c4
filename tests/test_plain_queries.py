"""Revision, monitoring and reconciliation jobs against plain-Python readings of what they return."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from barflow.plans import extraction_jobs, landing_jobs, market
from barflow.sources.tables import read_table
from tests.conftest import data_dir
from tests.frames import _same

VALUES = ("open", "high", "low", "close", "volume")


def present(value):
    return None if isinstance(value, float) and math.isnan(value) else value


def prints(spark, root):
    """(symbol, date) -> {updated_at: values}, missing prices as None."""
    out = defaultdict(dict)
    for r in read_table(spark, root, "daily_prices").collect():
        out[r.symbol, r.date][r.updated_at] = tuple(present(r[c]) for c in VALUES)
    return out


def assert_rows(found, wanted, keys):
    """Rows equal the wanted tuples, which begin with as many key columns."""
    mine, theirs = ({tuple(r)[:keys]: tuple(r) for r in rows} for rows in (found, wanted))
    assert len(found) == len(mine) and mine.keys() == theirs.keys()
    assert all(_same(list(mine[k]), list(theirs[k])) for k in mine)


@pytest.fixture(params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def test_bars_as_of(spark, root):
    moment = spark.sql("select timestamp'2026-01-01 00:00:00' as t").first().t
    wanted = []
    for key, versions in prints(spark, root).items():
        known = [at for at in versions if at <= moment]
        if known:
            wanted.append((*key, *versions[max(known)], max(known)))
    assert wanted
    assert_rows(market.bars_as_of(spark, root).collect(), wanted, 2)


def test_bar_revisions(spark, root):
    wanted = []
    for key, versions in prints(spark, root).items():
        times = sorted(versions)
        for before, at in zip(times, times[1:]):
            old, new = versions[before], versions[at]
            if old != new:
                wanted.append((*key, at, before, old[3], new[3], old[4], new[4]))
    assert_rows(market.bar_revisions(spark, root).collect(), wanted, 3)


def test_spike_reversals(spark, root):
    series = defaultdict(list)
    for (symbol, date), versions in sorted(prints(spark, root).items()):
        series[symbol].append((date, versions[max(versions)][3]))
    wanted = []
    for symbol, closes in series.items():
        for (_, before), (date, close), (_, after) in zip(closes, closes[1:], closes[2:]):
            if None not in (before, close, after) and close > 1.1 * before and close > 1.1 * after:
                wanted.append((symbol, date, before, close, after))
    assert_rows(market.spike_reversals(spark, root).collect(), wanted, 2)


def requests(spark, root):
    """Each extraction request with its status, by a plain search of the prints it could see."""
    dates = defaultdict(list)
    for (symbol, date), versions in prints(spark, root).items():
        dates[symbol].append((date, min(versions)))
    for r in read_table(spark, root, "extraction_requests").collect():
        last = r.as_of - dt.timedelta(days=1)
        first = last.replace(year=last.year - 10, day=28 if (last.month, last.day) == (2, 29) else last.day)
        yield r, 200 if any(first < date <= last and seen <= r.requested_at for date, seen in dates[r.symbol]) else 404


def test_request_outcomes_by_day(spark, root):
    days = defaultdict(list)
    for r, status in requests(spark, root):
        days[r.as_of].append((r.symbol, status))
    wanted = [(day, len(x), sum(s == 200 for _, s in x), sum(s == 404 for _, s in x), len({name for name, _ in x})) for day, x in days.items()]
    assert_rows(extraction_jobs.request_outcomes_by_day(spark, root).collect(), wanted, 1)


def test_extraction_reconciliation(spark, root):
    asked = {f"landing/{r.as_of:%d-%m-%Y}/raw_{r.symbol.replace('.SA', '')}.csv" for r, status in requests(spark, root) if status == 200}
    landed = {r.object_key for r in read_table(spark, root, "landing_lines").select("object_key").distinct().collect()}
    wanted = [(key, key in asked, key in landed) for key in asked ^ landed]
    assert_rows(extraction_jobs.extraction_reconciliation(spark, root).collect(), wanted, 1)


def valid_files(spark, root):
    """ticker -> run dates with a valid current file, in order."""
    files = {r.object_key: r for r in read_table(spark, root, "landing_lines").select("object_key", "ticker", "snapshot_date").distinct().collect()}
    out = defaultdict(list)
    for r in landing_jobs.file_status(spark, root).where("status_code = 200").collect():
        out[files[r.object_key].ticker].append(files[r.object_key].snapshot_date)
    return files, {ticker: sorted(days) for ticker, days in out.items()}


def test_stale_tickers(spark, root):
    files, valid = valid_files(spark, root)
    runs = defaultdict(set)
    for r in read_table(spark, root, "extraction_requests").collect():
        runs[r.symbol.replace(".SA", "")].add(r.as_of)
    wanted = []
    for ticker in {r.ticker for r in files.values()} | set(runs):
        newest = max(valid.get(ticker, [None]))
        wanted.append((ticker, newest, sum(newest is None or day > newest for day in runs[ticker])))
    assert_rows(extraction_jobs.stale_tickers(spark, root).collect(), wanted, 1)


def test_latest_trusted_per_ticker(spark, root):
    _, valid = valid_files(spark, root)
    rows = landing_jobs.landing_to_trusted(spark, root)
    found = landing_jobs.latest_trusted_per_ticker(spark, root)
    newest = [r for r in rows.select(*found.columns).collect() if r.snapshot_date == valid[r.ticker][-1]]
    place = [found.columns.index(c) for c in ("ticker", "date")]
    keyed = lambda rows: [(*[r[k] for k in place], *r) for r in rows]
    assert_rows(keyed(found.collect()), keyed(newest), 2)


def test_snapshot_revisions(spark, root):
    _, valid = valid_files(spark, root)
    bars = defaultdict(dict)
    for r in landing_jobs.read_landing(spark, root).collect():
        bars[r.ticker, r.snapshot_date][r.date] = (r.close, r.volume)
    wanted = []
    for ticker, days in valid.items():
        for before, day in zip(days, days[1:]):
            old, new = bars[ticker, before], bars[ticker, day]
            wanted += [(ticker, day, before, date, old[date][0], new[date][0], old[date][1], new[date][1])
                       for date in old.keys() & new.keys() if old[date] != new[date]]
    mine = landing_jobs.snapshot_revisions(spark, root).collect()
    order = lambda rows: [(r[0], r[1], r[3], r[2], *r[4:]) for r in rows]
    assert_rows(order(mine), order(wanted), 3)
