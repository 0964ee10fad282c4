"""Approximate queries against exact brute-force answers on the stored tables."""

import math

import pandas as pd

from barflow.plans import landing_jobs, market, market_sql
from tests.conftest import data_dir
from tests.frames import duck


def test_approx_quartiles_respect_the_rank_bound(spark):
    root = data_dir("sf0.01")
    closes = duck(root).execute(market_sql.BARS + " SELECT symbol, close FROM bars WHERE close IS NOT NULL").fetchdf()
    got = {r.symbol: r for r in market.approx_close_quartiles(spark, root).collect()}
    assert set(got) == set(closes["symbol"])
    for sym, grp in closes.groupby("symbol"):
        values = sorted(grp["close"])
        n = len(values)
        row = got[sym]
        assert row.n == n
        for p, est in ((0.25, row.q1_est), (0.75, row.q3_est)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (sym, est)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_tickers_within_five_percent(spark):
    root = data_dir("sf0.1")
    exact = pd.read_parquet(f"{root}/landing_lines.parquet", columns=["snapshot_date", "ticker"])
    exact = exact.groupby("snapshot_date")["ticker"].nunique()
    got = {r.snapshot_date: r.tickers_est for r in landing_jobs.approx_distinct_landed_tickers(spark, root).collect()}
    assert len(got) == len(exact)
    for day, n in exact.items():
        key = day if not hasattr(day, "date") else day.date()
        assert abs(got[key] - n) <= max(1, math.floor(0.05 * n))
