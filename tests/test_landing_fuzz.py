"""Landed-file validation and parsing against a plain-Python reading of the rules, on generated files."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barflow.sources import landing

DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
FIELDS = ["Close", "High", "Low", "Open", "Volume"]


def _date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _whole(cell):
    if re.fullmatch(r"[+-]?[0-9]+", cell):
        return int(cell)
    if DEC.fullmatch(cell) and float(cell) == int(float(cell)):
        return int(float(cell))
    return None


def reference(lines):
    """(valid, {date: (close, volume)}) of one file, by the written rules."""
    text = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
    header = text[0].split(",")
    ok = header[0] == "Price" and all(f in header[1:] for f in FIELDS)
    data = sorted(set(text[3:]))
    dates = {}
    bars = {}
    for line in data:
        cells = line.split(",")
        d = _date(cells[0])
        numbers = all(c == "" or DEC.fullmatch(c) for c in cells[1:])
        vol = cells[header.index("Volume")] if "Volume" in header and header.index("Volume") < len(cells) else None
        good = d is not None and len(cells) == len(header) and numbers and (vol in (None, "") or _whole(vol) is not None)
        ok = ok and good
        dates.setdefault(cells[0], set()).add(line)
        if d is not None and "Close" in header and header.index("Close") < len(cells):
            c = cells[header.index("Close")]
            bars[d] = (float(c) if DEC.fullmatch(c) else None, _whole(vol) if vol else None)
    ok = ok and all(len(v) == 1 for v in dates.values())
    return ok, bars


cell = st.sampled_from(["10.5", "1e3", "-2.25", "+7", ".5", "", "1.234,56", "null", "12", "3.0", "4.5E-2"])
date_text = st.sampled_from(["2024-01-02", "2024-01-03", "2024-02-29", "2023-02-29", "2019-02-30", "N/A", "2024-1-5"])
line = st.builds(lambda d, cs, cr: ",".join([d, *cs]) + ("\r" if cr else ""),
                 date_text, st.lists(cell, min_size=4, max_size=6), st.booleans())
header = st.sampled_from(["Price,Close,High,Low,Open,Volume", "Price,Open,High,Low,Close,Volume\r",
                          "Price,Adj Close,Close,High,Low,Open,Volume", "Price,High,Low,Open,Volume",
                          "<html>error</html>"])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(st.tuples(header, st.lists(line, max_size=6)), min_size=1, max_size=6))
def test_validation_matches_plain_rules(spark, files):
    rows = []
    for i, (head, body) in enumerate(files):
        lines = [head, "Ticker,X,X,X,X,X", "Date,,,,,", *body]
        key = f"landing/01-07-2025/raw_F{i}.csv"
        rows += [(i, key, f"F{i}", dt.date(2025, 7, 1), dt.datetime(2025, 7, 1, 21), n, t) for n, t in enumerate(lines)]
    df = spark.createDataFrame(rows, "version_id bigint, object_key string, ticker string, snapshot_date date, "
                                     "landed_at timestamp, line_no int, line string")
    ann = landing.annotate_lines(df)
    status = {r.ticker: r.status_code for r in landing.file_status(ann).collect()}
    got_bars = {}
    for r in landing.landed_bars(ann).collect():
        got_bars.setdefault(r.ticker, {}).setdefault(r.date, set()).add((r.close, r.volume))
    for i, (head, body) in enumerate(files):
        lines = [head, "Ticker,X,X,X,X,X", "Date,,,,,", *body]
        valid, bars = reference(lines)
        assert status[f"F{i}"] == (200 if valid else 500), (lines, status[f"F{i}"])
        if valid:
            assert {d: v.pop() for d, v in got_bars.get(f"F{i}", {}).items()} == bars, lines
