"""DuckDB SQL stating what the landed-file jobs return, used to test them.

``FILES`` finds each key's current version, cuts its lines into cells under
the header's field names and decides each file's validity; the feature
statements reuse the row-by-row recursive feature SQL with the file's
``(ticker, snapshot_date)`` as the series key.
"""

from barflow.plans import event_sql
from barflow.plans.market_sql import FEATURES_BODY, samples_sql

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_CELLS = r"[^,]*(,(" + _DEC + r")?)*"


def _num(pos: str) -> str:
    return (f"CASE WHEN {pos} > 0 AND regexp_full_match(cells[{pos}], '{_DEC}') "
            f"THEN TRY_CAST(cells[{pos}] AS DOUBLE) END")


CURRENT_VERSIONS = """cv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_key
                      ORDER BY landed_at DESC, version_id DESC) AS k FROM v) WHERE k = 1)"""


def files_sql(versions: str = CURRENT_VERSIONS, prefix: str = "") -> str:
    """File validity and bars for the versions chosen by the ``cv`` CTE in ``versions``."""
    return f"""
WITH RECURSIVE {prefix}v AS (SELECT object_key, version_id, max(landed_at) AS landed_at FROM landing_lines GROUP BY ALL),
{versions},
cur AS (SELECT DISTINCT l.object_key, l.snapshot_date, l.ticker, l.version_id, l.line_no,
               regexp_replace(l.line, '\\r$', '') AS text
        FROM landing_lines l SEMI JOIN cv USING (version_id)),
hdr AS (SELECT version_id, text AS header, string_split(text, ',') AS h FROM cur WHERE line_no = 0),
d AS (SELECT DISTINCT cur.object_key, cur.snapshot_date, cur.ticker, cur.version_id, cur.text, hdr.header, hdr.h
      FROM cur JOIN hdr USING (version_id) WHERE cur.line_no >= 3),
p AS (SELECT *, string_split(text, ',') AS cells,
             coalesce(list_position(h, 'Open'), 0) AS po, coalesce(list_position(h, 'High'), 0) AS ph,
             coalesce(list_position(h, 'Low'), 0) AS pl, coalesce(list_position(h, 'Close'), 0) AS pc,
             coalesce(list_position(h, 'Volume'), 0) AS pv
      FROM d),
q AS (SELECT *, cells[1] AS date_text,
             CASE WHEN regexp_full_match(cells[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN CAST(try_strptime(cells[1], '%Y-%m-%d') AS DATE) END AS date,
             {_num('po')} AS open, {_num('ph')} AS high, {_num('pl')} AS low, {_num('pc')} AS close,
             CASE WHEN pv > 0 AND regexp_full_match(cells[pv], '[+-]?[0-9]+') THEN TRY_CAST(cells[pv] AS BIGINT)
                  WHEN pv > 0 AND regexp_full_match(cells[pv], '{_DEC}')
                       AND TRY_CAST(cells[pv] AS DOUBLE) = floor(TRY_CAST(cells[pv] AS DOUBLE))
                  THEN CAST(TRY_CAST(cells[pv] AS DOUBLE) AS BIGINT) END AS volume
      FROM p),
ok AS (SELECT *, date IS NOT NULL AND len(cells) = len(h) AND regexp_full_match(text, '{_CELLS}')
                 AND (pv = 0 OR cells[pv] = '' OR volume IS NOT NULL) AS line_ok
       FROM q),
fl AS (SELECT cv.object_key, cv.version_id, cv.landed_at, f.snapshot_date, f.ticker, f.header,
              coalesce(string_split(f.header, ',')[1] = 'Price'
                       AND coalesce(list_position(string_split(f.header, ','), 'Close'), 0) > 1
                       AND coalesce(list_position(string_split(f.header, ','), 'High'), 0) > 1
                       AND coalesce(list_position(string_split(f.header, ','), 'Low'), 0) > 1
                       AND coalesce(list_position(string_split(f.header, ','), 'Open'), 0) > 1
                       AND coalesce(list_position(string_split(f.header, ','), 'Volume'), 0) > 1, false) AS header_ok
       FROM cv JOIN (SELECT DISTINCT version_id, snapshot_date, ticker, header
                     FROM cur LEFT JOIN hdr USING (version_id)) f USING (version_id)),
fs AS (SELECT fl.*, coalesce(a.bad, 0) AS bad, coalesce(a.dups, 0) AS dups, coalesce(a.n, 0) AS bar_lines
       FROM fl LEFT JOIN (SELECT version_id, count(*) FILTER (WHERE NOT line_ok) AS bad, count(*) AS n,
                                 count(*) - count(DISTINCT date_text) AS dups
                          FROM ok GROUP BY version_id) a USING (version_id)),
files AS (SELECT *, header_ok AND bad = 0 AND dups = 0 AS valid FROM fs),
vbars AS (SELECT ok.version_id, ok.snapshot_date, ok.ticker, ok.date, ok.open, ok.high, ok.low, ok.close, ok.volume
          FROM ok JOIN files USING (version_id) WHERE files.valid)
"""


FILES = files_sql()

FILE_STATUS = FILES + """
SELECT object_key, version_id, CAST(CASE WHEN valid THEN 200 ELSE 500 END AS INTEGER) AS status_code,
       CASE WHEN valid THEN NULL ELSE 'invalid' END AS reason, bar_lines
FROM files
"""

READ_LANDING = FILES + """
SELECT ok.snapshot_date, ok.ticker, ok.date, ok.open, ok.high, ok.low, ok.close, ok.volume
FROM ok WHERE starts_with(ok.header, 'Price') AND ok.date IS NOT NULL
"""

LANDING_HISTORY_MERGE = FILES + """
SELECT ticker, date, open, high, low, close, volume, source_snapshot_date FROM (
  SELECT ticker, date, open, high, low, close, volume, snapshot_date AS source_snapshot_date,
         row_number() OVER (PARTITION BY ticker, date ORDER BY snapshot_date DESC) AS k
  FROM vbars) WHERE k = 1
"""

SNAPSHOT_REVISIONS = FILES + """,
vf AS (SELECT ticker, snapshot_date,
              lag(snapshot_date) OVER (PARTITION BY ticker ORDER BY snapshot_date) AS previous_snapshot_date
       FROM files WHERE valid)
SELECT c.ticker, c.snapshot_date, vf.previous_snapshot_date, c.date, p.close AS previous_close, c.close,
       p.volume AS previous_volume, c.volume
FROM vbars c JOIN vf ON c.ticker = vf.ticker AND c.snapshot_date = vf.snapshot_date
JOIN vbars p ON p.ticker = c.ticker AND p.snapshot_date = vf.previous_snapshot_date AND p.date = c.date
WHERE c.close IS DISTINCT FROM p.close OR c.volume IS DISTINCT FROM p.volume
"""

_TRUSTED = FILES + """,
bars AS (SELECT ticker || chr(31) || CAST(snapshot_date AS VARCHAR) AS symbol, date, open, high, low, close, volume
         FROM vbars),""" + FEATURES_BODY + """,
trusted AS (SELECT CAST(split_part(symbol, chr(31), 2) AS DATE) AS snapshot_date,
                   split_part(symbol, chr(31), 1) AS ticker, date, close, variation_pct, sma_5, sma_15, sma_30,
                   ema_5, ema_15, ema_30, rsi, volume, vol_variation_pct, vol_variation_pct_10,
                   day_of_week_num, month_num
            FROM feat
            WHERE close IS NOT NULL AND variation_pct IS NOT NULL AND sma_5 IS NOT NULL AND sma_15 IS NOT NULL
              AND sma_30 IS NOT NULL AND ema_5 IS NOT NULL AND ema_15 IS NOT NULL AND ema_30 IS NOT NULL
              AND rsi IS NOT NULL AND volume IS NOT NULL AND vol_variation_pct IS NOT NULL
              AND vol_variation_pct_10 IS NOT NULL)
"""

LANDING_TO_TRUSTED = _TRUSTED + "SELECT * FROM trusted"

_LANDING_FEATURES = FILES + """,
bars AS (SELECT ticker || chr(31) || CAST(snapshot_date AS VARCHAR) AS symbol, date, open, high, low, close, volume
         FROM vbars),""" + FEATURES_BODY

TRAINING_DATASET = f"""
SELECT CAST(split_part(symbol, chr(31), 2) AS DATE) AS snapshot_date, split_part(symbol, chr(31), 1) AS ticker,
       date, sample_id, x, y, split
FROM ({samples_sql(False, source=_LANDING_FEATURES)}) t
"""

LATEST_TRUSTED_PER_TICKER = _TRUSTED + """
SELECT t.ticker, t.snapshot_date, t.date, t.close, t.variation_pct, t.sma_5, t.sma_15, t.sma_30, t.ema_5, t.ema_15,
       t.ema_30, t.rsi, t.volume, t.vol_variation_pct, t.vol_variation_pct_10, t.day_of_week_num, t.month_num
FROM trusted t JOIN (SELECT ticker, max(snapshot_date) AS snapshot_date FROM files WHERE valid GROUP BY ticker) m
USING (ticker, snapshot_date)
"""

LANDING_CATALOG = """
WITH v AS (SELECT object_key, version_id, max(landed_at) AS landed_at, count(DISTINCT line_no) AS lines,
                  any_value(ticker) AS ticker, any_value(snapshot_date) AS snapshot_date
           FROM landing_lines GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, version_id DESC) AS k,
             count(*) OVER (PARTITION BY object_key) AS versions,
             min(landed_at) OVER (PARTITION BY object_key) AS first_landed_at
      FROM v)
SELECT object_key, ticker, snapshot_date, versions, version_id AS current_version_id, landed_at AS current_landed_at,
       first_landed_at, lines
FROM r WHERE k = 1
"""

PARSE_LANDING_DATES = """
WITH t AS (SELECT version_id, line_no, split_part(regexp_replace(line, '\\r$', ''), ',', 1) AS date_text
           FROM landing_lines WHERE line_no >= 3)
SELECT DISTINCT version_id, line_no, date_text,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS date
FROM t
"""

FLATTEN_HEADER = """
WITH v AS (SELECT object_key, version_id, max(landed_at) AS landed_at FROM landing_lines GROUP BY ALL),
cv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, version_id DESC) AS k
                      FROM v) WHERE k = 1),
h AS (SELECT DISTINCT l.version_id, l.object_key, regexp_replace(l.line, '\\r$', '') AS text
      FROM landing_lines l SEMI JOIN cv USING (version_id) WHERE l.line_no = 0),
c AS (SELECT version_id, object_key, unnest(string_split(text, ',')) AS field,
             unnest(range(len(string_split(text, ',')))) AS position
      FROM h WHERE starts_with(text, 'Price,'))
SELECT version_id, object_key, CAST(position AS INTEGER) AS position, field FROM c WHERE position >= 1
"""

SERIES_EXPLORATION = FILES + """,
sr AS (SELECT snapshot_date, ticker, date, close,
             CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS x
      FROM vbars WINDOW w AS (PARTITION BY snapshot_date, ticker ORDER BY date)),
sq AS (SELECT snapshot_date, ticker, count(*) AS bars, quantile_cont(close, 0.25) AS q1,
             quantile_cont(close, 0.75) AS q3, count(x) AS n, avg(x) AS mu
      FROM sr GROUP BY ALL),
sm AS (SELECT sq.snapshot_date, sq.ticker, avg(pow(sr.x - sq.mu, 2)) AS m2, avg(pow(sr.x - sq.mu, 3)) AS m3,
             avg(pow(sr.x - sq.mu, 4)) AS m4,
             count(*) FILTER (WHERE sr.close < sq.q1 - 1.5 * (sq.q3 - sq.q1) OR sr.close > sq.q3 + 1.5 * (sq.q3 - sq.q1)) AS outliers
      FROM sq JOIN sr USING (snapshot_date, ticker) GROUP BY ALL)
SELECT sq.snapshot_date, sq.ticker, sq.bars, sq.q1, sq.q3, sq.q3 - sq.q1 AS iqr,
       sq.q1 - 1.5 * (sq.q3 - sq.q1) AS lower_fence, sq.q3 + 1.5 * (sq.q3 - sq.q1) AS upper_fence, sm.outliers,
       CASE WHEN sq.n >= 2 AND sm.m2 > 0 THEN sm.m3 / pow(sm.m2, 1.5) END AS ret_skewness,
       CASE WHEN sq.n >= 2 AND sm.m2 > 0 THEN sm.m4 / pow(sm.m2, 2) - 3 END AS ret_kurtosis,
       CASE WHEN sq.n >= 2 AND sm.m2 > 0 THEN sm.m4 / pow(sm.m2, 2) - 3 > 0 END AS fat_tailed
FROM sq JOIN sm USING (snapshot_date, ticker)
"""


EXTRACTION_TO_TRUSTED = event_sql.SNAPSHOT.replace("WITH req AS", "WITH RECURSIVE req AS", 1) + """,
win AS (SELECT key, request_id FROM (
          SELECT key, request_id, row_number() OVER (PARTITION BY key ORDER BY requested_at DESC, request_id DESC) AS k
          FROM st WHERE status_code = 200) WHERE k = 1),
bars AS (SELECT replace(st.symbol, '.SA', '') || chr(31) || CAST(st.as_of AS VARCHAR) AS symbol,
                snap.date, snap.open, snap.high, snap.low, snap.close, snap.volume
         FROM snap JOIN win USING (request_id) JOIN st USING (request_id)),""" + FEATURES_BODY + """
SELECT CAST(split_part(symbol, chr(31), 2) AS DATE) AS snapshot_date, split_part(symbol, chr(31), 1) AS ticker,
       date, close, variation_pct, sma_5, sma_15, sma_30, ema_5, ema_15, ema_30, rsi, volume, vol_variation_pct,
       vol_variation_pct_10, day_of_week_num, month_num
FROM feat
WHERE close IS NOT NULL AND variation_pct IS NOT NULL AND sma_5 IS NOT NULL AND sma_15 IS NOT NULL
  AND sma_30 IS NOT NULL AND ema_5 IS NOT NULL AND ema_15 IS NOT NULL AND ema_30 IS NOT NULL
  AND rsi IS NOT NULL AND volume IS NOT NULL AND vol_variation_pct IS NOT NULL AND vol_variation_pct_10 IS NOT NULL
"""


_TRIGGERED = event_sql.RECORDS.replace("\nWITH ev_ok AS", "ev_ok AS", 1) + """,
trig AS (SELECT DISTINCT object_key, version_id FROM recs
         WHERE starts_with(object_key, 'landing/') AND ends_with(object_key, '.csv')),"""

ARRIVAL_TRIGGERED_CLEANING = files_sql(
    "cv AS (SELECT t.object_key, t.version_id, v.landed_at FROM trig t JOIN v USING (object_key, version_id))",
    prefix=_TRIGGERED) + """,
bars AS (SELECT CAST(version_id AS VARCHAR) AS symbol, date, open, high, low, close, volume FROM vbars),""" + \
    FEATURES_BODY + """,
n AS (SELECT CAST(symbol AS BIGINT) AS version_id, count(*) AS rows FROM feat
      WHERE close IS NOT NULL AND variation_pct IS NOT NULL AND sma_5 IS NOT NULL AND sma_15 IS NOT NULL
        AND sma_30 IS NOT NULL AND ema_5 IS NOT NULL AND ema_15 IS NOT NULL AND ema_30 IS NOT NULL
        AND rsi IS NOT NULL AND volume IS NOT NULL AND vol_variation_pct IS NOT NULL
        AND vol_variation_pct_10 IS NOT NULL
      GROUP BY symbol)
SELECT t.object_key, t.version_id,
       CAST(CASE WHEN f.version_id IS NULL THEN 404 WHEN f.valid THEN 200 ELSE 500 END AS INTEGER) AS status_code,
       CAST(CASE WHEN f.valid THEN coalesce(n.rows, 0) ELSE 0 END AS BIGINT) AS trusted_rows
FROM trig t LEFT JOIN files f ON f.object_key = t.object_key AND f.version_id = t.version_id
LEFT JOIN n ON n.version_id = t.version_id
"""

STALE_TICKERS = f"""
WITH status AS ({FILE_STATUS}),
files AS (SELECT DISTINCT version_id, ticker, snapshot_date FROM landing_lines),
newest AS (
    SELECT ticker, max(CASE WHEN status_code = 200 THEN snapshot_date END) AS newest_valid_date
    FROM files LEFT JOIN status USING (version_id) GROUP BY ticker),
runs AS (SELECT DISTINCT replace(symbol, '.SA', '') AS ticker, as_of FROM extraction_requests)
SELECT ticker, newest_valid_date,
       count(as_of) FILTER (WHERE newest_valid_date IS NULL OR as_of > newest_valid_date) AS runs_since
FROM newest FULL JOIN runs USING (ticker) GROUP BY ticker, newest_valid_date
"""
