"""DuckDB SQL stating what the vendor-price jobs return, used to test them.

Each constant runs over views named after the stored tables.  ``BARS``
resolves prints into bars the same way the jobs do (latest ``updated_at``,
NaN prices as NULL); ``FEATURES`` evaluates the exponential and Wilder
recurrences row by row with a recursive CTE, independently of the blocked
window method the jobs use.
"""

# NaN test: DuckDB's isnan misses some NaN bit patterns, so NaN is "neither finite nor infinite".
BARS = """
WITH p AS (
  SELECT symbol, date, updated_at,
         CASE WHEN NOT isfinite(open) AND NOT isinf(open) THEN NULL ELSE open END AS open,
         CASE WHEN NOT isfinite(high) AND NOT isinf(high) THEN NULL ELSE high END AS high,
         CASE WHEN NOT isfinite(low) AND NOT isinf(low) THEN NULL ELSE low END AS low,
         CASE WHEN NOT isfinite(close) AND NOT isinf(close) THEN NULL ELSE close END AS close,
         volume,
         row_number() OVER (PARTITION BY symbol, date ORDER BY updated_at DESC) AS k
  FROM daily_prices),
bars AS (SELECT symbol, date, open, high, low, close, volume, updated_at FROM p WHERE k = 1)
"""

CURRENT_BARS = BARS + """
SELECT b.*, c.prints
FROM bars b JOIN (SELECT symbol, date, count(DISTINCT updated_at) AS prints FROM daily_prices GROUP BY ALL) c
USING (symbol, date)
"""

BARS_AS_OF = BARS.replace("FROM daily_prices)",
                          "FROM daily_prices WHERE updated_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00')") + """
SELECT symbol, date, open, high, low, close, volume, updated_at FROM bars
"""

PRICE_STREAM_UPSERT = BARS + """
SELECT symbol, date, open, high, low, close, volume, updated_at FROM bars
"""

BAR_REVISIONS = """
WITH d AS (SELECT DISTINCT symbol, date, updated_at, open, high, low, close, volume FROM daily_prices),
l AS (SELECT *, lag(updated_at) OVER w AS pu, lag(open) OVER w AS po, lag(high) OVER w AS ph,
             lag(low) OVER w AS pl, lag(close) OVER w AS pc, lag(volume) OVER w AS pv
      FROM d WINDOW w AS (PARTITION BY symbol, date ORDER BY updated_at))
SELECT symbol, date, updated_at, pu AS previous_updated_at, pc AS previous_close, close,
       pv AS previous_volume, volume
FROM l
WHERE pu IS NOT NULL AND (open IS DISTINCT FROM po OR high IS DISTINCT FROM ph OR low IS DISTINCT FROM pl
                          OR close IS DISTINCT FROM pc OR volume IS DISTINCT FROM pv)
"""

CALENDAR_FEATURES = BARS + """
SELECT symbol, date, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week_num, CAST(month(date) AS INTEGER) AS month_num
FROM bars
"""

SMA = BARS + """
SELECT symbol, date,
  CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
  CASE WHEN count(close) OVER w15 = 15 THEN avg(close) OVER w15 END AS sma_15,
  CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS sma_30
FROM bars
WINDOW w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w15 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""


def _pct(cur: str, prev: str) -> str:
    return (f"CASE WHEN {cur} IS NULL OR {prev} IS NULL THEN NULL "
            f"WHEN {prev} = 0 THEN CASE WHEN {cur} > 0 THEN 'Infinity'::DOUBLE "
            f"WHEN {cur} < 0 THEN '-Infinity'::DOUBLE END "
            f"ELSE CAST({cur} AS DOUBLE) / {prev} - 1 END")


FILLED = BARS + """,
f AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fc,
                last_value(volume IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fv
      FROM bars),
g AS (SELECT *, lag(fc) OVER (PARTITION BY symbol ORDER BY date) AS pfc,
                lag(fv) OVER (PARTITION BY symbol ORDER BY date) AS pfv,
                lag(fv, 10) OVER (PARTITION BY symbol ORDER BY date) AS pfv10
      FROM f)
"""

CLOSE_PCT_CHANGE = FILLED + f"SELECT symbol, date, {_pct('fc', 'pfc')} AS variation_pct FROM g"

VOLUME_PCT_CHANGE = FILLED + (
    f"SELECT symbol, date, {_pct('fv', 'pfv')} AS vol_variation_pct, "
    f"{_pct('fv', 'pfv10')} AS vol_variation_pct_10 FROM g")

PRICE_DELTA = BARS + """
SELECT symbol, date, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS delta FROM bars
"""

GAIN_LOSS = f"SELECT symbol, date, CASE WHEN delta > 0 THEN delta ELSE 0.0 END AS gain, " \
            f"CASE WHEN delta < 0 THEN -delta ELSE 0.0 END AS loss FROM ({PRICE_DELTA}) d"

LOG_RETURN = BARS + """
SELECT symbol, date,
  CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS log_ret
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""

EXPLORATION_FEATURES = BARS + """,
r AS (SELECT *, CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS log_ret
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, open, high, low, close, volume, log_ret,
  CASE WHEN count(log_ret) OVER v = 21 THEN stddev_samp(log_ret) OVER v END AS volatility
FROM r WINDOW v AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
"""

ROLLING_VOLATILITY = f"SELECT symbol, date, volatility FROM ({EXPLORATION_FEATURES}) e"

SPIKE_REVERSALS = BARS + """,
n AS (SELECT symbol, date, close, lag(close) OVER w AS previous_close, lead(close) OVER w AS next_close
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, previous_close, close, next_close FROM n
WHERE close > 1.1 * previous_close AND close > 1.1 * next_close
"""

PRICE_VOLUME_SERIES = BARS + "SELECT symbol, date, close, volume FROM bars"

SERIES_HEAD = BARS + """,
h AS (SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS INTEGER) AS position FROM bars)
SELECT symbol, date, position, open, high, low, close, volume FROM h WHERE position < 30
"""

DROP_INCOMPLETE = BARS + """
SELECT symbol, date, open, high, low, close, volume FROM bars
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
"""

COLUMN_PROFILE = """
SELECT * FROM (VALUES
  ('symbol', 'string', (SELECT count(symbol) FROM daily_prices)),
  ('date', 'date', (SELECT count(date) FROM daily_prices)),
  ('open', 'double', (SELECT count(*) FILTER (WHERE (isfinite(open) OR isinf(open))) FROM daily_prices)),
  ('high', 'double', (SELECT count(*) FILTER (WHERE (isfinite(high) OR isinf(high))) FROM daily_prices)),
  ('low', 'double', (SELECT count(*) FILTER (WHERE (isfinite(low) OR isinf(low))) FROM daily_prices)),
  ('close', 'double', (SELECT count(*) FILTER (WHERE (isfinite(close) OR isinf(close))) FROM daily_prices)),
  ('volume', 'bigint', (SELECT count(volume) FROM daily_prices)),
  ('updated_at', 'timestamp', (SELECT count(updated_at) FROM daily_prices))
) t(column_name, data_type, non_missing), (SELECT count(*) AS rows FROM daily_prices) r
"""

DESCRIBE_COLUMNS = BARS + """,
u AS (""" + " UNION ALL ".join(
    f"SELECT symbol, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM bars"
    for c in ("open", "high", "low", "close", "volume")) + """)
SELECT symbol, column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM u GROUP BY symbol, column_name
"""

QUARTILES = BARS + """
SELECT symbol, quantile_cont(close, 0.25) AS q1, quantile_cont(close, 0.75) AS q3,
       quantile_cont(close, 0.75) - quantile_cont(close, 0.25) AS iqr
FROM bars GROUP BY symbol
"""

IQR_FENCES = f"SELECT symbol, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence FROM ({QUARTILES}) q"

_FLAGGED = BARS + """,
q AS (SELECT symbol, quantile_cont(close, 0.25) AS q1, quantile_cont(close, 0.75) AS q3 FROM bars GROUP BY symbol),
o AS (SELECT b.symbol, b.date, b.close,
             row_number() OVER (PARTITION BY b.symbol ORDER BY b.date) - 1 AS position,
             coalesce(b.close < q.q1 - 1.5 * (q.q3 - q.q1) OR b.close > q.q3 + 1.5 * (q.q3 - q.q1), false) AS outlier
      FROM bars b JOIN q USING (symbol))
"""

IQR_OUTLIERS = _FLAGGED + "SELECT symbol, date, position, close FROM o WHERE outlier"

OUTLIER_SUMMARY = _FLAGGED + """
SELECT symbol, count(*) FILTER (WHERE outlier) AS outliers,
       coalesce(list_sort(list(position) FILTER (WHERE outlier)), []) AS positions
FROM o GROUP BY symbol
"""

_RETURNS = BARS + """,
r AS (SELECT symbol, date,
             CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS x
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date))
"""

RETURN_HISTOGRAM = _RETURNS + """,
s AS (SELECT symbol, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM r WHERE x IS NOT NULL GROUP BY symbol),
w AS (SELECT symbol, lo, (hi - lo) / 50.0 AS w FROM s),
b AS (SELECT w.symbol, w.lo, w.w, i AS bin FROM w, range(1, 51) t(i)),
c AS (SELECT b.symbol, b.bin, count(r.x) AS n
      FROM b LEFT JOIN r ON r.symbol = b.symbol AND r.x >= b.lo + (b.bin - 1) * b.w
           AND (r.x < b.lo + b.bin * b.w OR (b.bin = 50 AND r.x IS NOT NULL))
      GROUP BY b.symbol, b.bin)
SELECT b.symbol, CAST(b.bin AS INTEGER) AS bin, b.lo + (b.bin - 1) * b.w AS lower, b.lo + b.bin * b.w AS upper,
       c.n AS count
FROM b JOIN c USING (symbol, bin)
"""

RETURN_DENSITY = _RETURNS + """,
s AS (SELECT symbol, count(x) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi
      FROM r WHERE x IS NOT NULL GROUP BY symbol HAVING count(x) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT symbol, n, lo, hi, sd * pow(n, -0.2) AS h, j, lo + j * (hi - lo) / 199.0 AS gx
      FROM s, range(0, 200) t(j))
SELECT g.symbol, CAST(g.j AS INTEGER) AS point, g.gx AS x,
       sum(exp(-0.5 * pow((g.gx - r.x) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density,
       sum(exp(-0.5 * pow((g.gx - r.x) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) * g.n * (g.hi - g.lo) / 50.0 AS scaled
FROM g JOIN r ON r.symbol = g.symbol AND r.x IS NOT NULL
GROUP BY g.symbol, g.j, g.gx, g.n, g.h, g.lo, g.hi
"""

RETURN_TAILS = _RETURNS + """,
m AS (SELECT r.symbol, count(x) AS n, avg(x) AS mu FROM r GROUP BY r.symbol),
c AS (SELECT m.symbol, m.n, avg(pow(x - mu, 2)) AS m2, avg(pow(x - mu, 3)) AS m3, avg(pow(x - mu, 4)) AS m4
      FROM m JOIN r USING (symbol) WHERE x IS NOT NULL GROUP BY m.symbol, m.n),
a AS (SELECT m.symbol, m.n, c.m2, c.m3, c.m4 FROM m LEFT JOIN c USING (symbol))
SELECT symbol, n,
  CASE WHEN n >= 2 AND m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
  CASE WHEN n >= 2 AND m2 > 0 THEN m4 / pow(m2, 2) - 3 END AS kurtosis,
  CASE WHEN n >= 2 AND m2 > 0 THEN m4 / pow(m2, 2) - 3 > 0 END AS fat_tailed
FROM a
"""

_EXPLORED_COLS = ("open", "high", "low", "close", "volume", "log_ret", "volatility")


def _corr_sql(cols: tuple[str, ...]) -> str:
    pairs = [(a, b) for a in cols for b in cols]
    selects = " UNION ALL ".join(
        f"SELECT symbol, '{a}' AS col_a, '{b}' AS col_b, "
        f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
        f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS corr "
        f"FROM e GROUP BY symbol" for a, b in pairs)
    return f"WITH e AS ({EXPLORATION_FEATURES.replace('volume, log_ret', 'CAST(volume AS DOUBLE) AS volume, log_ret')}) {selects}"


CORRELATION_MATRIX = _corr_sql(_EXPLORED_COLS)

REDUNDANT_FEATURES = f"""
SELECT * FROM ({_corr_sql(("open", "high", "low", "close"))}) c
WHERE corr >= 0.99 AND list_position(['open', 'high', 'low', 'close'], col_a)
                     < list_position(['open', 'high', 'low', 'close'], col_b)
"""

FEATURES_BODY = """
b AS (SELECT symbol, date, open, high, low, close, volume,
             row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
             close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS delta
      FROM bars),
r AS (
  SELECT symbol, rn, close AS e5, close AS e15, close AS e30,
         CASE WHEN close IS NULL THEN NULL ELSE 0 END AS gap, 0.0::DOUBLE AS ag, 0.0::DOUBLE AS al
  FROM b WHERE rn = 1
  UNION ALL
  SELECT b.symbol, b.rn,
    CASE WHEN b.close IS NULL THEN r.e5 WHEN r.e5 IS NULL THEN b.close
         ELSE (pow(2.0 / 3, r.gap + 1) * r.e5 + (1.0 / 3) * b.close) / (pow(2.0 / 3, r.gap + 1) + 1.0 / 3) END,
    CASE WHEN b.close IS NULL THEN r.e15 WHEN r.e15 IS NULL THEN b.close
         ELSE (pow(14.0 / 16, r.gap + 1) * r.e15 + (2.0 / 16) * b.close) / (pow(14.0 / 16, r.gap + 1) + 2.0 / 16) END,
    CASE WHEN b.close IS NULL THEN r.e30 WHEN r.e30 IS NULL THEN b.close
         ELSE (pow(29.0 / 31, r.gap + 1) * r.e30 + (2.0 / 31) * b.close) / (pow(29.0 / 31, r.gap + 1) + 2.0 / 31) END,
    CASE WHEN b.close IS NOT NULL THEN 0 WHEN r.gap IS NULL THEN NULL ELSE r.gap + 1 END,
    (13 * r.ag + CASE WHEN b.delta > 0 THEN b.delta ELSE 0 END) / 14,
    (13 * r.al + CASE WHEN b.delta < 0 THEN -b.delta ELSE 0 END) / 14
  FROM r JOIN b ON b.symbol = r.symbol AND b.rn = r.rn + 1),
f AS (SELECT b.*, r.e5, r.e15, r.e30, r.ag, r.al,
        last_value(b.close IGNORE NULLS) OVER (PARTITION BY b.symbol ORDER BY b.date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fc,
        last_value(b.volume IGNORE NULLS) OVER (PARTITION BY b.symbol ORDER BY b.date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fv
      FROM b JOIN r USING (symbol, rn)),
g AS (SELECT *, lag(fc) OVER w AS pfc, lag(fv) OVER w AS pfv, lag(fv, 10) OVER w AS pfv10,
        CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
        CASE WHEN count(close) OVER w15 = 15 THEN avg(close) OVER w15 END AS sma_15,
        CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS sma_30
      FROM f WINDOW w AS (PARTITION BY symbol ORDER BY date),
        w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
        w15 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW),
        w30 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
feat AS (SELECT symbol, date, open, high, low, close, """ + _pct("fc", "pfc") + """ AS variation_pct,
        sma_5, sma_15, sma_30, e5 AS ema_5, e15 AS ema_15, e30 AS ema_30,
        CASE WHEN ag + al > 0 THEN 100 * ag / (ag + al) END AS rsi, volume,
        """ + _pct("fv", "pfv") + """ AS vol_variation_pct, """ + _pct("fv", "pfv10") + """ AS vol_variation_pct_10,
        CAST(isodow(date) - 1 AS INTEGER) AS day_of_week_num, CAST(month(date) AS INTEGER) AS month_num,
        ag AS avg_gain, al AS avg_loss
      FROM g)
"""

FEATURES = BARS.replace("WITH p AS", "WITH RECURSIVE p AS", 1) + "," + FEATURES_BODY

_FEATURE_LIST = ("close, variation_pct, sma_5, sma_15, sma_30, ema_5, ema_15, ema_30, rsi, volume, "
                 "vol_variation_pct, vol_variation_pct_10, day_of_week_num, month_num")
_ALL_PRESENT = " AND ".join(f"{c.strip()} IS NOT NULL" for c in _FEATURE_LIST.split(","))
_ALL_FINITE = " AND ".join(f"isfinite(CAST({c.strip()} AS DOUBLE))" for c in _FEATURE_LIST.split(","))

EMA = FEATURES + "SELECT symbol, date, ema_5, ema_15, ema_30 FROM feat"
WILDER_AVERAGE = FEATURES + "SELECT symbol, date, avg_gain, avg_loss FROM feat"
RSI = FEATURES + "SELECT symbol, date, rsi FROM feat"
SELECT_FEATURES = FEATURES + f"SELECT symbol, date, {_FEATURE_LIST} FROM feat"
TRUSTED_FEATURES = SELECT_FEATURES + f" WHERE {_ALL_PRESENT}"
DROP_NON_FINITE = SELECT_FEATURES + f" WHERE {_ALL_PRESENT} AND {_ALL_FINITE}"
_KEPT = FEATURES + f", kept AS (SELECT symbol, date, {_FEATURE_LIST} FROM feat WHERE {_ALL_PRESENT} AND " \
                   f"{_ALL_FINITE} AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL)"
MINMAX_FIT = _KEPT + """
SELECT symbol, feature, min(v) AS min, max(v) AS max
FROM (UNPIVOT (SELECT symbol, """ + ", ".join(
    f"CAST({c.strip()} AS DOUBLE) AS {c.strip()}" for c in _FEATURE_LIST.split(",")) + """ FROM kept)
      ON """ + _FEATURE_LIST + """ INTO NAME feature VALUE v) u
GROUP BY symbol, feature
"""
SCALE_TARGET = _KEPT + """
SELECT symbol, date,
  CASE WHEN max(close) OVER s = min(close) OVER s THEN 0.0
       ELSE (close - min(close) OVER s) / (max(close) OVER s - min(close) OVER s) END AS close_scaled,
  min(close) OVER s AS close_min, max(close) OVER s AS close_max
FROM kept WINDOW s AS (PARTITION BY symbol)
"""
MINMAX_SCALE = _KEPT + "SELECT symbol, date, " + ", ".join(
    f"CASE WHEN max({c}) OVER s = min({c}) OVER s THEN 0.0 ELSE "
    f"(CAST({c} AS DOUBLE) - min({c}) OVER s) / (max({c}) OVER s - min({c}) OVER s) END AS {c}"
    for c in (x.strip() for x in _FEATURE_LIST.split(","))) + " FROM kept WINDOW s AS (PARTITION BY symbol)"
CHRONO_SPLIT = _KEPT + """,
k AS (SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
             count(*) OVER (PARTITION BY symbol) AS m FROM kept)
SELECT symbol, CAST(rn - 16 AS BIGINT) AS sample_id,
       CASE WHEN rn - 16 < floor(0.8 * (m - 15)) THEN 'train' ELSE 'test' END AS split
FROM k WHERE rn > 15
"""

_FEATURE_NAMES = [c.strip() for c in _FEATURE_LIST.split(",")]

FEATURE_TARGET_SPLIT = FEATURES + f"""
SELECT symbol, date, [{", ".join(f"CAST({c} AS DOUBLE)" for c in _FEATURE_NAMES)}] AS features,
       CAST(close AS DOUBLE) AS target
FROM feat WHERE {_ALL_PRESENT}
"""


def samples_sql(train_fit: bool, with_split: bool = True, source: str | None = None) -> str:
    """Samples over ``kept`` rows; ``source`` replaces the vendor-bar feature CTEs that define ``feat``."""
    fit = "CASE WHEN rn <= floor(0.8 * greatest(m - 15, 0)) + 15 THEN {c} END" if train_fit else "{c}"
    scaled = []
    for c in _FEATURE_NAMES:
        lo = f"min({fit.format(c=f'CAST({c} AS DOUBLE)')}) OVER s"
        hi = f"max({fit.format(c=f'CAST({c} AS DOUBLE)')}) OVER s"
        scaled.append(f"CAST(CASE WHEN {hi} = {lo} THEN 0.0 ELSE (CAST({c} AS DOUBLE) - {lo}) / ({hi} - {lo}) END AS FLOAT)")
    split = (", CASE WHEN rn - 16 < floor(0.8 * (m - 15)) THEN 'train' ELSE 'test' END AS split"
             if with_split else "")
    kept = _KEPT if source is None else source + _KEPT[len(FEATURES):]
    return kept + f""",
k AS (SELECT kept.*, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
             count(*) OVER (PARTITION BY symbol) AS m FROM kept),
sc AS (SELECT symbol, date, rn, m, [{", ".join(scaled)}] AS vec FROM k WINDOW s AS (PARTITION BY symbol)),
sw AS (SELECT symbol, date, rn, m, vec[1] AS y,
              list(vec) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS x
       FROM sc)
SELECT symbol, date, CAST(rn - 16 AS BIGINT) AS sample_id, x, y{split} FROM sw WHERE rn > 15
"""


SEQUENCE_WINDOWS = samples_sql(False, with_split=False)
MODEL_DATASET = samples_sql(False)
MODEL_DATASET_TRAIN_FIT = samples_sql(True)
