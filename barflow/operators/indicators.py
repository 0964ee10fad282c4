"""Technical indicators over ordered series.

Every function takes a DataFrame with one row per bar, the series keys and the
ordering column, and returns the DataFrame with new columns.  Windows are row
frames over ``partitionBy(*keys).orderBy(order)``: "previous" means the
previous bar, whatever the calendar gap.  All work is done by built-in window
and arithmetic expressions, so a whole chain of indicators shares one exchange
on the series keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barflow.operators.recurrence import linear_recurrences

UNBOUNDED = Window.unboundedPreceding
INF = float("inf")


def series_window(keys: Sequence[str], order: str) -> WindowSpec:
    """Rows of each series (``keys``) in ``order``."""
    return Window.partitionBy(*keys).orderBy(order)


def _running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(UNBOUNDED, Window.currentRow)


def fractional_change(cur: Column, prev: Column) -> Column:
    """``cur / prev - 1``; ±infinity when only ``prev`` is 0, NULL for 0/0 or a missing side."""
    cur = cur.cast("double")
    prev = prev.cast("double")
    return (
        F.when(cur.isNull() | prev.isNull(), F.lit(None).cast("double"))
        .when(prev == 0, F.when(cur > 0, F.lit(INF)).when(cur < 0, F.lit(-INF)))
        .otherwise(cur / prev - 1)
    )


def sma(df: DataFrame, col: str = "close", windows: Sequence[int] = (5, 15, 30),
        keys: Sequence[str] = ("symbol",), order: str = "date", prefix: str = "sma") -> DataFrame:
    """Mean of the last n values (this row included); NULL unless all n are present."""
    w = series_window(keys, order)
    cols = {}
    for n in windows:
        frame = w.rowsBetween(-(n - 1), Window.currentRow)
        cols[f"{prefix}_{n}"] = F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))
    return df.withColumns(cols)


def pct_change(df: DataFrame, col: str, periods: int = 1, out: str | None = None,
               keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Fractional change versus ``periods`` rows back, values carried forward over gaps first."""
    w = series_window(keys, order)
    filled = f"__ffill_{col}"
    out = out or f"{col}_pct_change_{periods}"
    if filled not in df.columns:
        df = df.withColumn(filled, F.last(col, True).over(_running(w)))
    return df.withColumn(out, fractional_change(F.col(filled), F.lag(filled, periods).over(w)))


def price_delta(df: DataFrame, col: str = "close", out: str = "delta",
                keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """``x_t - x_{t-1}`` with no filling; NULL on the first row or beside a gap."""
    w = series_window(keys, order)
    return df.withColumn(out, F.col(col) - F.lag(col).over(w))


def gain_loss(df: DataFrame, col: str = "delta", outs: tuple[str, str] = ("gain", "loss")) -> DataFrame:
    """Positive part and absolute negative part of a change; a missing change gives 0 for both."""
    d = F.col(col)
    return df.withColumns({
        outs[0]: F.when(d > 0, d).otherwise(F.lit(0.0)),
        outs[1]: F.when(d < 0, -d).otherwise(F.lit(0.0)),
    })


def wilder_average(df: DataFrame, cols: Sequence[str] = ("gain", "loss"), period: int = 14,
                   outs: Sequence[str] = ("avg_gain", "avg_loss"),
                   keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """``y_0 = x_0``, ``y_t = ((period-1) * y_{t-1} + x_t) / period``; inputs must have no gaps."""
    w = series_window(keys, order)
    alpha = 1.0 / period
    rn, decay = "__wilder_rn", "__wilder_decay"
    df = df.withColumn(rn, F.row_number().over(w))
    df = df.withColumn(decay, (F.col(rn) - 1).cast("double") * F.lit(-math.log(1.0 - alpha)))
    terms = {
        out: F.when(F.col(rn) == 1, F.col(c)).otherwise(F.col(c) * F.lit(alpha))
        for c, out in zip(cols, outs)
    }
    df = linear_recurrences(df, keys, order, [("wilder", decay, terms)])
    return df.drop(rn, decay)


def ema_terms(x: Column, rn: Column, prev_rn: Column, spans: Sequence[int], prefix: str,
              tag: str) -> tuple[dict[str, Column], tuple[str, str, dict[str, tuple[Column, str]]]]:
    """Decay columns and one recurrence group for exponential averages of ``x``.

    ``rn`` is the row number and ``prev_rn`` the row number of the previous
    present value.  All spans share the blocks of the slowest one: per row the
    decay ``ln(1 + alpha/(1-alpha)^g)`` grows with alpha, so history fades at
    least as fast for every faster span.
    """
    later = x.isNotNull() & prev_rn.isNotNull()
    gap = (rn - prev_rn).cast("double")
    decays, terms = {}, {}
    for s in spans:
        a = 2.0 / (s + 1)
        k = F.pow(F.lit(1.0 - a), gap)
        d = f"__{tag}_decay_{s}"
        decays[d] = F.when(later, F.log(k + a) - gap * F.lit(math.log(1.0 - a))).otherwise(F.lit(0.0))
        terms[f"{prefix}_{s}"] = (F.when(later, F.lit(a) * x / (k + a)).when(x.isNotNull(), x), d)
    slowest = f"__{tag}_decay_{max(spans)}"
    return decays, (tag, slowest, terms)


def ema(df: DataFrame, col: str = "close", spans: Sequence[int] = (5, 15, 30),
        keys: Sequence[str] = ("symbol",), order: str = "date", prefix: str = "ema") -> DataFrame:
    """Exponential moving averages with ``alpha = 2 / (span + 1)``, no warm-up, gaps bridged.

    NULL before the first present value, equal to it there.  A missing value
    repeats the previous average.  A value ``g`` rows after the previous present
    one gives ``(k*y + alpha*x) / (k + alpha)`` with ``k = (1 - alpha)^g``.
    """
    w = series_window(keys, order)
    x = F.col(col)
    rn, prev_rn = f"__ema_rn_{col}", f"__ema_prev_{col}"
    df = df.withColumn(rn, F.row_number().over(w))
    df = df.withColumn(prev_rn, F.last(F.when(x.isNotNull(), F.col(rn)), True).over(w.rowsBetween(UNBOUNDED, -1)))
    steps, group = ema_terms(x, F.col(rn), F.col(prev_rn), spans, prefix, f"ema_{col}")
    df = df.withColumns({d: F.sum(e).over(_running(w)) for d, e in steps.items()})
    df = linear_recurrences(df, keys, order, [group])
    seen = x.isNotNull() | F.col(prev_rn).isNotNull()
    df = df.withColumns({f"{prefix}_{s}": F.when(seen, F.col(f"{prefix}_{s}")) for s in spans})
    return df.drop(rn, prev_rn, *steps)


def rsi(df: DataFrame, col: str = "close", period: int = 14, out: str = "rsi",
        keys: Sequence[str] = ("symbol",), order: str = "date", keep: bool = False) -> DataFrame:
    """Relative strength index ``100 − 100·L/(G + L)`` on Wilder averages starting from 0.

    This equals ``100·G/(G + L)``; dividing before scaling keeps it exactly
    within 0 … 100 (``L/(G + L)`` is exactly 1 when G is 0).

    NULL until the price first moves.  RSI does not change on a bar whose gain
    and loss are both 0 (both averages shrink by the same factor), so such bars
    carry the last value forward; this keeps long flat runs exact even where
    the averages themselves become vanishingly small.  With ``keep`` the
    intermediate delta, gain, loss and averages are kept.
    """
    w = series_window(keys, order)
    df = price_delta(df, col, "__rsi_delta", keys, order)
    df = gain_loss(df, "__rsi_delta", ("__rsi_gain", "__rsi_loss"))
    df = wilder_average(df, ("__rsi_gain", "__rsi_loss"), period, ("__rsi_g", "__rsi_l"), keys, order)
    moved = (F.col("__rsi_gain") > 0) | (F.col("__rsi_loss") > 0)
    raw = F.lit(100.0) - F.lit(100.0) * F.try_divide(F.col("__rsi_l"), F.col("__rsi_g") + F.col("__rsi_l"))
    df = df.withColumn(out, F.last(F.when(moved, raw), True).over(_running(w)))
    if keep:
        return df.withColumnsRenamed({"__rsi_delta": "delta", "__rsi_gain": "gain", "__rsi_loss": "loss",
                                      "__rsi_g": "avg_gain", "__rsi_l": "avg_loss"})
    return df.drop("__rsi_delta", "__rsi_gain", "__rsi_loss", "__rsi_g", "__rsi_l")


def log_return(df: DataFrame, col: str = "close", out: str = "log_ret",
               keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """``ln(x_t / x_{t-1})``; NULL on the first row, beside a gap or when either value is 0."""
    w = series_window(keys, order)
    ratio = F.try_divide(F.col(col), F.lag(col).over(w))
    return df.withColumn(out, F.when(ratio > 0, F.ln(ratio)))


def rolling_volatility(df: DataFrame, col: str = "log_ret", window: int = 21, out: str = "volatility",
                       keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Sample standard deviation of the last ``window`` values, all required; not annualised."""
    frame = series_window(keys, order).rowsBetween(-(window - 1), Window.currentRow)
    return df.withColumn(out, F.when(F.count(col).over(frame) == window, F.stddev_samp(col).over(frame)))


def calendar_features(df: DataFrame, col: str = "date") -> DataFrame:
    """Weekday with Monday = 0 … Sunday = 6, and month 1–12."""
    return df.withColumns({
        "day_of_week_num": F.weekday(col).cast("int"),
        "month_num": F.month(col).cast("int"),
    })


def spike_reversals(df: DataFrame, col: str = "close", threshold: float = 0.1,
                    keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Bars above both neighbours by more than ``threshold`` (relative): one-day peaks that revert."""
    w = series_window(keys, order)
    factor = F.lit(1.0 + threshold)
    return (
        df.withColumns({f"previous_{col}": F.lag(col).over(w), f"next_{col}": F.lead(col).over(w)})
        .where((F.col(col) > factor * F.col(f"previous_{col}")) & (F.col(col) > factor * F.col(f"next_{col}")))
    )
