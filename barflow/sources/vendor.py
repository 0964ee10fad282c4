"""Vendor daily prints: resolve revisions and duplicates into bars.

The vendor table holds one row per published print of a bar.  A bar can be
printed again later with revised values (the print with the latest
``updated_at`` is current), exact copies occur, and missing prices are NaN.
Every operator here aggregates on ``(symbol, date)`` with a partial (map-side)
aggregation first, so a symbol with many reprints shrinks before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("open", "high", "low", "close", "volume")


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL; everything else is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def _latest_print() -> Column:
    # Structs order by their first field, so max() picks the latest print; prints
    # equal in (symbol, date, updated_at) are copies, so ties carry equal values.
    return F.max(
        F.struct(
            F.col("updated_at"),
            *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
            F.col("volume"),
        )
    ).alias("__latest")


def _expand_latest(df: DataFrame, keys: list[str], extra: list[str]) -> DataFrame:
    return df.select(
        *keys,
        *[F.col(f"__latest.{c}").alias(c) for c in BAR_COLUMNS],
        F.col("__latest.updated_at").alias("updated_at"),
        *extra,
    )


def latest_bars(prices: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the latest print, NaN prices as NULL.

    Columns: symbol, date, open, high, low, close, volume, updated_at.
    """
    agg = prices.groupBy("symbol", "date").agg(_latest_print())
    return _expand_latest(agg, ["symbol", "date"], [])


def current_bars(prices: DataFrame) -> DataFrame:
    """Latest print per (symbol, date) plus ``prints``, its number of distinct prints."""
    agg = prices.groupBy("symbol", "date").agg(
        _latest_print(), F.count_distinct("updated_at").alias("prints")
    )
    return _expand_latest(agg, ["symbol", "date"], ["prints"])


def bars_as_of(prices: DataFrame, as_of) -> DataFrame:
    """Each bar as published at instant ``as_of``: the latest print not after it.

    Bars first printed after ``as_of`` are absent; later revisions are ignored.
    """
    return latest_bars(prices.where(F.col("updated_at") <= F.lit(as_of).cast("timestamp")))


def bar_revisions(prices: DataFrame) -> DataFrame:
    """Every reprint of a bar whose values differ from the print it replaced.

    Prints are ordered by ``updated_at`` within (symbol, date).  Exact copies
    are collapsed first by an aggregation on (symbol, date, updated_at), which
    combines them map-side, so a bar copied many times never reaches the
    window as one large group.  NaN equals NaN and NULL equals NULL in the
    comparison.
    """
    prices = prices.groupBy("symbol", "date", "updated_at").agg(*[F.first(c).alias(c) for c in BAR_COLUMNS])
    w = Window.partitionBy("symbol", "date").orderBy("updated_at")
    prev = {c: F.lag(c).over(w) for c in (*BAR_COLUMNS, "updated_at")}
    changed = None
    for c in BAR_COLUMNS:
        diff = ~F.col(c).eqNullSafe(F.col(f"__prev_{c}"))
        changed = diff if changed is None else (changed | diff)
    return (
        prices.select("symbol", "date", "updated_at", *BAR_COLUMNS,
                      *[prev[c].alias(f"__prev_{c}") for c in prev])
        .where(F.col("__prev_updated_at").isNotNull() & (F.col("__prev_updated_at") < F.col("updated_at")) & changed)
        .select(
            "symbol", "date", "updated_at",
            F.col("__prev_updated_at").alias("previous_updated_at"),
            F.col("__prev_close").alias("previous_close"),
            "close",
            F.col("__prev_volume").alias("previous_volume"),
            "volume",
        )
    )


def period_bars(bars: DataFrame) -> DataFrame:
    """Weekly (Monday to Sunday) and monthly bars of each symbol: period, start, the values and the number of daily bars.

    Missing values are passed over, so open is the first one present. Unfinished periods stay.
    """
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("start")) for p in ("week", "month")])
    dated = lambda c: F.when(F.col(c).isNotNull(), F.col("date"))
    return (bars.withColumn("p", F.explode(starts)).groupBy("symbol", "p.period", "p.start")
            .agg(F.min_by("open", dated("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", dated("close")).alias("close"), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars")))
