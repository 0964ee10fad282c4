"""Row selection and projection over feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The 14 trusted features, in the order the trusted table and model samples use (close first).
FEATURES = (
    "close", "variation_pct", "sma_5", "sma_15", "sma_30", "ema_5", "ema_15", "ema_30",
    "rsi", "volume", "vol_variation_pct", "vol_variation_pct_10", "day_of_week_num", "month_num",
)


def all_present(cols: Sequence[str]):
    """True when none of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def all_finite(cols: Sequence[str]):
    """True when every column in ``cols`` is present, not NaN and not ±infinity."""
    cond = F.lit(True)
    for c in cols:
        v = F.col(c).cast("double")
        cond = cond & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return cond


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with every listed column present; infinities stay."""
    return df.where(all_present(cols))


def drop_non_finite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with every listed column present and finite (±infinity counts as missing)."""
    return df.where(all_finite(cols))


def feature_target_split(df: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date",
                         target: str = "close") -> DataFrame:
    """The 14 features as one double vector (target included) and the target."""
    return df.select(*keys, order,
                     F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
                     F.col(target).cast("double").alias("target"))


def series_head(df: DataFrame, n: int, keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """The first ``n`` rows of each series with their 0-based ``position``."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("position", (F.row_number().over(w) - 1).cast("int")).where(F.col("position") < n)


def price_volume_series(df: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Close and volume by date: the data behind a price and volume chart."""
    return df.select(*keys, order, "close", "volume")
