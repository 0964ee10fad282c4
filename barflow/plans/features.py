"""Feature pipelines over bar series.

* ``feature_frame``      every bar with the 14 trusted features (nothing dropped);
* ``trusted_features``   bars whose 14 features are all present (infinities kept);
* ``exploration_features`` bars plus log return and 21-bar volatility;
* ``model_rows``         bars kept for model samples: prices and features present and finite.

All of them run over one exchange on the series keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators import indicators as ind
from barflow.operators.cleaning import FEATURES, all_finite, all_present
from barflow.operators.smoothing import smoothed_closes

SPANS = (5, 15, 30)
RSI_PERIOD = 14


def feature_frame(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date",
                  extra: Sequence[str] = ()) -> DataFrame:
    """Every bar with the 14 features; missing values and infinities kept.

    ``extra`` names bar columns to keep besides keys, order and the features.
    All passes share one exchange on the series keys and one sort; moving averages
    and RSI are then taken series by series.
    """
    keys = list(keys)
    w = ind.series_window(keys, order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = bars.select(*keys, order, "close", "volume", *extra).withColumns({
        "__rn": F.row_number().over(w),
        "__fc": F.last("close", True).over(run),
        "__fv": F.last("volume", True).over(run),
    })
    df = df.withColumns({
        "variation_pct": ind.fractional_change(F.col("__fc"), F.lag("__fc").over(w)),
        "vol_variation_pct": ind.fractional_change(F.col("__fv"), F.lag("__fv").over(w)),
        "vol_variation_pct_10": ind.fractional_change(F.col("__fv"), F.lag("__fv", 10).over(w)),
    }).drop("__fc", "__fv")
    df = smoothed_closes(df, keys, "__rn", SPANS, RSI_PERIOD)
    return ind.calendar_features(df, order).select(*keys, order, *FEATURES, *extra)


def trusted_features(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Bars whose 14 features are all present; infinities stay."""
    return feature_frame(bars, keys, order).where(all_present(FEATURES))


def model_rows(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Rows kept for model samples: open, high, low and the 14 features present, none infinite.

    Features are computed over all bars before any row is dropped.
    """
    df = feature_frame(bars, keys, order, extra=("open", "high", "low"))
    return df.where(all_present(("open", "high", "low")) & all_finite(FEATURES)).drop("open", "high", "low")


def exploration_features(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Every bar with its log return and 21-bar rolling volatility; nothing dropped."""
    df = ind.log_return(bars, "close", "log_ret", keys, order)
    return ind.rolling_volatility(df, "log_ret", 21, "volatility", keys, order)
