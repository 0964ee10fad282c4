"""Moving averages and RSI of closes, one series at a time.

An exponential average depends on its own last value, and a sliding window adds its rows up anew for every
bar: as window functions, both cost far more than the rest of the features. So Spark groups the bars by
series, and NumPy and pandas smooth the closes of each. A task holds one series at a time: the daily bars
of one symbol or landed file, some thousand rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType


def smoothed_closes(bars: DataFrame, keys: Sequence[str], row: str, spans: Sequence[int], period: int) -> DataFrame:
    """Add ``sma_<span>``, ``ema_<span>`` and ``rsi`` of ``close``, by the rules of the same functions in ``indicators``.

    ``row`` numbers the bars of a series from 1; that column is dropped.
    """
    def smooth(series: pa.Table) -> pa.Table:
        if (np.diff(series[row].to_numpy()) < 0).any():
            series = series.sort_by(row)
        series = series.drop_columns(row)
        close = series["close"].to_pandas().astype("float64")
        values, n = close.to_numpy(), len(close)
        for span in spans:
            mean = np.full(n, np.nan)
            if n >= span:
                mean[span - 1:] = np.lib.stride_tricks.sliding_window_view(values, span).mean(axis=1)
            series = series.append_column(f"sma_{span}", pa.array(mean, mask=np.isnan(mean)))
        unseen = np.logical_and.accumulate(np.isnan(values))
        for span in spans:
            series = series.append_column(f"ema_{span}", pa.array(close.ewm(span=span, adjust=False).mean().to_numpy(), mask=unseen))

        change = close.diff().fillna(0.0)
        gain, loss = (side.clip(lower=0.0).ewm(alpha=1 / period, adjust=False).mean().to_numpy() for side in (change, -change))
        # A bar that doesn't move keeps the last RSI: both averages shrink alike, in the end to nothing.
        moved = np.maximum.accumulate(np.where(change != 0, np.arange(n), -1))
        with np.errstate(invalid="ignore"):
            rsi = 100.0 - 100.0 * (loss / (gain + loss))
        return series.append_column("rsi", pa.array(rsi[moved], mask=moved < 0))

    kept = [field for field in bars.schema.fields if field.name != row]
    names = [*[f"sma_{span}" for span in spans], *[f"ema_{span}" for span in spans], "rsi"]
    return bars.groupBy(*keys).applyInArrow(smooth, StructType(kept + [StructField(name, DoubleType()) for name in names]))
