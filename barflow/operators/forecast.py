"""Forecasts of the next close from the last bars of each series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.cleaning import FEATURES
from barflow.operators.dataset import minmax_scale
from barflow.session import run_folder

PENALTY = 1e-4


def forecast_windows(rows: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date", size: int = 15,
                     train_fraction: float = 0.8) -> DataFrame:
    """Every run of ``size`` scaled rows (``x``, oldest first) with the change of the scaled close after it.

    ``change`` is NULL after the newest row. The scaler sees only rows that training samples touch;
    ``low`` and ``high`` are its bounds of close. ``order`` belongs to the last row of the window.
    """
    w, whole = Window.partitionBy(*keys).orderBy(order), Window.partitionBy(*keys)
    counted = rows.withColumns({"row": F.row_number().over(w), "n": F.count(F.lit(1)).over(whole)})
    n_train = F.floor(F.greatest(F.col("n") - size, F.lit(0)) * F.lit(train_fraction))
    fitted = F.col("row") <= n_train + size
    bounds = {"low": F.min(F.when(fitted, F.col("close"))).over(whole), "high": F.max(F.when(fitted, F.col("close"))).over(whole)}
    scaled = minmax_scale(counted.withColumns(bounds), FEATURES, keys, fitted)
    return (scaled.withColumns({"x": F.flatten(F.collect_list(F.array(*FEATURES)).over(w.rowsBetween(1 - size, 0))),
                                "change": F.lead("close").over(w) - F.col("close")})
            .where(F.col("row") >= size)
            .select(*keys, order, "x", "close", "change", "low", "high", (F.col("row") - size < n_train).alias("train")))


def close_forecast(rows: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date", size: int = 15,
                   train_fraction: float = 0.8, penalty: float = PENALTY) -> DataFrame:
    """Per series the next scaled close that a linear model expects, and how far to trust it.

    One ridge regression learns from the earlier samples of all series how the scaled close changes
    after ``size`` rows; it is fitted in one pass, and only sums of products reach the driver.
    ``error`` is the root mean square error on the later samples, ``last_close_error`` that of
    expecting no change; a forecast is worth using where the first is smaller. ``next_price`` is the
    forecast in money. Series shorter than ``size`` have no row; without any training sample there
    are no rows at all. The rows are stored first, as fitting and forecasting both read them.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "forecast-rows")
    rows.select(*keys, order, *FEATURES).write.parquet(folder)
    windows = forecast_windows(spark.read.parquet(folder), keys, order, size, train_fraction).withColumn("features", array_to_vector("x"))
    samples = windows.where(F.col("train") & F.col("change").isNotNull()).select("features", "change")
    newest = F.max(F.when(F.col("change").isNull(), F.struct(order, "close", "expected", "low", "high")))
    tested = ~F.col("train") & F.col("change").isNotNull()
    if samples.isEmpty():
        found = windows.limit(0).withColumn("expected", F.lit(0.0))
    else:
        model = LinearRegression(labelCol="change", predictionCol="expected", solver="normal", regParam=penalty).fit(samples)
        found = model.transform(windows)
    error = lambda miss: F.sqrt(F.avg(F.when(tested, miss * miss)))
    scored = found.groupBy(*keys).agg(
        newest.alias("newest"), F.count_if(tested).alias("test_samples"),
        error(F.col("change") - F.col("expected")).alias("error"), error(F.col("change")).alias("last_close_error"))
    next_close = F.col("newest.close") + F.col("newest.expected")
    return scored.select(
        *keys, F.col(f"newest.{order}").alias(order), F.col("newest.close").alias("last_close"), next_close.alias("next_close"),
        (F.col("newest.low") + next_close * (F.col("newest.high") - F.col("newest.low"))).alias("next_price"),
        "test_samples", "error", "last_close_error")
