"""Risk measures that compare the series of a market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def risk_profile(returns: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Per series: returns, volatility, beta, max_drawdown, peak_date and trough_date.

    Needs ``close`` and ``log_ret``. The market's return of a date is the plain mean over all series,
    and beta compares a series with it on the dates where the series has a return. The greatest fall
    counts from the highest close so far; of equal falls the earliest counts, of equal peaks the latest.
    """
    so_far = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(F.when(F.col("close").isNotNull(), F.struct("close", F.col(order).alias("at")))).over(so_far)
    fall = F.when(F.col("peak.close") > 0, 1 - F.col("close") / F.col("peak.close"))
    bars = returns.select(key, order, "close", "log_ret").withColumn("peak", peak).withColumn("fall", fall)
    market = returns.groupBy(order).agg(F.avg("log_ret").alias("market"))  # one row a trading day
    together = F.when(F.col("log_ret").isNotNull(), F.col("market"))
    deepest = F.max(F.when(F.col("fall").isNotNull(), F.struct("fall", (-F.unix_date(order)).alias("early"), "peak.at", order)))
    found = bars.join(market, order).groupBy(key).agg(
        F.count("log_ret").alias("returns"), F.stddev_samp("log_ret").alias("volatility"),
        F.covar_pop("log_ret", together).alias("both"), F.var_pop(together).alias("alone"),
        (F.min(together) < F.max(together)).alias("varies"), deepest.alias("deepest"))
    fell = F.col("deepest.fall") > 0
    return found.select(
        key, "returns", "volatility", F.when(F.col("varies"), F.try_divide("both", "alone")).alias("beta"),
        F.col("deepest.fall").alias("max_drawdown"), F.when(fell, F.col("deepest.at")).alias("peak_date"),
        F.when(fell, F.col(f"deepest.{order}")).alias("trough_date"))
