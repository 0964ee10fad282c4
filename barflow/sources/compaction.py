"""Landed snapshots stored once.

Each landed file repeats nearly all bars of the one before. The compacted table keeps a bar once for
each unbroken stretch of its ticker's run dates over which it had the same values, so its size grows
with new and revised bars instead of with files, and any snapshot can still be restored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.sources.landing import SERIES, file_status, valid_bars

VALUES = ("open", "high", "low", "close", "volume")


def compact_snapshots(bars: DataFrame, files: DataFrame) -> DataFrame:
    """ticker, date, valid_from, valid_to, snapshots (run dates in the stretch) and the values.

    files has one row (snapshot_date, ticker) for each run that counts, also of one without bars:
    it ends the stretches of all bars of its ticker. Missing values equal missing ones.
    """
    runs = files.select(*SERIES, F.row_number().over(Window.partitionBy("ticker").orderBy("snapshot_date")).alias("run"))
    bar = Window.partitionBy("ticker", "date").orderBy("run")
    values = F.struct(*VALUES)
    starts = ~(F.lag("run").over(bar) + 1).eqNullSafe(F.col("run")) | ~F.lag(values).over(bar).eqNullSafe(values)
    stretches = (bars.join(runs, list(SERIES)).withColumn("starts", starts.cast("int"))
                 .withColumn("stretch", F.sum("starts").over(bar.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return stretches.groupBy("ticker", "date", "stretch").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"), F.count(F.lit(1)).alias("snapshots"),
        *[F.first(v).alias(v) for v in VALUES]).drop("stretch")


def store_compacted(annotated: DataFrame, path: str) -> DataFrame:
    """Compact the valid files among annotated lines into a new table at path, and return it."""
    kept = annotated.persist()
    try:
        files = file_status(kept).where(F.col("status_code") == 200)
        compacted = compact_snapshots(valid_bars(kept), files)
        compacted.write.parquet(path)
    finally:
        kept.unpersist()
    return annotated.sparkSession.read.schema(compacted.schema).parquet(path)


def restore_snapshot(compacted: DataFrame, run_date: dt.date) -> DataFrame:
    """The bars of all valid files of a run date: ticker, date and the values.

    A ticker without a valid file that day may give those bars that its files before and after both hold.
    """
    held = (F.col("valid_from") <= F.lit(run_date)) & (F.col("valid_to") >= F.lit(run_date))
    return compacted.where(held).select("ticker", "date", *VALUES)
