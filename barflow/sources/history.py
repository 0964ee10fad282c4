"""A stored bar history per ticker, brought up to date as new snapshots land.

The table lies in two folders, ``a`` and ``b``.  A merge reads the newest complete one and writes
the other, which counts only once its ``_SUCCESS`` file is there.  So a merge that fails leaves the
history as it was, and running it again gives the same result.  A landed snapshot holds ten years of
bars, nearly all of which change their source, so rewriting the table costs no more than the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.session import modified_at

BARS = ("open", "high", "low", "close", "volume")
HISTORY_SCHEMA = ("ticker string, date date, open double, high double, low double, close double, volume bigint, "
                  "source_snapshot_date date")


def merge_history(history: DataFrame | None, new_bars: DataFrame) -> DataFrame:
    """Upsert bars into a (ticker, date) history: the greatest snapshot_date wins, values as a whole.

    Missing values of the winner stay missing; an older snapshot never fills them.  Bars of a
    snapshot date that the history already holds replace it, since a file landed again is newer.
    """
    both = new_bars.select("ticker", "date", *BARS, F.col("snapshot_date").alias("source_snapshot_date"), F.lit(1).alias("new"))
    if history is not None:
        both = history.withColumn("new", F.lit(0)).unionByName(both)
    best = both.groupBy("ticker", "date").agg(F.max(F.struct("source_snapshot_date", "new", *BARS)).alias("best"))
    return best.select("ticker", "date", *[f"best.{c}" for c in BARS], "best.source_snapshot_date")


def _complete(spark: SparkSession, table: str) -> list[str]:
    """The table's complete folders, the newest first."""
    written = {f"{table}/{name}": modified_at(spark, f"{table}/{name}/_SUCCESS") for name in "ab"}
    return sorted((f for f, t in written.items() if t is not None), key=written.get, reverse=True)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The history as the last complete merge left it."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(_complete(spark, table)[0])


def upsert_history(spark: SparkSession, new_bars: DataFrame, table: str) -> DataFrame:
    """Merge the bars of landed snapshots into the history stored at ``table``, and return it."""
    current = _complete(spark, table)[:1]
    history = read_history(spark, table) if current else None
    target = f"{table}/b" if current == [f"{table}/a"] else f"{table}/a"
    merge_history(history, new_bars).write.mode("overwrite").parquet(target)
    return read_history(spark, table)
