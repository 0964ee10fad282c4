"""Streaming upsert of vendor prints into a current-bars table keyed by (symbol, date).

Prints arrive in any order and possibly more than once.  Each micro-batch:

1. reduces its prints to the latest per (symbol, date), NaN prices as NULL;
2. reads only the month partitions of the current table that the batch
   touches, and keeps per key the print with the later ``updated_at``;
3. writes the merged partitions to a new staging folder below the batch's own,
   then replaces those month partitions of the table with dynamic partition
   overwrite (copy-on-write by calendar month: late revisions reach back
   weeks, so a batch touches a few months, and a month of daily bars for all
   symbols is a file-sized unit).

Staging first means the table is never read and overwritten by the same job.
A replayed batch is merged again, together with what its earlier tries staged:
if a failure left the table without some of its months, they come back, and
bars that later batches made newer stay. Since the latest print always wins,
the effect is exactly once; repeated prints change nothing and late prints only
win when they are newer.  A stream deletes what it staged for a batch once the next
one is published; after a restart, the last staged batch of the run before remains.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from barflow.session import exists, remove, run_folder
from barflow.sources.vendor import BAR_COLUMNS, PRICE_COLUMNS, nan_to_null
from barflow.streaming.common import table_stream

OUTPUT = ("symbol", "date", "open", "high", "low", "close", "volume", "updated_at")
TABLE_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", LongType()),
    StructField("updated_at", TimestampType()),
    StructField("date", DateType()),
    StructField("month", DateType()),
])


def _latest(df: DataFrame) -> DataFrame:
    best = df.groupBy("symbol", "date").agg(F.max(F.struct("updated_at", *BAR_COLUMNS)).alias("__l"))
    return best.select("symbol", "date", *[F.col(f"__l.{c}").alias(c) for c in BAR_COLUMNS],
                       F.col("__l.updated_at").alias("updated_at"))


def latest_prints(prints: DataFrame) -> DataFrame:
    """The latest print per (symbol, date), NaN prices as NULL."""
    clean = prints.select("symbol", "date", "updated_at",
                          *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "volume")
    return _latest(clean)


def _stored(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{table_root}/current")


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The current-bars table."""
    return _stored(spark, table_root).select(*OUTPUT)


def merge_batch(spark: SparkSession, prints: DataFrame, table_root: str, batch_id: int) -> str:
    """Upsert one batch of prints into the current-bars table below ``table_root``; return its staging folder."""
    incoming = latest_prints(prints).withColumn("month", F.trunc("date", "month"))
    months = [r.month for r in incoming.select("month").distinct().collect()]  # bounded by the calendar
    earlier_tries = f"{table_root}/staging/batch_id={batch_id}"
    merged = incoming.drop("month")
    for stored in (f"{table_root}/current", earlier_tries):
        if exists(spark, stored):
            kept = spark.read.schema(TABLE_SCHEMA).parquet(stored).where(F.col("month").isin(months))
            merged = merged.unionByName(kept.select(*OUTPUT))
    staging = f"{earlier_tries}/try={uuid.uuid4().hex}"
    _latest(merged).withColumn("month", F.trunc("date", "month")).select(*[f.name for f in TABLE_SCHEMA.fields]).write.parquet(staging)
    (spark.read.schema(TABLE_SCHEMA).parquet(staging)
     .hint("rebalance", F.col("month")).sortWithinPartitions("month", "symbol", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(f"{table_root}/current"))
    return staging


def start(spark: SparkSession, source_root: str, table_root: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream from ``<source_root>/daily_prices.parquet`` into ``table_root``."""

    staged: list[str] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        staged.append(merge_batch(spark, batch, table_root, batch_id))
        while len(staged) > 1:  # batches before this one are committed and never come again
            remove(spark, staged.pop(0))

    writer = (table_stream(spark, source_root, "daily_prices").writeStream
              .foreachBatch(upsert).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def price_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Drain the vendor prints through the upsert stream and return the resulting current bars."""
    base = run_folder(spark, "price_upsert")
    start(spark, root, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return read_current(spark, f"{base}/table")
