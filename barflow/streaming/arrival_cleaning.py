"""Event-driven cleaner: object-created notifications trigger cleaning of the version they name.

Notifications stream in; malformed payloads are counted per batch and
skipped.  Each record for a landing CSV key names a version (hexadecimal
``versionId``).  Versions already recorded are not cleaned again, so
redeliveries and repeated records trigger once.  Triggered versions are looked
up in the landed lines of the run dates that their keys name (a semi-join with
the batch's few keys and versions, which are broadcast), cleaned one file each, and recorded in the versioned
trusted sink, where the newest landed triggered version of a key provides its
trusted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.keys import landing_date
from barflow.session import run_folder
from barflow.sources import events
from barflow.sources.tables import read_table
from barflow.streaming.common import clean_versions, earlier_status, read_status, table_stream


def start(spark: SparkSession, source_root: str, lines: DataFrame, out_root: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Start the event-driven cleaner over ``<source_root>/arrival_events.parquet``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.agg(F.count_if(~events.payload_ok()).alias("malformed"), F.count(F.lit(1)).alias("deliveries"))
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{out_root}/deliveries"))
        triggered = events.landing_records(batch).select("object_key", "version_id").distinct()
        dates = {r.day for r in triggered.select(landing_date("object_key").alias("day")).distinct().collect()}
        done = earlier_status(spark, out_root, batch_id, dates | {None}).select("object_key", "version_id")
        triggered = triggered.join(
            done, (triggered.object_key == done.object_key) & triggered.version_id.eqNullSafe(done.version_id),
            "left_anti")
        nearby = lines.where(F.col("snapshot_date").isin([day for day in dates if day]) | F.col("snapshot_date").isNull())
        picked = nearby.join(F.broadcast(triggered), ["object_key", "version_id"], "left_semi")
        clean_versions(spark, picked, out_root, batch_id, triggered)

    writer = (table_stream(spark, source_root, "arrival_events").writeStream
              .foreachBatch(process).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per triggered (object_key, version_id): status code and trusted row count."""
    status = read_status(spark, out_root)
    if status is None:
        return spark.createDataFrame([], "object_key string, version_id bigint, status_code int, trusted_rows bigint")
    return status.select("object_key", "version_id", "status_code", "trusted_rows")


def arrival_triggered_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Drain the notifications through the event-driven cleaner and return one outcome per version."""
    base = run_folder(spark, "arrival_cleaning")
    lines = read_table(spark, root, "landing_lines")
    start(spark, root, lines, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return read_outcomes(spark, f"{base}/out")
