"""Object-created notifications delivered at least once by the store's queue.

Payloads are JSON text holding a ``Records`` array.  Truncated or otherwise
malformed payloads yield no records; they never fail a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.keys import decode_key, hex_to_bigint, is_landing_csv, trusted_key

RECORD_SCHEMA = (
    "struct<Records: array<struct<eventTime: string, eventName: string, "
    "s3: struct<bucket: struct<name: string>, object: struct<key: string, size: bigint, "
    "eTag: string, versionId: string, sequencer: string>>>>>"
)


def payload_ok(col: str = "payload"):
    """True when the payload is one JSON value and nothing else.

    Inside brackets, text after the value makes the array invalid or longer.
    """
    array = F.concat(F.lit("["), F.col(col), F.lit("]"))
    return F.coalesce(F.try_parse_json(array).isNotNull() & (F.json_array_length(array) == 1), F.lit(False))


def arrival_records(events: DataFrame) -> DataFrame:
    """One row per record of every delivery (redeliveries included).

    Columns: delivery_id, message_id, received_at, record_no, bucket, object_key
    (URL-decoded), version_id (hexadecimal versionId as bigint), size, event_time.
    """
    parsed = events.where(payload_ok()).select(
        "delivery_id", "message_id", "received_at", F.from_json("payload", RECORD_SCHEMA).alias("__j"))
    recs = parsed.select("delivery_id", "message_id", "received_at",
                         F.posexplode("__j.Records").alias("record_no", "__r"))
    return recs.select(
        "delivery_id", "message_id", "received_at", F.col("record_no").cast("int").alias("record_no"),
        F.col("__r.s3.bucket.name").alias("bucket"),
        decode_key(F.col("__r.s3.object.key")).alias("object_key"),
        hex_to_bigint(F.col("__r.s3.object.versionId")).alias("version_id"),
        F.col("__r.s3.object.size").alias("size"),
        F.col("__r.eventTime").try_cast("timestamp").alias("event_time"),
    )


def landing_records(events: DataFrame) -> DataFrame:
    """Records whose decoded key starts with ``landing/`` and ends with ``.csv``."""
    return arrival_records(events).where(is_landing_csv("object_key"))


def trusted_keys(events: DataFrame) -> DataFrame:
    """Each distinct notified landing CSV key with its trusted Parquet key."""
    keys = landing_records(events).select("object_key").distinct()
    return keys.withColumn("trusted_key", trusted_key("object_key"))


def dedup_deliveries(events: DataFrame) -> DataFrame:
    """One row per message: its first delivery (earliest, then smaller id) and delivery count."""
    agg = events.groupBy("message_id").agg(
        F.min(F.struct("received_at", "delivery_id", payload_ok().alias("ok"))).alias("__f"),
        F.count(F.lit(1)).alias("deliveries"))
    return agg.select("message_id", F.col("__f.delivery_id").alias("delivery_id"),
                      F.col("__f.received_at").alias("first_received_at"), "deliveries",
                      F.col("__f.ok").alias("payload_ok"))
