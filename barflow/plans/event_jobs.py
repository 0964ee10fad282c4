"""Jobs over the store's object-created notifications (``arrival_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.sources import events
from barflow.sources.tables import read_table


def arrival_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored notification deliveries."""
    return read_table(spark, root, "arrival_events")


def arrival_objects(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every delivery: bucket, decoded key, version, size and event time."""
    return events.arrival_records(arrival_events(spark, root)).select(
        "delivery_id", "message_id", "record_no", "bucket", "object_key", "version_id", "size", "event_time")


def landing_filter(spark: SparkSession, root: str) -> DataFrame:
    """Records of every delivery that name a landing CSV object."""
    return events.landing_records(arrival_events(spark, root)).select("delivery_id", "record_no", "object_key")


def arrival_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per message: its first delivery, the number of deliveries and whether it parses."""
    return events.dedup_deliveries(arrival_events(spark, root))


def trusted_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each notified landing CSV key with the key of its trusted Parquet output."""
    return events.trusted_keys(arrival_events(spark, root))
