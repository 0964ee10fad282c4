"""Jobs over extraction requests and the vendor history they draw from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions.keys import EXCHANGE_SUFFIX, landing_key
from barflow.plans.landing_jobs import annotated, clean_lines_to_trusted
from barflow.session import run_folder
from barflow.sources import extraction, landing, trusted
from barflow.sources.events import arrival_records
from barflow.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "extraction_requests"), read_table(spark, root, "daily_prices")


def _status(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    requests, prices = _inputs(spark, root)
    snap = extraction.history_snapshot(requests, prices)
    return snap, extraction.snapshot_status(requests, snap)


def history_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each request's ten years of bars as the vendor had published them when the request ran."""
    requests, prices = _inputs(spark, root)
    return extraction.history_snapshot(requests, prices).select(
        "request_id", "symbol", "date", "open", "high", "low", "close", "volume", "updated_at")


def snapshot_status(spark: SparkSession, root: str) -> DataFrame:
    """Per request: the snapshot's row count and 200, or 404 when the vendor had no rows."""
    return _status(spark, root)[1].select("request_id", "status_code", "row_count")


def landing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Landing object key of each request: run-date folder and file name from the symbol."""
    requests = read_table(spark, root, "extraction_requests")
    return requests.select("request_id", landing_key("symbol", "as_of").alias("object_key"))


def run_daily_extraction(spark: SparkSession, root: str, landing_root: str) -> DataFrame:
    """Snapshot every request, write one landing file per successful object key, return the statuses.

    The snapshots are stored first, since the files, their owners and the statuses all need them.
    """
    requests, prices = _inputs(spark, root)
    snap = extraction.history_snapshot(requests, prices)
    folder = run_folder(spark, "snapshots")
    snap.write.parquet(folder)
    snap = spark.read.schema(snap.schema).parquet(folder)
    status = extraction.snapshot_status(requests, snap)
    winners = extraction.landing_winners(status)
    extraction.write_landing_files(extraction.landing_file_lines(snap, winners, status), landing_root)
    return status.select("request_id", "symbol", "as_of", "status_code", "row_count",
                         F.when(F.col("status_code") == 200, F.col("object_key")).alias("object_key"))


def daily_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Run the scheduled extraction into a fresh folder: statuses per request, one file per key."""
    return run_daily_extraction(spark, root, run_folder(spark, "landing"))


def write_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the files into a fresh folder and return them read back, one row per line."""
    out = run_folder(spark, "landing")
    run_daily_extraction(spark, root, out)
    return extraction.read_landing_files(spark, out)


def request_outcomes_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: requests, successes, empty downloads and distinct symbols."""
    status = _status(spark, root)[1]
    return status.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") == 200).alias("ok"),
        F.count_if(F.col("status_code") == 404).alias("not_found"),
        F.count_distinct("symbol").alias("symbols"))


def extraction_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Keys expected from successful requests but never landed, and landings nobody requested."""
    status = _status(spark, root)[1]
    expected = status.where(F.col("status_code") == 200).select("object_key").distinct().withColumn(
        "in_requests", F.lit(True))
    landed = read_table(spark, root, "landing_lines").select("object_key").distinct().withColumn(
        "in_landing", F.lit(True))
    both = expected.join(landed, "object_key", "full_outer")
    return both.select("object_key", F.coalesce("in_requests", F.lit(False)).alias("in_requests"),
                       F.coalesce("in_landing", F.lit(False)).alias("in_landing")).where(
        ~(F.col("in_requests") & F.col("in_landing")))


def stale_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, its newest run date with a valid landed file and how many scheduled runs came later.

    A ticker without any valid file has a null date, and all its runs count. Retries of a run date count once.
    """
    status = landing.file_status(annotated(spark, root))
    newest = status.groupBy("ticker").agg(
        F.max(F.when(F.col("status_code") == 200, F.col("snapshot_date"))).alias("newest_valid_date"))
    runs = read_table(spark, root, "extraction_requests").select(
        F.replace("symbol", F.lit(EXCHANGE_SUFFIX), F.lit("")).alias("ticker"), "as_of").distinct()
    later = F.coalesce(F.col("as_of") > F.col("newest_valid_date"), F.col("as_of").isNotNull())
    return (newest.join(runs, "ticker", "full_outer").groupBy("ticker", "newest_valid_date")
            .agg(F.count_if(later).alias("runs_since")))


def trace_landings(versions: DataFrame, requests: DataFrame, events: DataFrame) -> DataFrame:
    """Per landed version: the request it answers, and how often and when the store announced it.

    versions has version_id, object_key and landed_at, one row each. Requests and versions of a key
    are put in one order by time, where each version takes the last request before it, so a key
    that is requested very often costs one sort and no pairs.
    """
    asked = requests.select(landing_key("symbol", "as_of").alias("object_key"), F.col("requested_at").alias("at"),
                            F.struct("requested_at", "request_id").alias("request"))
    landed = versions.select("object_key", F.col("landed_at").alias("at"), F.col("version_id").alias("landed"))
    in_time = Window.partitionBy("object_key").orderBy("at", F.col("request").isNull(), "request.request_id")
    answered = (asked.unionByName(landed, allowMissingColumns=True)
                .withColumn("request", F.last("request", True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
                .where(F.col("landed").isNotNull()))
    notices = (arrival_records(events).where(F.col("version_id").isNotNull())
               .groupBy("object_key", "version_id", "delivery_id").agg(F.min("received_at").alias("received_at"))
               .groupBy("object_key", F.col("version_id").alias("landed"))
               .agg(F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("notified_at")))
    return answered.join(notices, ["object_key", "landed"], "left").select(
        F.col("landed").alias("version_id"), "object_key", "request.request_id", "request.requested_at", F.col("at").alias("landed_at"),
        "notified_at", F.coalesce("deliveries", F.lit(0)).alias("deliveries"))


def landing_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every landed version with its request and notifications; 0 deliveries mean the notification never came."""
    versions = landing.version_summary(read_table(spark, root, "landing_lines"))
    return trace_landings(versions, read_table(spark, root, "extraction_requests"), read_table(spark, root, "arrival_events"))


def repair_landings(spark: SparkSession, root: str, landing_root: str, trusted_root: str) -> DataFrame:
    """Extract invalid and missing landed files anew, land them below landing_root and clean them into trusted_root.

    A file is missing if a successful request names it and no version of it ever landed. The last
    successful request of a key decides its bars, as the vendor knew them then. Returns object_key,
    cause, request_id, bars and trusted_rows; without a request, nothing is written and both are 0.
    Keys whose current file is valid are left alone, and so are the trusted rows of all other files.
    """
    requests, prices = _inputs(spark, root)
    checked = landing.file_status(annotated(spark, root)).select("object_key", "status_code")
    folder = run_folder(spark, "repair")
    checked.write.parquet(f"{folder}/status")  # every later step asks it
    checked = spark.read.schema("object_key string, status_code int").parquet(f"{folder}/status")
    invalid = checked.where(F.col("status_code") == 500).select("object_key", F.lit("invalid").alias("cause"))

    open_ = (requests.withColumn("object_key", landing_key("symbol", "as_of"))
             .join(checked.where(F.col("status_code") == 200), "object_key", "left_anti"))
    snap = extraction.history_snapshot(open_, prices)
    snap.write.parquet(f"{folder}/snapshots")
    snap = spark.read.schema(snap.schema).parquet(f"{folder}/snapshots")
    status = extraction.snapshot_status(open_, snap)
    winners = extraction.landing_winners(status)
    extraction.write_landing_files(extraction.landing_file_lines(snap, winners, status), landing_root)

    days = [r.as_of for r in status.where(F.col("status_code") == 200).select("as_of").distinct().collect()]
    if days:
        again = extraction.landed_lines(spark, landing_root, days).join(winners.select("object_key"), "object_key", "left_semi")
        cleaned = clean_lines_to_trusted(spark, again, trusted_root).select("object_key", "trusted_rows")
    else:
        cleaned = spark.createDataFrame([], "object_key string, trusted_rows long")
    return (invalid.join(winners, "object_key", "full_outer")
            .join(status.select("request_id", F.col("row_count").alias("bars")), "request_id", "left").join(cleaned, "object_key", "left")
            .select("object_key", F.coalesce("cause", F.lit("missing")).alias("cause"), "request_id", F.coalesce("bars", F.lit(0)).alias("bars"),
                    F.when(F.col("request_id").isNotNull(), F.col("trusted_rows")).otherwise(0).cast("long").alias("trusted_rows")))


def landing_repair(spark: SparkSession, root: str) -> DataFrame:
    """Close the holes that failed runs left, into fresh landing and trusted folders."""
    base = run_folder(spark, "landing_repair")
    return repair_landings(spark, root, f"{base}/landing", f"{base}/trusted")


def extraction_to_trusted(spark: SparkSession, root: str) -> DataFrame:
    """The daily chain end to end: extract snapshots, land CSV files, clean them into trusted rows.

    Landing files are written below a fresh run folder, read back as landed
    lines and cleaned exactly like files that arrive in the store.
    """
    base = run_folder(spark, "extraction_to_trusted")
    run_daily_extraction(spark, root, f"{base}/landing")
    clean_lines_to_trusted(spark, extraction.landed_lines(spark, f"{base}/landing"), f"{base}/trusted")
    return trusted.read_trusted_rows(spark, f"{base}/trusted").select(*trusted.TRUSTED_OUTPUT)
