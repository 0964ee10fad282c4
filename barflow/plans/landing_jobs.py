"""Jobs over landed CSV files (``landing_lines``).

Every job reads ``<root>/landing_lines.parquet``.  Files are cleaned as
series keyed by ``(snapshot_date, ticker)`` and ordered by ``date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.operators import dataset, stats
from barflow.plans import features
from barflow.session import run_folder
from barflow.sources import landing, trusted
from barflow.sources.file_tables import replace_files
from barflow.sources.compaction import store_compacted
from barflow.sources.history import upsert_history
from barflow.sources.tables import read_table

SERIES = ("snapshot_date", "ticker")
ORDER = "date"


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """The stored landed lines, every version of every key."""
    return read_table(spark, root, "landing_lines")


def flatten_header(spark: SparkSession, root: str) -> DataFrame:
    """Field names and cell positions of each current file's header."""
    return landing.header_fields(landing_lines(spark, root))


def parse_landing_dates(spark: SparkSession, root: str) -> DataFrame:
    """The date text and strict date of every bar line of every landed version."""
    return landing.parse_dates(landing_lines(spark, root))


def landing_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Per object key: versions, the current one, its landing time and size, the first landing."""
    return landing.landing_catalog(landing_lines(spark, root))


def approx_distinct_landed_tickers(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct tickers per snapshot date, over every landed version."""
    return stats.approx_distinct(landing_lines(spark, root), "ticker", ["snapshot_date"], 0.01, "tickers_est")


def annotated(spark: SparkSession, root: str) -> DataFrame:
    """Current landed lines with header, parsed cells and per-file validity."""
    return landing.annotate_lines(landing_lines(spark, root))


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Typed bars of current files whose header starts with ``Price``; bad cells are NULL."""
    return landing.landed_bars(annotated(spark, root))


def file_status(spark: SparkSession, root: str) -> DataFrame:
    """Per current file: 200, or 500 with a reason, and its number of distinct bar lines."""
    return landing.file_status(annotated(spark, root)).select(
        "object_key", "version_id", "status_code", "reason", "bar_lines")


def _trusted_with_version(bars: DataFrame) -> DataFrame:
    # The version is constant within a series, so it rides along as an extra key.
    return features.trusted_features(bars.drop("object_key"), (*SERIES, "version_id"), ORDER)


def trusted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trusted feature rows of every valid current file (not written)."""
    return _trusted_with_version(landing.valid_bars(annotated(spark, root)))


def clean_lines_to_trusted(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Clean the current files among ``lines`` into the trusted table below ``out``.

    Returns the status of every file cleaned so far: 200, or 500 with a reason. Only the files in
    ``lines`` are replaced, so each day's files can be cleaned on their own; of a file that has turned
    invalid nothing stays. The annotated lines feed both the features and the status, and the
    features are counted and written, so both are cached for the run.
    """
    ann = landing.annotate_lines(lines).select(*landing.CLEANED).persist()
    rows = _trusted_with_version(landing.valid_bars(ann)).persist()
    try:
        counts = rows.groupBy("version_id").agg(F.count(F.lit(1)).alias("trusted_rows"))
        status = (landing.file_status(ann).join(counts, "version_id", "left")
                  .withColumn("trusted_rows", F.coalesce("trusted_rows", F.lit(0)))
                  .withColumn("landed_at", F.lit(None).cast("timestamp")))
        trusted.write_trusted_rows(rows, out, status)
        trusted.append_status(status, out)
    finally:
        rows.unpersist()
        ann.unpersist()
    return trusted.read_status(spark, out)


def run_landing_to_trusted(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Clean every current landed file of ``<root>/landing_lines.parquet`` into ``out``."""
    return clean_lines_to_trusted(spark, landing_lines(spark, root), out)


def landing_to_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaner into a fresh folder and return the trusted table as written."""
    out = run_folder(spark, "landing_to_trusted")
    run_landing_to_trusted(spark, root, out)
    return trusted.read_trusted_rows(spark, out).select(*trusted.TRUSTED_OUTPUT)


def quarantine_lines(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Store the offending lines of the current files among ``lines`` below ``out``, and return all stored ones.

    A file's entries are replaced whenever it comes again; once it is valid, it has none.
    """
    ann = landing.annotate_lines(lines).persist()
    try:
        valid = landing.file_status(ann).where(F.col("status_code") == 200).select(*SERIES)
        bad = landing.offending_lines(ann)
        replace_files(bad, out, valid, "line_no")
    finally:
        ann.unpersist()
    return spark.read.schema(bad.schema).parquet(out)


def landing_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The exact lines that make current landed files invalid, from a fresh quarantine table."""
    return quarantine_lines(spark, landing_lines(spark, root), run_folder(spark, "quarantine")).select(
        "object_key", "version_id", "line_no", "line", "reason")


def latest_trusted_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Trusted rows of each ticker's newest snapshot that has a valid current file."""
    ann = annotated(spark, root)
    latest = (landing.file_status(ann).where(F.col("status_code") == 200)
              .groupBy("ticker").agg(F.max("snapshot_date").alias("snapshot_date")))
    newest = landing.valid_bars(ann).join(latest, ["ticker", "snapshot_date"], "left_semi")
    return _trusted_with_version(newest).select(
        "ticker", "snapshot_date", *[c for c in trusted.TRUSTED_OUTPUT if c not in SERIES])


def landing_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """One bar history per ticker from all valid current files; the newest snapshot wins."""
    return upsert_history(spark, landing.valid_bars(annotated(spark, root)), run_folder(spark, "bar_history"))


def snapshot_compaction(spark: SparkSession, root: str) -> DataFrame:
    """All valid current snapshots, stored once per stretch of run dates over which a bar kept its values."""
    return store_compacted(landing.annotate_lines(landing_lines(spark, root)), run_folder(spark, "compacted"))


def snapshot_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose close or volume changed between consecutive valid snapshots of a ticker.

    Each bar is compared with the same date in the ticker's previous snapshot
    that held it (a window over (ticker, date) ordered by snapshot date, one
    shuffle of the bars).  It is a revision only when that snapshot is the
    ticker's previous valid snapshot, which comes from the small per-file
    table; dates missing from either file give no row.
    """
    ann = annotated(spark, root)
    files = landing.file_status(ann).where(F.col("status_code") == 200).select(*SERIES)
    w_files = Window.partitionBy("ticker").orderBy("snapshot_date")
    pairs = files.withColumn("previous_snapshot_date", F.lag("snapshot_date").over(w_files)).where(
        F.col("previous_snapshot_date").isNotNull())
    w = Window.partitionBy("ticker", "date").orderBy("snapshot_date")
    bars = landing.valid_bars(ann).select(*SERIES, "date", "close", "volume").withColumns({
        "__held_in": F.lag("snapshot_date").over(w),
        "previous_close": F.lag("close").over(w),
        "previous_volume": F.lag("volume").over(w),
    })
    joined = bars.join(pairs, list(SERIES)).where(F.col("__held_in") == F.col("previous_snapshot_date"))
    changed = ~F.col("close").eqNullSafe(F.col("previous_close")) | ~F.col("volume").eqNullSafe(F.col("previous_volume"))
    return joined.where(changed).select("ticker", "snapshot_date", "previous_snapshot_date", "date",
                                        "previous_close", "close", "previous_volume", "volume")


def training_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Scaled 15-step samples with next-bar close labels and an 80/20 split, per current valid file."""
    bars = landing.valid_bars(annotated(spark, root)).drop("object_key", "version_id")
    rows = features.model_rows(bars, SERIES, ORDER)
    return dataset.model_samples(rows, SERIES, ORDER, 15, 0.8, "all")


def series_exploration(spark: SparkSession, root: str) -> DataFrame:
    """Per current valid file: close quartiles, IQR fences, outlier count and log-return shape."""
    bars = landing.valid_bars(annotated(spark, root)).drop("object_key", "version_id")
    explored = features.exploration_features(bars, SERIES, ORDER)
    whole = Window.partitionBy(*SERIES)
    q = F.percentile("close", F.array(F.lit(0.25), F.lit(0.75))).over(whole)
    df = explored.withColumn("__q", q)
    q1, q3 = F.col("__q")[0], F.col("__q")[1]
    iqr = q3 - q1
    outside = (F.col("close") < q1 - 1.5 * iqr) | (F.col("close") > q3 + 1.5 * iqr)
    agg = df.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("bars"), F.first(q1, True).alias("q1"), F.first(q3, True).alias("q3"),
        F.count_if(F.coalesce(outside, F.lit(False))).alias("outliers"),
        F.count("log_ret").alias("__n"), F.var_pop("log_ret").alias("__v"),
        F.skewness("log_ret").alias("__sk"), F.kurtosis("log_ret").alias("__ku"))
    ok = (F.col("__n") >= 2) & (F.col("__v") > 0)
    iqr_c = F.col("q3") - F.col("q1")
    return agg.select(
        *SERIES, "bars", "q1", "q3", iqr_c.alias("iqr"), (F.col("q1") - 1.5 * iqr_c).alias("lower_fence"),
        (F.col("q3") + 1.5 * iqr_c).alias("upper_fence"), "outliers",
        F.when(ok, F.col("__sk")).alias("ret_skewness"), F.when(ok, F.col("__ku")).alias("ret_kurtosis"),
        F.when(ok, F.col("__ku") > 0).alias("fat_tailed"))
