"""Scheduled extraction: requests → ten-year vendor snapshots → landing CSV files.

A request names a symbol (matched exactly, case and spaces included) and a
run date ``as_of``.  Its snapshot holds, for each date with
``cutoff − 10 years < date ≤ cutoff`` (``cutoff = as_of − 1 day``), the print
with the latest ``updated_at`` not after ``requested_at``: the bars as the
vendor knew them when the request ran.

The request/print match is a range join.  It is expressed as an equi-join on
``(symbol, year)`` (each request is expanded to the ≤ 11 calendar years it
spans) plus the exact range filter, so a symbol requested many times is split
over many join keys instead of one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions.keys import LANDING_PREFIX, landing_key
from barflow.sources.vendor import BAR_COLUMNS, PRICE_COLUMNS, nan_to_null

HISTORY_MONTHS = 120
# Header lines of a landing CSV: field names, the vendor symbol per field, the index name.
LANDING_FIELDS = ("Close", "High", "Low", "Open", "Volume")
FIELD_ORDER = ("close", "high", "low", "open", "volume")


def request_windows(requests: DataFrame) -> DataFrame:
    """Requests with their snapshot bounds: ``start < date ≤ cutoff``."""
    cutoff = F.date_sub("as_of", 1)
    return requests.select("request_id", "requested_at", "symbol", "as_of",
                           cutoff.alias("cutoff"), F.add_months(cutoff, -HISTORY_MONTHS).alias("start"))


def history_snapshot(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per request and snapshot date with the print current at request time (NaN as NULL)."""
    req = request_windows(requests).withColumn(
        "__year", F.explode(F.sequence(F.year("start"), F.year("cutoff"))))
    px = prices.select("symbol", "date", "updated_at", *BAR_COLUMNS).withColumn("__year", F.year("date"))
    matched = req.join(px, ["symbol", "__year"]).where(
        (F.col("date") > F.col("start")) & (F.col("date") <= F.col("cutoff"))
        & (F.col("updated_at") <= F.col("requested_at")))
    latest = matched.groupBy("request_id", "symbol", "date").agg(
        F.max(F.struct("updated_at", *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "volume")).alias("__p"))
    return latest.select("request_id", "symbol", "date", *[F.col(f"__p.{c}").alias(c) for c in BAR_COLUMNS],
                         F.col("__p.updated_at").alias("updated_at"))


def snapshot_status(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per request: snapshot row count and 200, or 404 when it has no rows."""
    counts = snapshot.groupBy("request_id").agg(F.count(F.lit(1)).alias("row_count"))
    return (requests.select("request_id", "requested_at", "symbol", "as_of")
            .join(counts, "request_id", "left")
            .withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("bigint"))
            .withColumn("status_code", F.when(F.col("row_count") > 0, F.lit(200)).otherwise(F.lit(404)))
            .withColumn("object_key", landing_key("symbol", "as_of")))


def landing_winners(status: DataFrame) -> DataFrame:
    """Per object key, the successful request that owns the file: latest requested_at, then larger id."""
    ok = status.where(F.col("status_code") == 200)
    best = ok.groupBy("object_key").agg(F.max(F.struct("requested_at", "request_id")).alias("__w"))
    return best.select("object_key", F.col("__w.request_id").alias("request_id"))


def _cell(c: str):
    v = F.col(c)
    if c == "volume":
        return F.coalesce(v.cast("string"), F.lit(""))
    return F.coalesce(F.when(~F.isnan(v), v.cast("string")), F.lit(""))


def landing_file_lines(snapshot: DataFrame, winners: DataFrame, status: DataFrame) -> DataFrame:
    """Text lines of each landing file: three header lines, then one line per date ascending.

    Columns: object_key, line_no, line.  Missing values are empty cells;
    numbers are Spark's shortest round-trip text, so they read back exactly.
    """
    owners = winners.join(status.select("request_id", "symbol"), "request_id")
    header = owners.select("object_key", F.explode(F.array(
        F.struct(F.lit(0).alias("line_no"), F.lit("Price," + ",".join(LANDING_FIELDS)).alias("line")),
        F.struct(F.lit(1).alias("line_no"),
                 F.concat(F.lit("Ticker"), F.repeat(F.concat(F.lit(","), F.col("symbol")), 5)).alias("line")),
        F.struct(F.lit(2).alias("line_no"), F.lit("Date" + "," * len(LANDING_FIELDS)).alias("line")),
    )).alias("__h")).select("object_key", "__h.line_no", "__h.line")
    rows = snapshot.join(winners, "request_id")
    w = Window.partitionBy("object_key").orderBy("date")
    body = rows.select(
        "object_key", (F.row_number().over(w) + 2).cast("int").alias("line_no"),
        F.concat_ws(",", F.date_format("date", "yyyy-MM-dd"), *[_cell(c) for c in FIELD_ORDER]).alias("line"))
    return header.unionByName(body)


def _publish(spark: SparkSession, staged: str, root: str) -> None:
    """Move each staged file to its object key below ``root``, replacing the file of an earlier run."""
    gateway, conf = spark.sparkContext._gateway, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = gateway.jvm.org.apache.hadoop.fs
    replace = gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    replace[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    source = hadoop.Path(staged)
    system = source.getFileSystem(conf)
    files = hadoop.FileContext.getFileContext(system.getUri(), conf)
    system.mkdirs(hadoop.Path(f"{root}/{LANDING_PREFIX}"))
    found = system.listFiles(source, True)
    while found.hasNext():
        path = found.next().getPath()
        if path.getName().startswith("part-"):
            folder, name = (unquote(p.getName().partition("=")[2]) for p in (path.getParent().getParent(), path.getParent()))
            target = hadoop.Path(f"{root}/{LANDING_PREFIX}{folder}/{name}")
            system.mkdirs(target.getParent())
            files.rename(path, target, replace)
    system.delete(source, True)


def write_landing_files(lines: DataFrame, root: str) -> None:
    """Write each object key as one text file, ``<root>/landing/<dd-MM-yyyy>/<name>``.

    Executors write each file under a passing name and then put it in place, so a
    file is always whole: the new one, or that of an earlier run. A rerun replaces
    exactly the files it writes again. For stores that only Spark can reach,
    Spark's text writer stages the files and the driver moves them.
    """
    try:
        fs.FileSystem.from_uri(root)
    except (pa.ArrowException, OSError, ValueError):
        _write_staged(lines, root)
        return

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)
        key = file = None
        passing = f"{base}/_landing-{uuid.uuid4().hex}"
        files = 0

        def close() -> None:
            file.close()
            store.create_dir(f"{base}/{key}".rpartition("/")[0], recursive=True)
            store.move(passing, f"{base}/{key}")

        store.create_dir(base, recursive=True)
        for batch in batches:
            keys, text = batch.column("object_key").to_pylist(), batch.column("line").to_pylist()
            starts = [k for k, own in enumerate(keys) if k == 0 or own != keys[k - 1]]
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if keys[start] != key:
                    if file:
                        close()
                    key, file, files = keys[start], store.open_output_stream(passing), files + 1
                file.write("".join(f"{x}\n" for x in text[start:end]).encode())
        if file:
            close()
        yield pa.RecordBatch.from_pydict({"files": [files]})

    in_order = lines.repartition("object_key").sortWithinPartitions("object_key", "line_no").select("object_key", "line")
    in_order.mapInArrow(publish, "files long").agg(F.sum("files")).collect()


def _write_staged(lines: DataFrame, root: str) -> None:
    staged = f"{root}/_staged-{uuid.uuid4().hex}"
    parts = lines.select(
        F.regexp_extract("object_key", r"^landing/([^/]*)/", 1).alias("folder"),
        F.regexp_extract("object_key", r"^landing/[^/]*/(.*)$", 1).alias("name"),
        "line_no", "line")
    (parts.repartition("folder", "name").sortWithinPartitions("folder", "name", "line_no")
     .select("line", "folder", "name").write.partitionBy("folder", "name").text(staged))
    _publish(lines.sparkSession, staged, root)


def landed_lines(spark: SparkSession, root: str, run_dates=None) -> DataFrame:
    """Landing files below ``root`` as landed lines, ready for the cleaner.

    Columns as in the stored line table: version_id (a hash of the file path
    and its modification time, so a rewrite is a new version), object_key,
    ticker and snapshot_date from the key, landed_at (the file's modification
    time), line_no and line.  ``run_dates`` (dates) restricts the read to
    those run folders; the filter uses file paths alone, so Spark skips other files unopened.
    """
    files = spark.read.schema("value string").option("recursiveFileLookup", True).text(
        f"{root}/{LANDING_PREFIX}", wholetext=True)
    if run_dates is not None:
        folders = "|".join(d.strftime("%d-%m-%Y") for d in run_dates)
        files = files.where(F.col("_metadata.file_path").rlike(f"/{LANDING_PREFIX}({folders})/"))
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))  # a plus sign is no space here
    body = F.regexp_replace("value", "\n$", "")
    return (files.select("value", path.alias("path"), F.col("_metadata.file_modification_time").alias("landed_at"))
            .withColumn("object_key", F.regexp_extract("path", r"/(landing/\d\d-\d\d-\d{4}/.*)$", 1))
            .select(F.xxhash64("path", "landed_at").alias("version_id"), "object_key",
                    F.regexp_extract("object_key", r"/raw_(.*)\.csv$", 1).alias("ticker"),
                    F.to_date(F.split_part("object_key", F.lit("/"), F.lit(2)), "dd-MM-yyyy").alias("snapshot_date"),
                    "landed_at", F.posexplode(F.split(body, "\n", -1)).alias("line_no", "line")))


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Read written landing files back: object_key, line_no, line."""
    return landed_lines(spark, root).select("object_key", "line_no", "line")
