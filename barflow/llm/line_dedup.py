"""Drop lines that very many documents repeat, such as menus, licence headers and footers.

Which lines are common is kept in levelled sorted runs: each batch of documents adds one run of
line hashes with document counts, and a level that is full is compacted into one run of the next.
Runs are bucketed and sorted by hash, so that joins between them merge without another shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barflow.llm.corpus import row_key, stored
from barflow.session import run_folder
from barflow.sources.tables import read_table

BATCHES = 6
RUNS_PER_LEVEL = 4
LEAST_DOCUMENTS = 10
LEAST_LENGTH = 1
SEPARATORS = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines() -> Column:
    return F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    """What counts as the same line: no separators at the ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(SEPARATORS)), CAPITALS, CAPITALS.lower())


class LineRuns:
    """Line hashes (key) with the number of documents that hold them (n), over all batches so far."""

    def __init__(self, spark: SparkSession, least_documents: int = LEAST_DOCUMENTS):
        self.spark, self.least_documents = spark, least_documents
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]

    def _written(self, run: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (run.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key").format("parquet")
         .option("path", run_folder(self.spark, name)).saveAsTable(name))
        return self.spark.table(name)

    def add(self, keys: DataFrame) -> None:
        """Add a batch: one row in keys for each document and distinct line. Lines already known as common are left out."""
        run = keys.groupBy("key").agg(F.count("*").alias("n"))
        for known in [r for level in self.levels for r in level]:
            run = run.join(known.where(F.col("n") >= self.least_documents), "key", "left_anti")
        self.levels[0].append(self._written(run))
        for k, level in enumerate(self.levels):
            if len(level) >= RUNS_PER_LEVEL:
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(self._written(self._merged(level)))
                level.clear()

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            both = F.coalesce("a.n", F.lit(0)) + F.coalesce("b.n", F.lit(0))
            rows = rows.alias("a").join(run.alias("b"), "key", "full").select("key", both.alias("n"))
        return rows

    def common(self) -> DataFrame:
        """Keys found in at least least_documents documents."""
        return self._merged([r for level in self.levels for r in level]).where(F.col("n") >= self.least_documents).select("key")


def drop_common_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """doc_id, n_lines, n_dropped and kept_text of every document.

    A line goes, everywhere, if at least least_documents documents hold it; ends and the case of A-Z
    don't matter, and lines with fewer than least_length characters stay. Other lines stay as they
    are, joined by line feeds. A null or empty text is one empty line. Every row counts as a document
    of its own, also with a repeated or null doc_id. docs needs doc_id and text; other columns are
    ignored. Lines are compared by 64-bit hashes.
    """
    long_enough = F.filter(F.transform(_lines(), _line_key), lambda key: F.length(key) >= least_length)
    keys = F.array_distinct(F.transform(long_enough, lambda key: F.xxhash64(key)))
    held = stored(docs.select(row_key().alias("row"), F.explode(keys).alias("key")), "line-keys")
    runs = LineRuns(docs.sparkSession, least_documents)
    for batch in range(BATCHES):
        runs.add(held.where(F.pmod("row", F.lit(BATCHES)) == batch).select("key"))
    dropped = (held.join(stored(runs.common(), "common-lines"), "key").groupBy("row").agg(F.collect_set("key").alias("common")))
    goes = lambda line: (F.length(_line_key(line)) >= least_length) & F.array_contains("common", F.xxhash64(_line_key(line)))
    rows = docs.select("doc_id", "text", row_key().alias("row")).join(dropped, "row", "left").withColumn("lines", _lines())
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda line: ~goes(line)))
    return rows.select("doc_id", "lines", kept.alias("kept")).select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("kept_text"))


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many of them are common ones, and a digest of the rest."""
    found = drop_common_lines(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
