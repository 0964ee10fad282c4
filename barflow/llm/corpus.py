"""Splitting documents into chunks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from barflow.session import run_folder

CHUNK_BYTES = 4 << 20
NO_ID = (1 << 63) - 1


def text_size(docs: DataFrame) -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A hash of a document's id and text, which tells rows with the same id apart."""
    return F.xxhash64(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)), text)


def chunked(docs: DataFrame, chunks: int) -> DataFrame:
    """doc_id, text and key of every document with the number of its chunk.

    The chunk follows from the row's content alone, so a recomputed partition gets the same
    chunks. A null doc_id becomes NO_ID, which ranks after every other.
    """
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text", row_key().alias("key")).withColumn(
        "chunk", F.pmod("key", F.lit(chunks)).cast("int"))


def known_id(doc_id: str = "doc_id") -> Column:
    """The doc_id as it was given: NO_ID becomes null again."""
    return F.when(F.expr(doc_id) != NO_ID, F.expr(doc_id))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as a table in the shared scratch folder and read it back.

    Later steps start from the stored rows, so they neither repeat the work nor depend on the
    executors that did it.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
