"""Remove passages that repeat an earlier document, to the word."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from barflow.llm.code_exchange import BUCKET_CODES, ask_corpus, fold_sign, unfold_sign
from barflow.llm.corpus import CHUNK_BYTES, chunked, known_id, text_size
from barflow.llm.words import Words, split_words, window_hashes
from barflow.sources.tables import read_table

WINDOW = 13
WORD_BYTES = 6
RESULT = ("doc_id long, n_words long, removed_from array<int>, removed_to array<int>, kept_text string, "
          "kept_sha256 string")


def _windows(table: pa.Table, size: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, window starts, the chunk's distinct window codes, each window's code number, and its doc_id."""
    words = split_words(table["text"])
    codes, at = window_hashes(words, size)
    distinct, number = np.unique(codes, return_inverse=True)
    return words, at, distinct, number, table["doc_id"].to_numpy()[words.row[at]]


def _first_document(number: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    first = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(first, number, owner)
    return first


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """Drop each word covered by a window of words that also starts in a document with a smaller doc_id.

    docs needs doc_id and text; other columns are ignored. Returns one row per input row: doc_id,
    n_words, the maximal removed word intervals as removed_from (first word, from 0) and removed_to
    (the word after the last), kept_text (the kept words joined by one space; null unless
    with_text) and its kept_sha256.

    Windows are hashed by Rabin-Karp and compared as 64-bit codes; each chunk of documents reports
    a code once with its smallest doc_id, and learns whether another chunk has a smaller one.
    A null or empty text has no words and keeps the empty text. Rows that share a doc_id never
    remove each other's words. A null doc_id ranks after all others.
    """
    size = text_size(docs)

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, _, distinct, number, owner = _windows(table, window)
        return distinct, fold_sign(_first_document(number, owner, len(distinct)))

    def answer(group: np.ndarray, facts: np.ndarray) -> np.ndarray:
        owner = unfold_sign(facts)
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        return (np.minimum.reduceat(owner, starts)[group] < owner).astype(np.uint64)

    def use(table: pa.Table, earlier: np.ndarray) -> pa.Table:
        words, at, distinct, number, owner = _windows(table, window)
        first = _first_document(number, owner, len(distinct))
        repeated = at[(earlier[number] > 0) | (owner > first[number])]
        depth = np.zeros(len(words.start) + 1, dtype=np.int32)
        depth[repeated] += 1
        depth[repeated + window] -= 1
        return _kept(table, words, np.cumsum(depth[:-1]) > 0, with_text)

    out = ask_corpus(chunked(docs, max(1, -(-size // CHUNK_BYTES))), max(1, size // WORD_BYTES // BUCKET_CODES),
                     ask, answer, use, RESULT)
    return out.withColumn("doc_id", known_id())


def _kept(table: pa.Table, words: Words, gone: np.ndarray, with_text: bool) -> pa.Table:
    """The result rows of a chunk, given which of its words go."""
    rows = table.num_rows
    first_word = np.concatenate([[0], np.cumsum(words.per_row)])
    start, end, row = words.start[~gone], words.end[~gone], words.row[~gone]
    follows = row == np.append(row[1:], -1)  # another kept word of the row comes after this one
    data = np.append(words.data, np.uint8(32))
    data[end[follows]] = 32
    end = end + follows
    depth = np.zeros(len(data) + 1, dtype=np.int8)
    depth[start] += 1
    depth[end] -= 1
    kept = data[np.cumsum(depth[:-1], dtype=np.int8) > 0].tobytes()
    sizes = np.bincount(row, weights=end - start, minlength=rows).astype(np.int64)
    texts = [kept[e - n:e] for e, n in zip(np.cumsum(sizes).tolist(), sizes.tolist())]
    # Maximal runs of removed words, cut where a document begins.
    edge = np.ones(len(gone) + 1, dtype=bool)
    edge[1:-1] = (gone[1:] != gone[:-1]) | (words.row[1:] != words.row[:-1])
    cuts = np.flatnonzero(edge)
    opens, closes = cuts[:-1], cuts[1:]
    runs = gone[opens] if len(gone) else np.empty(0, bool)
    opens, closes = opens[runs], closes[runs]
    of = words.row[opens]
    offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(of, minlength=rows))]), pa.int32())
    return pa.table({
        "doc_id": table["doc_id"],
        "n_words": pa.array(words.per_row, pa.int64()),
        "removed_from": pa.ListArray.from_arrays(offsets, pa.array(opens - first_word[of], pa.int32())),
        "removed_to": pa.ListArray.from_arrays(offsets, pa.array(closes - first_word[of], pa.int32())),
        "kept_text": pa.array(texts, pa.binary()).cast(pa.string()) if with_text else pa.nulls(rows, pa.string()),
        "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()),
    })


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many of them repeat an earlier document, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, root, "documents"), with_text=False)
    removed = F.aggregate(F.arrays_zip("removed_from", "removed_to"), F.lit(0).cast("long"),
                          lambda n, run: n + run["removed_to"] - run["removed_from"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), "kept_sha256")
