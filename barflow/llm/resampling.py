"""Draw documents whose short word sequences resemble those of target texts.

Every run of one or two words is a feature, and features share a fixed number of buckets. A bucket
that target texts use more than the corpus does gives its documents weight; the draw adds noise
that depends on the document's id alone, which makes it sampling without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from xxhash import xxh64_intdigest

from barflow.llm.corpus import stored
from barflow.llm.words import slices, text_bytes
from barflow.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 2
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
BYTES_AT_ONCE = 2 << 20
# The five multipliers of xxhash64.
PRIMES = np.array([11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261], np.uint64)

_LETTERS = np.full(256, ord(" "), dtype=np.uint8)
for _first, _last, _lower in ((0x30, 0x39, 0), (0x41, 0x5A, 32), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
    _LETTERS[_first:_last + 1] = np.arange(_first, _last + 1) + _lower


def word_runs(texts: pa.Array, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of 1 to longest words, joined by one space: bytes, begin and end of each run, its row, and words per row.

    Words are runs of ASCII letters, digits and anything beyond ASCII, with A-Z lower-cased.
    """
    data, offsets = text_bytes(texts)
    data = _LETTERS[data]
    inside = data != ord(" ")
    keep = inside.copy()
    keep[1:] |= inside[:-1]  # one space after each word
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    data, inside = data[keep], inside[keep]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    runs = [np.flatnonzero(row[:len(row) - n] == row[n:]) for n in range(min(longest, len(row)))]
    begins = np.concatenate([[], *(start[at] for at in runs)]).astype(np.int64)
    ends = np.concatenate([[], *(end[at + n] for n, at in enumerate(runs))]).astype(np.int64)
    rows = np.concatenate([[], *(row[at] for at in runs)]).astype(np.int64)
    return data, begins, ends, rows, np.bincount(row, minlength=len(offsets) - 1)


class SlotTable:
    """Distinct byte strings of one batch in an open-addressed table.

    Each string starts at the slot its xxhash64 names and moves on while another one sits there;
    equal hashes count only after a comparison of all bytes. ``slot`` holds every occurrence's
    slot, ``count`` and ``bucket`` a value for each slot.
    """

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, buckets: int):
        raw = data.tobytes()
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        key = string_hashes(padded, start, end)
        size = 1 << (len(start) * 3 // 2 + 1).bit_length()
        owner = np.full(size, -1, dtype=np.int32)  # the occurrence whose string fills the slot
        self.slot = (key & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(len(start))
        while len(left):
            at = self.slot[left]
            free = owner[at] < 0
            owner[at[free]] = left[free]
            other = owner[at]
            same = key[other] == key[left]
            same[same] = _equal_bytes(padded, start, end, other[same], left[same])
            left = left[~same]
            self.slot[left] = (self.slot[left] + 1) & (size - 1)
        self.count = np.bincount(self.slot, minlength=size)
        self.bucket = np.zeros(size, dtype=np.int64)
        used = np.flatnonzero(owner >= 0)
        first = owner[used]
        self.bucket[used] = [crc32(raw[s:e]) % buckets for s, e in zip(start[first].tolist(), end[first].tolist())]


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def string_hashes(padded: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """xxhash64 of each string of the padded data: of all short ones at once, of those over 31 bytes one by one."""
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    one, two, three, four, five = PRIMES
    size, at = end - start, start.copy()
    out = five + size.astype(np.uint64)
    for k in range(3):
        some = np.flatnonzero(size >= 8 * (k + 1))
        out[some] = _turn(out[some] ^ _turn(eight[at[some]] * two, 31) * one, 27) * one + four
        at[some] += 8
    some = np.flatnonzero(size & 4)
    out[some] = _turn(out[some] ^ (eight[at[some]] & np.uint64(0xFFFFFFFF)) * one, 23) * two + three
    at[some] += 4
    for k in range(3):
        some = np.flatnonzero(size % 4 > k)
        out[some] = _turn(out[some] ^ padded[at[some]] * five, 11) * one
        at[some] += 1
    out = (out ^ out >> np.uint64(33)) * two
    out = (out ^ out >> np.uint64(29)) * three
    out ^= out >> np.uint64(32)
    long = np.flatnonzero(size > 31)
    out[long] = [xxh64_intdigest(padded[s:e].tobytes()) for s, e in zip(start[long].tolist(), end[long].tolist())]
    return out


def _equal_bytes(padded: np.ndarray, start: np.ndarray, end: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether strings a and b of the padded data are the same, eight bytes at a time."""
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    size = end[a] - start[a]
    same = size == end[b] - start[b]
    left, done = np.flatnonzero(same & (a != b)), 0
    while len(left):
        differ = eight[start[a[left]] + done] ^ eight[start[b[left]] + done]
        short = np.minimum(size[left] - done, 8)
        differ <<= (8 * (8 - short)).astype(np.uint64)  # bytes behind the end don't count
        same[left[differ != 0]] = False
        done += 8
        left = left[(differ == 0) & (size[left] > done)]
    return same


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """bucket and n, the number of features in it over all texts. texts needs text; a null text has no features."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, some in slices(batch.column("text"), BYTES_AT_ONCE):
                data, start, end, _, _ = word_runs(some)
                table = SlotTable(data, start, end, buckets)
                total += np.bincount(table.bucket, weights=table.count, minlength=buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, targets: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """A thousand times the log of how much more often target texts use each bucket, one count added to each; floored."""
    both = []
    for texts in (docs, targets):
        found = dict(map(tuple, bucket_counts(texts, buckets).collect()))  # one row a bucket
        both.append([found.get(k, 0) for k in range(buckets)])
    here, there = both
    all_here, all_there = sum(here) + buckets, sum(there) + buckets
    return [math.floor(1000 * math.log((t + 1) * all_here / ((s + 1) * all_there))) for s, t in zip(here, there)]


def document_weights(docs: DataFrame, gains: list[int]) -> DataFrame:
    """doc_id, n_words, n_features and weight, the floored mean of the gains of a document's features (without any: 0)."""
    gain = np.array(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, some in slices(batch.column("text"), BYTES_AT_ONCE):
                data, start, end, row, n_words = word_runs(some)
                table = SlotTable(data, start, end, len(gain))
                own = gain[table.bucket][table.slot]
                n = np.bincount(row, minlength=len(some))
                total = np.bincount(row, weights=own, minlength=len(some)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[k:k + len(some)], pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """A thousand Gumbel-distributed steps, floored, from the seed and the doc_id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_like(docs: DataFrame, targets: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and rank in the draw (null: not drawn).

    Of the documents with least_words words or more, percent in a hundred are drawn, rounded down:
    those of the highest scores, ties to the smaller doc_id. A score is the weight plus noise.
    Null and empty texts have no features and are never drawn. Rows with a null doc_id share their
    noise; repeated rows have the same score and follow each other. An empty table of targets is
    allowed. docs needs doc_id and text, targets text; other columns are ignored.
    """
    scored = document_weights(docs, bucket_gains(docs, targets)).withColumn("score", F.col("weight") + _noise(seed))
    scored = stored(scored.withColumn("open", F.col("n_words") >= least_words), "resampling-scores")
    # Scores are whole numbers between about -50,000 and 70,000, so this table has a fixed bound.
    by_score = scored.where("open").groupBy("open", "score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.desc("score"))
    places = by_score.select("open", "score", (F.sum("n").over(higher) - F.col("n")).alias("ahead"),
                             F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("ahead") + F.row_number().over(Window.partitionBy("open", "score").orderBy(F.col("doc_id").asc_nulls_last()))
    ranked = scored.join(places, ["open", "score"], "left").withColumn("rank", rank)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank"))


def benchmark_like(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn towards the language of the benchmark."""
    return draw_like(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
