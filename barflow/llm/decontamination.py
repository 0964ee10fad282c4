"""Find benchmark items inside training documents, also when they were reworded.

Retrieval is latent semantic: short passages become TF-IDF vectors over the benchmark's words, a
randomised singular value decomposition of the benchmark's passages gives the latent space, and
document passages that lie in an item's direction there, if only roughly, are candidates. A candidate
counts as a leak if it holds most of the item's words in order, or half of them and the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barflow.llm.words import Words, slices, split_words
from barflow.sources.tables import read_table

FEATURE_BITS = 18
RANK = 192
ROUNDS = 2
HALF_PASSAGE = 16
NEAR = 0.1
SAME_WORDS = 0.8
REWORDED = 0.5
ITEMS_AT_ONCE = 20_000
SLICE_BYTES = 2 << 20
COSINES_AT_ONCE = 1 << 22
HALVES_AT_ONCE = 1 << 8
MARKS = 1 << 10
MOST_REACH = 16
LEAKS = "array<struct<item_id: bigint, cosine: double, shared_words: double, has_answer: boolean>>"


def _features(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _with_zero(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values, np.zeros_like(values[:1])])


def _passages(texts: pa.Array, column: np.ndarray, values: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts, and the row, first word and vector of each passage that holds a word with a column.

    A passage is two halves of HALF_PASSAGE words; passages overlap by one half. The last row of
    values is zero and stands for words without a column.
    """
    words = split_words(texts, letters=True)
    per_row = words.per_row
    first_word, halves = np.cumsum(per_row) - per_row, per_row // HALF_PASSAGE + 1
    first_half = np.cumsum(halves) - halves
    own = column[_features(words.code)]
    at = np.flatnonzero(own >= 0)
    row = words.row[at]
    half = first_half[row] + (at - first_word[row]) // HALF_PASSAGE
    starts = np.flatnonzero(np.diff(half, prepend=-1))
    if not len(starts):
        return words, starts, starts, np.empty((0, values.shape[1]), np.float32)
    own_half = np.full((len(starts), HALF_PASSAGE), -1, dtype=np.int32)
    own_half[np.cumsum(np.diff(half, prepend=-1) != 0) - 1, (at - first_word[row]) % HALF_PASSAGE] = own[at]
    sums = np.empty((len(starts), values.shape[1]), np.float32)
    for low in range(0, len(starts), HALVES_AT_ONCE):  # bounds what is held of the words' vectors
        sums[low:low + HALVES_AT_ONCE] = values.take(own_half[low:low + HALVES_AT_ONCE], axis=0, mode="wrap").sum(axis=1)
    row, half = row[starts], half[starts]
    after = np.flatnonzero((half[1:] == half[:-1] + 1) & (row[1:] == row[:-1]))
    sums[after] += sums[after + 1]  # the right side is read before any sum changes
    return words, row, first_word[row] + (half - first_half[row]) * HALF_PASSAGE, sums


def _counted(texts: DataFrame, column: np.ndarray) -> np.ndarray:
    """In how many texts each column's words occur."""
    n = int(column.max(initial=-1)) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, dtype=np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0), SLICE_BYTES):
                words = split_words(part, letters=True)
                own = column[_features(words.code)]
                row, own = words.row[own >= 0], own[own >= 0]
                for low in range(0, len(part), rows_at_once):
                    a, b = np.searchsorted(row, [low, low + rows_at_once])
                    held = np.zeros((min(rows_at_once, len(part) - low), n), dtype=bool)
                    held[row[a:b] - low, own[a:b]] = True
                    total += held.sum(axis=0)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found], pa.int64())], ["at", "n"])

    rows_at_once = max(1, (8 << 20) // n)
    out = np.zeros(n, dtype=np.int64)
    for r in texts.select("text").mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        out[r["at"]] = r["n"]
    return out


def _bits(row: np.ndarray, own: np.ndarray, rows: int) -> np.ndarray:
    """For each row, the set of its words' columns modulo MARKS, as bits."""
    held = np.zeros((rows, MARKS), dtype=bool)
    held[row, own % MARKS] = True
    return np.packbits(held, axis=1).view(np.uint64)


def latent_space(texts: DataFrame, column: np.ndarray, weight: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Randomised SVD of the texts' TF-IDF passages: their main directions, one column each.

    Each round multiplies a thin matrix by the passages and back, task by task, and adds the parts
    up in Spark by blocks of rows; the driver only holds that thin matrix.
    """
    n, block = len(weight), 4096
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((n, min(rank, n))))[0].astype(np.float32)
    schema = "at int, part binary"

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for x in parts["part"])
        return pa.table({"at": parts["at"][:1].cast(pa.int32()), "part": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    for _ in range(ROUNDS + 1):
        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total, values = np.zeros_like(basis), _with_zero(basis * weight[:, None])
            for batch in batches:
                words, row, start, sums = _passages(batch.column(0), column, values)
                ends = np.cumsum(words.per_row)
                for r, s, vector in zip(row.tolist(), start.tolist(), sums):
                    own = column[_features(words.code[s:min(s + 2 * HALF_PASSAGE, int(ends[r]))])]
                    own, times = np.unique(own[own >= 0], return_counts=True)
                    entries = weight[own] * times
                    total[own] += entries[:, None] * vector / (entries ** 2).sum()
            for k in range(0, n, block):
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([total[k:k + block].tobytes()], pa.binary())], ["at", "part"])

        parts = texts.select("text").mapInArrow(multiply, schema).groupBy("at").applyInArrow(add, schema).orderBy("at").collect()
        basis = np.linalg.qr(np.frombuffer(b"".join(p.part for p in parts), np.float32).reshape(n, -1))[0].astype(np.float32)
    return basis


@dataclass
class Items:
    """Benchmark items in latent space, with their words for the exact check."""

    column: np.ndarray
    values: np.ndarray
    owner: np.ndarray
    vectors: np.ndarray
    ids: list[int | None]
    words: list[list[int]]
    marks: np.ndarray
    answers: list[list[int]]


def benchmark_index(benchmark: DataFrame, docs: DataFrame) -> list[Items]:
    """The benchmark ready for search, in blocks of about ITEMS_AT_ONCE items.

    benchmark has item_id and text, and may have answer; without one, an item's last sentence is
    its answer. Words weigh by their rarity among all documents. At most 2^FEATURE_BITS word
    columns and RANK directions exist, which bounds what is broadcast.
    """
    benchmark = benchmark.where("text is not null")
    answer = F.col("answer") if "answer" in benchmark.columns else F.regexp_extract("text", r"([^.!?]*\w[^.!?]*)[.!?\s]*$", 1)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text", F.coalesce(answer.cast("string"), F.lit("")).alias("answer"))

    def seen(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_features(split_words(batch.column(0), letters=True).code)), pa.int64())], ["at"])

    column = np.full(1 << FEATURE_BITS, -1, dtype=np.int32)
    known = sorted(r[0] for r in items.select("text").mapInArrow(seen, "at long").distinct().collect())
    if not known:
        return []
    column[known] = np.arange(len(known))
    documents = docs.count()
    weight = np.log((documents + 1) / (_counted(docs, column) + 0.5)).astype(np.float32)
    values = _with_zero(latent_space(items, column, weight) * weight[:, None])
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    out = []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        texts = pa.array([r.text for r in rows], pa.string())
        words, row, start, sums = _passages(texts, column, values)
        ends = np.cumsum(words.per_row)
        whole = (start == (ends - words.per_row)[row]) | (start + HALF_PASSAGE < ends[row])  # no short ends of longer items
        row, sums = row[whole], sums[whole]
        answers = split_words(pa.array([r.answer for r in rows], pa.string()), letters=True)
        marks = _bits(words.row, column[_features(words.code)], len(rows))
        by_row = lambda w: [part.tolist() for part in np.split(w.code, np.cumsum(w.per_row)[:-1])] if rows else []
        out.append(Items(column, values, row, sums, [r.item_id for r in rows], by_row(words), marks, by_row(answers)))
    return out


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit for each word of a."""
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    free = full
    for word in b:
        hit = free & places.get(word, 0)
        free = (free + hit | free - hit) & full
    return len(a) - free.bit_count()


def _surroundings(words: Words, column: np.ndarray, start: np.ndarray, reaches: list[int]) -> dict[int, np.ndarray]:
    """For each reach, the bits of all words from so many halves before each passage to as many after it."""
    own = column[_features(words.code)]
    halves = np.empty((len(start), MARKS // 64), dtype=np.uint64)
    for low in range(0, len(start), HALVES_AT_ONCE):
        at = start[low:low + HALVES_AT_ONCE, None] + np.arange(HALF_PASSAGE)
        some = own[np.minimum(at, len(own) - 1)]  # words of the next row only add to the set
        row, k = np.nonzero(some >= 0)
        halves[low:low + HALVES_AT_ONCE] = _bits(row, some[row, k], len(some))
    out, around = {}, halves.copy()
    around[:-1] |= halves[1:]
    for reach in range(1, max(reaches, default=0) + 1):
        around[reach:] |= halves[:-reach]
        around[:-reach - 1] |= halves[reach + 1:]
        if reach in reaches:
            out[reach] = around.copy()
    return out


def _contains(words: list[int], part: list[int]) -> bool:
    return bool(part) and any(words[k:k + len(part)] == part for k in range(len(words) - len(part) + 1))


def find_leaks(text: Column | str, items: Items, spark: SparkSession) -> Column:
    """The benchmark items that a text holds: item_id, cosine, share of its words in order, answer found.

    The whole text is searched, in passages of 32 words that overlap by half. A null or empty text
    holds none.
    """
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        items = shared.value
        sizes = np.maximum(np.linalg.norm(items.vectors, axis=1, keepdims=True), 1e-9)
        lengths = np.array([len(own) for own in items.words])
        reach = -(-lengths // HALF_PASSAGE)
        reaches = [k for k in np.unique(reach).tolist() if 0 < k <= MOST_REACH]
        at_once = max(1, COSINES_AT_ONCE // max(1, len(items.vectors)))
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for k, part in slices(texts, SLICE_BYTES):
            words, row, start, sums = _passages(part, items.column, items.values)
            ends = np.cumsum(words.per_row)
            around = _surroundings(words, items.column, start, reaches)
            best: dict[tuple[int, int], dict] = {}
            for low in range(0, len(row), at_once):
                some = sums[low:low + at_once]
                length = np.maximum(np.linalg.norm(some, axis=1, keepdims=True), 1e-9)
                cosine = some @ (items.vectors / sizes).T / length
                # A passage with one word of an item points its way, but doesn't go as far.
                near = np.argwhere(cosine * np.minimum(1, length / sizes.T) >= NEAR)
                owner, possible = items.owner[near[:, 1]], np.ones(len(near), dtype=bool)
                for far, held in around.items():  # where too many of an item's words are missing, their order needn't be checked
                    own = np.flatnonzero(reach[owner] == far)
                    missing = np.bitwise_count(items.marks[owner[own]] & ~held[low + near[own, 0]]).sum(axis=1)
                    possible[own] = missing <= (1 - REWORDED) * lengths[owner[own]]
                for passage, vector in near[possible].tolist():
                    item, at = int(items.owner[vector]), low + passage
                    own, r = items.words[item], int(row[at])
                    from_, to = max(int(start[at]) - len(own), int(ends[r - 1]) if r else 0), min(int(start[at]) + 2 * HALF_PASSAGE + len(own), int(ends[r]))
                    region = words.code[from_:to].tolist()
                    share = common_subsequence(own, region) / len(own)
                    answered = share >= REWORDED and _contains(region, items.answers[item])
                    if (share >= SAME_WORDS or answered) and share > best.get((r, item), {"shared_words": 0})["shared_words"]:
                        best[r, item] = {"item_id": items.ids[item], "cosine": float(cosine[passage, vector]), "shared_words": share, "has_answer": answered}
            for (r, _), leak in best.items():
                found[k + r].append(leak)
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("shared_words", pa.float64()), ("has_answer", pa.bool_())])))

    # As one that may vary, the function isn't run again for each condition on its result.
    return leaks.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds: doc_id and the fields of find_leaks.

    Rows that share a doc_id are searched one by one; extra columns are ignored.
    """
    spark = docs.sparkSession
    out = spark.createDataFrame([], f"doc_id long, leaks {LEAKS}")
    for items in benchmark_index(benchmark, docs):
        out = out.union(docs.select(F.col("doc_id").cast("long"), find_leaks("text", items, spark).alias("leaks")))
    return out.select("doc_id", F.inline("leaks"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for items in benchmark_index(benchmark, docs):
        docs = docs.where(F.size(find_leaks("text", items, docs.sparkSession)) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
