"""Find stretches of words that repeat with a period, and collapse them to their first period.

Candidates come from a grid: a run of four periods p or more holds a word i that is a multiple of 2p
and equals word i + p. How far the text at i agrees with the text at i + p is a longest-common-extension
query. It compares a few words until both places lie in a difference cover, whose suffixes alone are
sorted; the rest is a range minimum over their common prefixes. So long periods and long runs cost no
more than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from barflow.llm.words import Words, slices, split_words

LEAST_PERIODS = 4
LEAST_WORDS = 6
BYTES_AT_ONCE = 2 << 20
PLACES_AT_ONCE = 1 << 20
CYCLE = 13
COVER = (0, 1, 3, 9)  # every difference modulo 13 is one between two of these
RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class CommonExtensions:
    """For many pairs of places i < j at once: how many numbers from i on equal those from j on.

    No two suffixes of the sequence may be equal up to its end; a unique last number ensures that.
    """

    def __init__(self, sequence: np.ndarray):
        self.sequence = np.concatenate([sequence, np.full(CYCLE, -1)])
        places = np.flatnonzero(np.isin(np.arange(len(sequence)) % CYCLE, COVER))
        self.sample = np.full(len(self.sequence) + 1, len(places))  # a place's number in the sample
        self.sample[places] = np.arange(len(places))
        self.steps = np.array([[next(s for s in range(CYCLE) if (i + s) % CYCLE in COVER and (i + s + d) % CYCLE in COVER)
                                for d in range(CYCLE)] for i in range(CYCLE)])
        self._sort(places)

    def _sort(self, places: np.ndarray) -> None:
        """Order the sampled suffixes by their first 13 numbers, then twice as many, until all differ."""
        order = np.lexsort([self.sequence[places + k] for k in reversed(range(CYCLE))])
        changed = np.zeros(len(places), dtype=bool)
        changed[1:] = np.any([self.sequence[places[order[1:]] + k] != self.sequence[places[order[:-1]] + k] for k in range(CYCLE)], axis=0)
        ranks, reach = [], CYCLE
        while True:
            rank = np.zeros(len(places) + 1, dtype=np.int64)  # behind the end: 0
            rank[order] = np.cumsum(changed) + 1
            ranks.append(rank)
            if changed[1:].all():
                break
            later = rank[self._after(np.arange(len(places)), places, reach)]
            both = rank[:-1] * (len(places) + 2) + later
            order = np.argsort(both, kind="stable")
            changed[1:] = both[order[1:]] != both[order[:-1]]
            reach *= 2
        self.rank = ranks[-1][:-1] - 1
        shared = self._shared(order[:-1], order[1:], places, ranks)
        self.least = [shared]  # least[k][r]: the minimum of 2^k neighbours from r on
        while len(self.least[-1]) > 1 << len(self.least) - 1:
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _after(self, sampled: np.ndarray, places: np.ndarray, reach: int) -> np.ndarray:
        """The sampled places reach numbers further on."""
        return self.sample[np.minimum(places[sampled] + reach, len(self.sample) - 1)]

    def _shared(self, a: np.ndarray, b: np.ndarray, places: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Common prefix lengths of neighbours in the order, from the ranks of ever shorter prefixes."""
        length = np.zeros(len(a), dtype=np.int64)
        for k in range(len(ranks) - 1, -1, -1):
            same = np.flatnonzero(ranks[k][a] == ranks[k][b])
            length[same] += CYCLE << k
            a, b = a.copy(), b.copy()
            a[same], b[same] = (self._after(x[same], places, CYCLE << k) for x in (a, b))
        return length + self._compare(places[a], places[b], np.full(len(a), CYCLE))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many numbers agree, at most so many."""
        agree = most.copy()
        left = np.flatnonzero(most > 0)
        for k in range(CYCLE):
            same = self.sequence[i[left] + k] == self.sequence[j[left] + k]
            agree[left[~same]] = k
            left = left[same]
            left = left[most[left] > k + 1]
        return agree

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        steps = self.steps[i % CYCLE, (j - i) % CYCLE]
        length = self._compare(i, j, steps)
        far = np.flatnonzero(length == steps)
        a, b = (self.rank[self.sample[x[far] + steps[far]]] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            length[far[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return length


def text_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs by start, then period: first word, word after the last and period. Words are numbered through all texts."""
    per_row = words.per_row
    code = np.unique(words.code, return_inverse=True)[1]
    begin = np.cumsum(per_row) - per_row
    # Each text ends with a number of its own, so nothing agrees beyond it.
    sequence = np.insert(code, begin + per_row, len(code) + np.arange(len(per_row)))
    begin = begin + np.arange(len(per_row))
    extend = CommonExtensions(sequence)

    periods = per_row // LEAST_PERIODS
    row = np.repeat(np.arange(len(per_row)), periods)
    period = np.arange(len(row)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    places = (per_row[row] - period - 1) // (2 * period) + 1
    ends = np.cumsum(places)
    found, k = [np.empty((3, 0), np.int64)], 0
    while k < len(row):
        stop = max(k + 1, int(np.searchsorted(ends, (ends[k - 1] if k else 0) + PLACES_AT_ONCE, side="right")))
        n = places[k:stop]
        p, first = np.repeat(period[k:stop], n), np.repeat(begin[row[k:stop]], n)
        i = first + 2 * p * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
        alike = np.flatnonzero(sequence[i] == sequence[i + p])
        found.append(_runs_through(extend, i[alike], p[alike], first[alike]))
        k = stop
    start, end, p = np.concatenate(found, axis=1)
    order = np.lexsort([p, end, start])
    start, end, p = start[order], end[order], p[order]
    # A stretch of period p has the periods 2p, 3p and so on too; the smallest counts.
    own = np.ones(len(start), dtype=bool)
    own[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, p = start[own], end[own], p[own]
    order = np.lexsort([p, start])
    shift = np.searchsorted(begin, start, side="right") - 1
    return (start - shift)[order], (end - shift)[order], p[order]


def _runs_through(extend: CommonExtensions, i: np.ndarray, p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """start, end and period of the runs that have i as their first multiple of 2p."""
    ahead = extend(i, i + p)
    far = ahead > p
    i, p, first, ahead = i[far], p[far], first[far], ahead[far]
    # The earliest start from which the text agrees with itself p further on, up to i.
    low, high = np.maximum(first, i - 2 * p), i.copy()
    while (low < high).any():
        middle = (low + high) // 2
        reaches = extend(middle, middle + p) >= i - middle
        low, high = np.where(reaches, low, middle + 1), np.where(reaches, middle, high)
    end = i + p + ahead
    whole = ((low > i - 2 * p) & (end - low >= np.maximum(LEAST_WORDS, LEAST_PERIODS * p)))
    return np.stack([low, end, p])[:, whole]


def _without(words: Words, gone: np.ndarray, rows: int) -> pa.Array:
    """The texts of the words that stay, joined by one space."""
    start, row = words.start[~gone], words.row[~gone]
    size = words.end[~gone] - start + 1
    at = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
    data = np.append(words.data, np.uint8(32))[at]
    last = np.cumsum(size) - 1
    data[last] = 32
    closing = last[row != np.append(row[1:], -1)] if len(row) else last
    sizes = np.bincount(row, weights=size, minlength=rows).astype(np.int64)
    sizes -= sizes > 0
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(np.delete(data, closing))).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, its periodic runs, and its words without the repetitions, joined by one space.

    A run is a stretch of consecutive words in which words one period apart are equal, with the
    smallest such period, at least 4 periods and 6 words long, and as long as it can be. runs lists start (the number of
    its first word, from 0), length and period of each, by start, then period. Of a run only the first
    period stays, unless another run repeats that.

    Words are what white space separates, and are compared as 64-bit hashes. Null and empty texts have
    no words and an empty collapsed text. Repeated rows stay. docs needs doc_id and text. A text is
    worked on as a whole, so a task needs memory for the longest one.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, texts in slices(batch.column("text"), BYTES_AT_ONCE):
                words = split_words(texts)
                start, end, period = text_runs(words)
                depth = np.zeros(len(words.code) + 1, dtype=np.int64)
                np.add.at(depth, start + period, 1)
                np.add.at(depth, end, -1)
                row = words.row[start]
                first = np.cumsum(words.per_row) - words.per_row
                runs = pa.StructArray.from_arrays([pa.array(start - first[row]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
                offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[k:k + len(texts)], pa.array(words.per_row), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                     _without(words, np.cumsum(depth[:-1]) > 0, len(texts))], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, RESULT)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one with most periods, and checksums of all runs and of the collapsed text.

    Of equal numbers of periods the earliest run counts, then the shortest period. exponent_milli is
    that number in thousandths, rounded down.
    """
    def ahead(a, b):
        """Whether run b has more periods than run a, in whole numbers."""
        return b["length"].cast("decimal(19,0)") * a["period"].cast("decimal(19,0)") > a["length"].cast("decimal(19,0)") * b["period"].cast("decimal(19,0)")

    best = F.aggregate("runs", F.try_element_at("runs", F.lit(1)), lambda a, b: F.when(ahead(a, b), b).otherwise(a))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
