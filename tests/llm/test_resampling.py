"""The draw against a plain-Python one, and the slot table against a dictionary."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st
from xxhash import xxh64_intdigest

from barflow.llm.resampling import SlotTable, draw_like, string_hashes, word_runs
from tests.llm.texts import documents, odd_rows, prose

BUCKETS = 10_000


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def bucket(feature):
    return zlib.crc32(feature.encode()) % BUCKETS


def plain_draw(rows, targets):
    here, there = (Counter(bucket(f) for x in texts for f in features(x)[1]) for texts in ([r[1] for r in rows], targets))
    all_here, all_there = here.total() + BUCKETS, there.total() + BUCKETS
    gain = {b: math.floor(1000 * math.log((there[b] + 1) * all_here / ((here[b] + 1) * all_there))) for b in here}
    out = []
    for doc_id, text, *_ in rows:
        words, found = features(text)
        weight = sum(gain[bucket(f)] for f in found) // len(found) if found else 0
        share = (int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))), len(words) >= 20])
    open_ = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = [(tuple(r[:4]), k + 1 if k < len(open_) * 25 // 100 else None) for k, r in enumerate(open_)]
    return Counter(ranks + [(tuple(r[:4]), None) for r in out if not r[4]])


def test_draw_equals_a_plain_one(spark):
    rows = odd_rows() + [(100 + k, prose(k, k % 60, 400).replace("w1", "Été-", k % 3), "en", "a") for k in range(300)]
    targets = [prose(k, 30, 150) for k in range(20)] + [None, ""]
    table = spark.createDataFrame([(x, 1) for x in targets], "text string, doc_id int")
    found = draw_like(documents(spark, rows).repartition(5), table).collect()
    assert Counter((tuple(r)[:4], r.rank) for r in found) == plain_draw(rows, targets)


def test_empty_tables(spark):
    nothing = documents(spark, [])
    assert draw_like(nothing, nothing).count() == 0
    assert {r.rank for r in draw_like(documents(spark, [(k, prose(k, 25)) for k in range(8)]), nothing).collect()} == {None, 1, 2}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("aB1 -é漢", max_size=60)), min_size=1, max_size=5))
def test_slots_count_each_feature(texts):
    data, start, end, row, n_words = word_runs(pa.array(texts, pa.string()))
    found = [data[s:e].tobytes().decode() for s, e in zip(start, end)]
    assert [sorted(f for f, r in zip(found, row) if r == k) for k in range(len(texts))] == [sorted(features(x)[1]) for x in texts]
    assert n_words.tolist() == [len(features(x)[0]) for x in texts]
    table = SlotTable(data, start, end, BUCKETS)
    assert len(set(table.slot.tolist())) == len(set(found)) and len(set(zip(table.slot.tolist(), found))) == len(set(found))
    assert [table.count[s] for s in table.slot] == [found.count(f) for f in found]
    assert [table.bucket[s] for s in table.slot] == [bucket(f) for f in found]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.binary(max_size=70), min_size=1, max_size=20))
def test_hashes_are_those_of_the_library(strings):
    end = np.cumsum([len(x) for x in strings])
    padded = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
    assert string_hashes(padded, end - [len(x) for x in strings], end).tolist() == list(map(xxh64_intdigest, strings))


def test_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr("barflow.llm.resampling.string_hashes", lambda padded, start, end: np.full(len(start), 5, np.uint64))
    data, start, end, _, _ = word_runs(pa.array(["one two one three seventeenletters seventeenletterz"]), 1)
    assert len(np.unique(SlotTable(data, start, end, BUCKETS).slot)) == 5
