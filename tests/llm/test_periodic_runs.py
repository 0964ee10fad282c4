"""Runs and what is left of texts, against a search of every period from every word."""

import hashlib
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st

from barflow.llm.periodic_runs import CommonExtensions, collapse_runs, run_digests, text_runs
from barflow.llm.words import split_words
from tests.llm.texts import documents, odd_rows, prose


def plain_runs(words):
    """(start, length, period) of all runs of 4 periods and 6 words or more, by start, then period."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(6, 4 * p):
                    found.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def found_runs(texts):
    words = split_words(pa.array(texts, pa.string()))
    first = np.cumsum(words.per_row) - words.per_row
    out = [[] for _ in texts]
    for s, e, p in zip(*map(np.ndarray.tolist, text_runs(words))):
        row = words.row[s]
        out[row].append((s - first[row], e - s, p))
    return out


periodic = st.builds(lambda head, unit, times, cut, tail: head + (unit * times)[:len(unit) * times - cut] + tail,
                     st.text("ab", max_size=5), st.text("abc", min_size=1, max_size=9), st.integers(1, 12), st.integers(0, 8), st.text("ab", max_size=30))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.one_of(st.none(), periodic, st.builds("".join, st.lists(periodic, max_size=5))), min_size=1, max_size=5))
def test_runs_equal_a_plain_search(letters):
    texts = [None if x is None else " ".join(x) for x in letters]
    assert found_runs(texts) == [plain_runs((x or "").split()) for x in texts]


@settings(max_examples=300, deadline=None)
@given(st.text("ab", min_size=2, max_size=200))
def test_extensions_equal_a_plain_comparison(letters):
    x = np.array([*map(ord, letters), 1000])
    i, j = np.triu_indices(len(x) - 1, 1)
    wanted = [next(k for k in range(len(x)) if x[a + k] != x[b + k]) for a, b in zip(i, j)]
    assert CommonExtensions(x)(i, j).tolist() == wanted


def test_documents(spark):
    rows = odd_rows() + [(100 + k, f"{prose(k, 30)}  {' '.join([prose(k + 1, 1 + k * 7)] * (3 + k % 9))} x x x\n x x x x {prose(k, 9, 3)}", "en", "a") for k in range(40)]
    wanted = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 10_000 else []
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        wanted.append((doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                       digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)), digest(plain_collapse(words, runs))))
    docs = documents(spark, rows).repartition(3)
    found = [tuple(r) for r in run_digests(docs).collect()]
    assert sorted(map(str, found)) == sorted(map(str, wanted))
    assert sum(r.n_words for r in collapse_runs(docs).collect()) == sum(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows)


def test_empty_table(spark):
    assert run_digests(documents(spark, [])).count() == 0
