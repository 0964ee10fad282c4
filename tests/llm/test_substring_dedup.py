import hashlib
import re

import pytest

from barflow.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import documents, odd_rows, prose


def brute_force(rows, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    first = {}
    rank = [r[0] if r[0] is not None else float("inf") for r in rows]
    for owner, ws in zip(rank, words):
        for k in range(len(ws) - size + 1):
            key = tuple(ws[k:k + size])
            first[key] = min(first.get(key, owner), owner)
    out = []
    for row, owner, ws in zip(rows, rank, words):
        gone = {j for k in range(len(ws) - size + 1) if first[tuple(ws[k:k + size])] < owner for j in range(k, k + size)}
        kept = " ".join(w for j, w in enumerate(ws) if j not in gone)
        out.append((row[0], len(ws), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", [3, 13])
def test_equals_brute_force(spark, size):
    rows = odd_rows() + [(100 + k, prose(k % 7, 30 + k) + " " + prose(k, 20)) for k in range(60)]
    found = remove_repeated_passages(documents(spark, rows), window=size).collect()
    mine = [(r.doc_id, r.n_words, sum(b - a for a, b in zip(r.removed_from, r.removed_to)), r.kept_text, r.kept_sha256) for r in found]
    assert sorted(mine, key=str) == brute_force(rows, size)


def test_intervals_are_maximal(spark):
    rows = [(1, prose(5, 50)), (2, "a b " + prose(5, 50) + " c")]
    second = remove_repeated_passages(documents(spark, rows)).where("doc_id = 2").first()
    assert (second.removed_from, second.removed_to, second.kept_text) == ([2], [52], "a b c")


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
