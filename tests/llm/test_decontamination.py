import random

import pytest

from barflow.llm.decontamination import common_subsequence, leaked_items, without_leaks
from tests.llm.texts import documents, odd_rows, prose


def lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0] + [0] * len(b) if not row else row
        last = row[:]
        for k, y in enumerate(b):
            row[k + 1] = last[k] + 1 if x == y else max(last[k + 1], row[k])
    return row[-1]


def test_common_subsequence():
    draw = random.Random(3)
    for _ in range(300):
        a, b = ([draw.randrange(6) for _ in range(draw.randrange(1, 20))] for _ in "ab")
        assert common_subsequence(a, b) == lcs(a, b)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up benchmark items, and documents that quote, reword or miss them."""
    items = [(k, f"Question {prose(1000 + k, 25)}? Answer {prose(2000 + k, 4)}.") for k in range(40)]
    rows = [(k, prose(k, 150)) for k in range(100)] + [(200 + k, f"{prose(k, 33 * k)} {items[k][1].upper()}!! {prose(k + 1, 9)}") for k in range(40)]
    words = items[5][1].split()
    reworded = " ".join("other" if 3 < k < 20 and k % 3 == 0 else w for k, w in enumerate(words))
    half = " ".join(words[:9])
    rows += [(300, f"{prose(7, 40)} {reworded} {prose(8, 40)}"), (301, f"{prose(7, 40)} {half} {prose(8, 40)}")]
    rows += [(r[0] if r[0] is None else r[0] + 1000, *r[1:]) for r in odd_rows()]
    return documents(spark, rows), spark.createDataFrame([*items, (None, None), (99, ""), (98, "...")], "item_id long, text string")


def test_finds_quotes_and_reworded_items_only(spark, tables):
    docs, benchmark = tables
    found = {(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()}
    assert found == {(200 + k, k) for k in range(40)} | {(300, 5)}
    assert without_leaks(docs, benchmark).count() == docs.count() - 41


def test_finds_items_whose_rare_words_were_replaced(spark):
    """Made-up items of 20 common and 10 rare words, of which 6 rare ones are reworded in the documents."""
    items, rows = [], [(k, prose(k, 200, 150)) for k in range(300)]
    for k in range(60):
        draw = random.Random(k)
        words = prose(5000 + k, 30, 150).split()
        rare = draw.sample(range(30), 10)
        for n in rare:
            words[n] = f"rare{k}x{n}"
        items.append((k, " ".join(words)))
        for n in rare[:6]:
            words[n] = f"new{k}x{n}"
        rows.append((1000 + k, f"{prose(300 + k, 50, 150)} {' '.join(words)} {prose(400 + k, 50, 150)}"))
    found = {(r.doc_id, r.item_id) for r in leaked_items(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(1000 + k, k) for k in range(60)}


def test_empty_tables(spark, tables):
    docs, benchmark = tables
    assert leaked_items(docs, benchmark.limit(0)).count() == 0
    assert leaked_items(docs.limit(0), benchmark).count() == 0
    assert without_leaks(docs, benchmark.limit(0)).count() == docs.count()
