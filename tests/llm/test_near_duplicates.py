import random
import re

import pytest

from barflow.llm import near_duplicates
from barflow.llm.components import connected_components
from barflow.llm.near_duplicates import near_duplicate_classes
from tests.llm.texts import documents, odd_rows, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, size, percent):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and component[i] != component[j]:
                component = [component[j] if c == component[i] else c for c in component]
    rank = [float("inf") if r[0] is None else r[0] for r in rows]
    least = {c: min(r for r, d in zip(rank, component) if d == c) for c in component}
    return sorted(((r[0], len(s), None if least[c] == float("inf") else least[c]) for r, s, c in zip(rows, sets, component)), key=str)


def edited(text, changes, seed):
    words, draw = text.split(), random.Random(seed)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size,percent,rare", [(4, 85, 24), (5, 80, 1), (4, 85, 2)])
def test_equals_brute_force(spark, monkeypatch, size, percent, rare):
    # A low limit for rare n-grams makes these few rows take the way of frequent ones.
    monkeypatch.setattr(near_duplicates, "RARE", rare)
    rows = odd_rows()
    rows += [(100 + k, edited(prose(k % 5, 60 + 90 * (k % 5)), k % 8, k)) for k in range(120)]
    rows += [(300 + k, prose(50, 6 + k % 9)) for k in range(30)]
    rows += [(400 + k, f"{prose(60, 60)} {prose(k, 10 + k)}") for k in range(30)]
    found = near_duplicate_classes(documents(spark, rows), size, percent).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, size, percent)


def test_empty_table(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_components_of_paths_stars_and_rings(spark):
    links = [(k + 1, k) for k in range(100, 140)] + [(5, k) for k in range(6, 40)] + [(201, 202), (202, 203), (203, 201), (7, 7), (203, 201)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 100 for k in range(101, 141)} | {k: 5 for k in range(6, 40)} | {202: 201, 203: 201}
