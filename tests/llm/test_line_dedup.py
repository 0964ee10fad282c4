from collections import Counter

import pytest

from barflow.llm.line_dedup import drop_common_lines
from tests.llm.texts import documents, odd_rows

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, length):
    lines = [(r[1] or "").split("\n") for r in rows]
    key = lambda x: x.strip(SPACE).translate(LOWER)
    held = Counter(k for own in lines for k in {key(x) for x in own})
    out = []
    for r, own in zip(rows, lines):
        kept = [x for x in own if len(key(x)) < length or held[key(x)] < least]
        out.append((r[0], len(own), len(own) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("least,length", [(10, 1), (2, 1), (10, 6)])
def test_equals_brute_force(spark, least, length):
    rows = odd_rows() + [(100 + k, f"Menu | Home \r\n{k}\n\n  menu | home\nÉté {k % 12}\nshort\nshort") for k in range(100)]
    rows += [(300 + k, "nine times\nx\x85") for k in range(9)]
    found = drop_common_lines(documents(spark, rows), least, length).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, least, length)


def test_empty_table(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0
