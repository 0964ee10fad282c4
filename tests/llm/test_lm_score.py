import math
import re
from collections import Counter

import pytest

from barflow.llm.lm_score import score_documents
from tests.llm.texts import documents, odd_rows, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, order, backoff):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").translate(LOWER)) for r in rows]
    grams = [Counter(tuple(t[k:k + n]) for n in range(1, order + 1) for k in range(len(t) - n + 1)) for t in texts]
    total = sum(grams, Counter())
    n_total = sum(map(len, texts))
    out = []
    for row, words, own in zip(rows, texts, grams):
        others, score = n_total - len(words), 0.0
        for k in range(len(words)):
            longest = min(order, k + 1)
            for n in range(longest, 0, -1):
                gram = tuple(words[k - n + 1:k + 1])
                count = total[gram] - own[gram]
                if count:
                    context = total[gram[:-1]] - own[gram[:-1]] if n > 1 else others
                    score += math.log(backoff) * (longest - n) + math.log(count / context)
                    break
            else:
                score += math.log(backoff) * longest - math.log(max(others, 1))
        out.append((row[0], len(words), score if words and others else None))
    return out


@pytest.mark.parametrize("order", [1, 3])
def test_equals_brute_force(spark, order):
    rows = odd_rows() + [(100 + k, prose(k, 60, 40)) for k in range(50)]
    found = score_documents(documents(spark, rows), order).collect()
    mine = sorted(((r.doc_id, r.n_words, r.log_score) for r in found), key=str)
    for a, b in zip(mine, sorted(brute_force(rows, order, 0.4), key=str), strict=True):
        assert a[:2] == b[:2] and (a[2] is None) == (b[2] is None) and (a[2] is None or math.isclose(a[2], b[2], rel_tol=1e-9))


def test_lone_document_and_empty_table(spark):
    assert score_documents(documents(spark, [(1, "a b c")])).first().log_score is None
    assert score_documents(documents(spark, [])).count() == 0
