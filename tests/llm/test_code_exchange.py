import numpy as np
import pytest

from barflow.llm.code_exchange import messages
from barflow.llm.lm_score import score_documents
from barflow.llm import lm_score
from tests.llm.texts import documents, odd_rows, prose


@pytest.mark.parametrize("bits", [20, 45, 64])
@pytest.mark.parametrize("buckets", [1, 7, 1000, 2**31 - 1])
def test_every_code_is_sent_once(bits, buckets):
    codes = np.unique(np.random.default_rng(3).integers(0, 2**bits, 500, dtype=np.uint64))
    codes = np.unique(np.append(codes, np.array([0, 2**bits - 1], dtype=np.uint64)))
    owners, starts, ends = messages(codes, buckets, bits)
    assert len(owners) <= min(len(codes), buckets)  # however many buckets there are
    assert starts[0] == 0 and ends[-1] == len(codes) and (starts[1:] == ends[:-1]).all() and (ends > starts).all()
    assert (np.diff(owners) > 0).all() and 0 <= owners[0] and owners[-1] < buckets
    top = min(bits, 32)
    for owner, start, end in zip(owners.tolist(), starts.tolist(), ends.tolist()):
        assert {(int(c) >> (bits - top)) * buckets >> top for c in codes[start:end]} == {owner}


def test_no_codes():
    assert [len(x) for x in messages(np.empty(0, np.uint64), 5)] == [0, 0, 0]


def test_many_buckets_change_nothing(spark, monkeypatch):
    docs = documents(spark, odd_rows() + [(100 + k, prose(k, 60, 40)) for k in range(30)])
    few = sorted(map(str, score_documents(docs).collect()))
    monkeypatch.setattr(lm_score, "BUCKET_CODES", 2)
    assert sorted(map(str, score_documents(docs).collect())) == few
