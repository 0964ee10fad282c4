import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barflow.llm.token_files import encode_texts, from_planes, read_token_files, to_planes, token_digests, write_token_files
from barflow.llm.word_tokens import WordTokens
from tests.llm.texts import documents, odd_rows, prose


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


ODD = ["", None, "a", " \n", "It's l'été!!  DÉJÀ vu\t<|endoftext|> x<|startoftext|>y", "ΣΑΣ ÀÉ ß İI", "漢字 かな x y\x85z\x1cq", "e ́ b", "1234 5,6-7 €%%%", "👩‍👧 ok"]


def test_word_by_word_equals_whole_texts(tokenizer):
    texts = ODD + [r[1] for r in odd_rows()]
    ids, sizes = encode_texts(pa.array(texts, pa.string()), WordTokens(tokenizer), 2)
    for text, mine in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
        assert mine.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_any_text(tokenizer, texts):
    ids, sizes = encode_texts(pa.array(texts, pa.string()), WordTokens(tokenizer), 2)
    for text, mine in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
        assert mine.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("n", [0, 1, 65_536, 200_001])
def test_planes_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 1 << (8 if n < 100_000 else 32), n).astype(np.uint32)
    assert (from_planes(to_planes(ids)) == ids).all()


def test_files_give_back_every_document(spark, tokenizer, tmp_path):
    rows = odd_rows() + [(1000 - k, prose(k, k % 50)) for k in range(300)]
    docs = documents(spark, rows)
    write_token_files(docs.repartition(5), str(tmp_path / "set"), tokenizer_file())
    found = sorted(read_token_files(spark, str(tmp_path / "set")).collect(), key=lambda r: r.start)
    wanted = [np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for r in rows]
    assert sorted(r.ids for r in found) == sorted(wanted)
    rank = [float("inf") if r.doc_id is None else r.doc_id for r in found]
    assert rank == sorted(rank)
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:k]) for k in range(len(found))]
    digests = {(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in token_digests(docs, tokenizer_file()).collect()}
    assert digests == {(r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in found}


def test_words_are_remembered_across_batches(tokenizer, monkeypatch):
    monkeypatch.setattr("barflow.llm.word_tokens.MOST_WORDS", 60)
    known = WordTokens(tokenizer)
    for k in range(12):
        texts = [prose(k * 3 + j, 20, 50 + k) for j in range(3)]
        ids, _ = encode_texts(pa.array(texts), known, 2)
        assert ids.tolist() == [i for x in texts for i in [*tokenizer.encode(x, add_special_tokens=False).ids, 2]]
        assert len(known.code) <= 60


def test_keeps_a_given_order(spark, tmp_path):
    rows = [(k, prose(k, 5 + k % 7)) for k in range(200)]
    write_token_files(documents(spark, rows).repartition(4), str(tmp_path / "set"), tokenizer_file(), order=[F.col("doc_id") % 10, -F.col("doc_id")])
    found = sorted(read_token_files(spark, str(tmp_path / "set")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(range(200), key=lambda k: (k % 10, -k))


def test_empty_table(spark):
    assert token_digests(documents(spark, []), tokenizer_file()).count() == 0
