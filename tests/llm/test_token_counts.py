import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barflow.llm.token_counts import count_tokens, token_counter
from tests.llm.texts import documents, odd_rows, prose


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_count(name):
    if name.endswith(".model"):
        pieces = SentencePieceProcessor(model_file=path(name))
        return lambda text: len(pieces.encode(text or ""))
    tokenizer = Tokenizer.from_file(path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_are_the_library_s(spark, tmp_path, name):
    count = library_count(name)
    rows = odd_rows() + [(50, "a  <|endoftext|>b\n\n<|ENDOFTEXT|> <s> </s>", "en", "a"), (51, "a <|endoftext|>b <|ENDOFTEXT|> <s> </s>", "en", "a")]
    found = count_tokens(documents(spark, rows).repartition(3), path(name), str(tmp_path / "cache"), most=20)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    wanted = [(r[0], len((r[1] or "").encode()), count(r[1]), count(r[1]) > 20) for r in rows]
    assert Counter(map(tuple, found.collect())) == Counter(wanted)


def test_only_new_texts_are_encoded(spark, tmp_path):
    cache = str(tmp_path / "cache")
    rows = [(k, prose(k % 10, 20), "en", "a") for k in range(40)]
    entries = lambda: spark.read.option("recursiveFileLookup", True).schema("digest binary, n_tokens long").parquet(cache).count()
    first = count_tokens(documents(spark, rows), path("word_bpe_49k.json"), cache).collect()
    assert entries() == 10
    more = rows + [(99, prose(77, 9), "en", "a"), (100, prose(3, 20).replace(" ", "\n\t"), "en", "a")]  # new; other spacing
    second = count_tokens(documents(spark, more), path("word_bpe_49k.json"), cache).collect()
    assert entries() == 11 and set(first) < set(second) and len(second) == 42
    count_tokens(documents(spark, rows), path("byte_bpe_50k.json"), cache).collect()
    assert entries() == 21


def test_empty_table(spark, tmp_path):
    for _ in range(2):
        assert count_tokens(documents(spark, []), path("word_bpe_49k.json"), str(tmp_path)).count() == 0


@pytest.fixture(scope="module")
def counters():
    with open(path("word_bpe_49k.json"), "rb") as f:
        return token_counter(f.read(), ".json"), library_count("word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_any_text(counters, texts):
    count, wanted = counters
    assert count(pa.array(texts, pa.string())).tolist() == list(map(wanted, texts))
