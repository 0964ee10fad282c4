"""Token counts of documents, kept in a cache by what a text says.

The cache is a folder of Parquet tables, one for each version of a tokenizer, that map the digest of
a text to its number of tokens. A run encodes only texts whose digest is new, each distinct one once,
and adds them. Texts that differ only in spacing that the tokenizer drops share a digest.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barflow.llm.corpus import NO_ID, known_id, stored
from barflow.llm.word_tokens import WordTokens
from barflow.llm.words import slices, split_words
from barflow.session import exists, run_folder
from barflow.sources.tables import read_table

MOST_TOKENS = 2048
BYTES_AT_ONCE = 2 << 20
ENTRY = "digest binary, n_tokens long"
# The split of tokenizers that mark word ends: no token holds white space or joins letters to marks.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def drops_spacing(model: bytes) -> bool:
    """Whether the tokenizers file (its content) splits texts into words and drops all white space between them."""
    spec = json.loads(model)
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    return steps[0].get("pattern") == {"Regex": WORD_SPLIT} and steps[0].get("behavior") == "Removed" and steps[0].get("invert") is True


def token_counter(model: bytes, kind: str) -> Callable[[pa.Array], np.ndarray]:
    """A function that counts the tokens of each text, from the content of a tokenizers (.json) or sentencepiece (.model) file."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        return lambda texts: np.array([len(ids) for ids in pieces.encode([x or "" for x in texts.to_pylist()], num_threads=1)], np.int64)
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not drops_spacing(model):
        return lambda texts: np.array([len(e.ids) for e in tokenizer.encode_batch_fast([x or "" for x in texts.to_pylist()], add_special_tokens=False)], np.int64)
    known = WordTokens(tokenizer)

    def count(texts: pa.Array) -> np.ndarray:
        words = split_words(texts, stops=True)
        number = known.find(words)
        return np.bincount(words.row, weights=known.size[number], minlength=len(texts)).astype(np.int64)

    return count


def _digest(spacing_counts: bool) -> Column:
    text = F.coalesce("text", F.lit(""))
    return F.unhex(F.sha2(text if spacing_counts else F.regexp_replace(text, r"[\t-\r ]+", " "), 256))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, most: int = MOST_TOKENS) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than most tokens) of every document.

    tokenizer_file is a tokenizers .json or a sentencepiece .model file. Tokens are those of the whole
    text without any that only mark its begin or end; a null text counts as an empty one. cache is a
    folder, new or from earlier runs; a changed file or library version starts new entries in it. Runs
    may share it at the same time. Repeated rows stay. docs needs doc_id and text.
    """
    spark, kind = docs.sparkSession, os.path.splitext(tokenizer_file)[1]
    with open(tokenizer_file, "rb") as f:
        model = f.read()
    library = "sentencepiece" if kind == ".model" else "tokenizers"
    entries = f"{cache}/{library}-{version(library)}-{hashlib.sha256(model).hexdigest()}"
    shared = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(shared.value, kind)
        for batch in batches:
            for k, texts in slices(batch.column("text"), BYTES_AT_ONCE):
                yield pa.RecordBatch.from_arrays([batch.column("digest")[k:k + len(texts)], pa.array(count(texts))], ["digest", "n_tokens"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text",
                        _digest(kind == ".model" or not drops_spacing(model)).alias("digest"))
    keyed = stored(texts.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "digest"), "text-digests")
    distinct = keyed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    missing = distinct
    if exists(spark, entries):
        missing = distinct.join(spark.read.schema(ENTRY).parquet(entries), "digest", "left_anti")
    # The text of one document for each new digest; joining on the id too keeps copies apart.
    texts.join(missing, ["doc_id", "digest"], "left_semi").select("digest", "text").mapInArrow(encode, ENTRY).write.mode("append").parquet(entries)
    counts = distinct.join(spark.read.schema(ENTRY).parquet(entries), "digest").groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    # Stored, so that the join below can split the partition of a text that fills much of the corpus.
    return keyed.join(stored(counts, "text-tokens"), "digest").select(
        known_id().alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > most).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, from a new cache."""
    return count_tokens(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), run_folder(spark, "token-counts"))
