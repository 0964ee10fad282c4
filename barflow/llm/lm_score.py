"""Language-model scores of documents by stupid backoff over the n-gram counts of the whole corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barflow.llm.code_exchange import BUCKET_CODES, ask_corpus
from barflow.llm.corpus import CHUNK_BYTES, chunked, known_id, text_size
from barflow.llm.words import Words, split_words, window_hashes
from barflow.sources.tables import read_table

ORDER = 3
BACKOFF = 0.4
WORD_BYTES = 6
SPARE_BITS = 18
RESULT = "doc_id long, n_words long, log_score double, mean_log_score double"


def _ngrams(table: pa.Table, order: int, cut: np.uint64) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, the chunk's distinct n-gram codes after a leading 0, and for each order and word the number
    of the n-gram that ends there (0: none)."""
    words = split_words(table["text"], lower=True)
    found = [window_hashes(words, n) for n in range(1, order + 1)]
    codes = np.concatenate([codes for codes, _ in found]) >> cut
    codes[codes == 0] = 1
    distinct, number = np.unique(np.append(codes, np.uint64(0)), return_inverse=True)
    ending, done = np.zeros((order, len(words.code)), dtype=np.int64), 0
    for n, (own, at) in enumerate(found):
        ending[n, at + n] = number[done:done + len(own)]
        done += len(own)
    return words, distinct, np.bincount(number, minlength=len(distinct)), ending


def _own_counts(row: np.ndarray, ending: np.ndarray, kinds: int) -> np.ndarray:
    """How often each n-gram of ending occurs in its own document."""
    keys = row * kinds + ending
    _, number, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[number]


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """doc_id, n_words, log_score and mean_log_score (per word) of every document.

    A word scores count(n-gram) / count(its first n - 1 words) for the longest n-gram up to order
    that any other document holds too, times backoff for each order given up. All counts cover the
    whole corpus less the document itself, so a text can't vouch for itself. A word that no other
    document has scores as one more step back from a single occurrence. A-Z count as lower case.

    Texts that are null or have no words, and a document alone in its corpus, have null scores.
    docs needs doc_id and text; other columns are ignored. N-grams are compared by codes long
    enough that about one in 2^18 shares its code with another.
    """
    size = text_size(docs)
    words_about = size // WORD_BYTES + 1
    bits = min(64, words_about.bit_length() + SPARE_BITS)
    cut = np.uint64(64 - bits)

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words, distinct, counts, _ = _ngrams(table, order, cut)
        counts[0] = len(words.code)  # code 0 carries the number of words
        return distinct, counts

    def answer(group: np.ndarray, facts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(facts, np.flatnonzero(np.diff(group, prepend=-1)))[group]

    def use(table: pa.Table, totals: np.ndarray) -> pa.Table:
        words, distinct, _, ending = _ngrams(table, order, cut)
        totals = totals.astype(np.int64)
        n_words = words.per_row
        others = totals[0] - n_words[words.row]
        score = np.log(backoff / np.maximum(others, 1))  # of a word that nobody else has
        context = others
        for n in range(order):
            count = np.where(ending[n] > 0, totals[ending[n]] - _own_counts(words.row, ending[n], len(distinct)), 0)
            seen = count > 0
            if n:
                score = np.where(ending[n] > 0, score + np.log(backoff), score)
            score[seen] = np.log(count[seen] / context[seen])
            context = np.concatenate([[0], count[:-1]])
        total = np.bincount(words.row, weights=score, minlength=table.num_rows)
        known = (n_words > 0) & (totals[0] > n_words)
        return pa.table({
            "doc_id": table["doc_id"], "n_words": pa.array(n_words, pa.int64()),
            "log_score": pa.array(total, mask=~known),
            "mean_log_score": pa.array(total / np.maximum(n_words, 1), mask=~known),
        })

    out = ask_corpus(chunked(docs, max(1, -(-size // (2 * CHUNK_BYTES)))), max(1, order * words_about // BUCKET_CODES),
                     ask, answer, use, RESULT, bits)
    return out.withColumn("doc_id", known_id())


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return score_documents(read_table(spark, root, "documents"))
