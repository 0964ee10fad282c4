"""Small made-up documents shared by the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, chunk string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(doc_id, text[, lang[, source]]) as documents with an extra column whose name operators use inside."""
    full = [(*r, *[None] * (4 - len(r))) for r in rows]
    return spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), "x") for r in full], DOCUMENTS)


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def odd_rows() -> list[tuple]:
    """Made-up rows with nulls, empty and very long texts, repeated rows and repeated ids."""
    shared = prose(1, 40)
    return [
        (1, shared, "en", "a"), (2, f"Lead in\n{shared}\tand out", "en", "a"), (2, "another text with the same id", "de", "b"),
        (3, None, None, None), (4, "", "en", "a"), (5, " \n\t ", None, "b"), (None, f"no id {shared}", "en", None),
        (6, prose(2, 20_000), "fr", "a"), (7, prose(2, 20_000), "fr", "a"), (7, prose(2, 20_000), "fr", "a"),
        (8, shared.upper(), "en", "c"), (-3, f"été   {shared}", "fr", "c"), (9, "one", "en", "c"), (10, "one", "en", "c"),
        (11, shared + " " + shared, "en", "a"), (12, "x " * 50, "en", "a"), (13, "x " * 51, "en", "a"),
    ]
