import os
import random

import numpy as np
from pyspark.sql import functions as F

from barflow.llm.language_id import document_languages, fit_languages, predict_language
from tests.llm.texts import documents, odd_rows

SYLLABLES = {"north": "ka ri mu to sa".split(), "south": "bel dor fin gal hep".split()}


def invented(language, seed):
    """Text of a made-up language."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(draw.randint(3, 60)))


def test_tells_invented_languages_apart(spark):
    rows = [(k, invented(x, k), x) for k in range(200) for x in ["north", "south"][k % 2:k % 2 + 1]]
    docs = documents(spark, rows)
    model = fit_languages(docs.where("doc_id < 100"))
    found = docs.where("doc_id >= 100").select("lang", predict_language("text", model).alias("p")).collect()
    assert all(r.lang == r.p.language and 0.5 < r.p.score <= 1 for r in found)


def test_held_out_accuracy_on_stored_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, root).join(truth, "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_odd_rows(spark):
    docs = documents(spark, odd_rows() + [(50, "12 + 30 = 42!"), (51, "é"), (52, "я")])
    for model in (fit_languages(docs), None):
        found = docs.select("doc_id", "text", predict_language("text", model).alias("p")).collect()
        assert len(found) == docs.count()
        for r in found:
            blank = model is None or not any(c.isalpha() for c in r.text or "")
            assert (r.p.language == "und") == blank and 0 <= r.p.score <= 1 and (r.p.score == 0) == blank


def test_repeated_rows_teach_once(spark):
    rows = [(k, invented(x, k), x) for k in range(40) for x in ["north", "south"][k % 2:k % 2 + 1]]
    once, often = (fit_languages(documents(spark, r), texts_per_language=10) for r in (rows, rows + rows[:3] * 100))
    assert once.languages == often.languages and np.array_equal(once.weights, often.weights)


def test_nothing_to_learn_from(spark):
    assert fit_languages(documents(spark, [])) is None
    assert fit_languages(documents(spark, [(1, "text", None), (2, None, "en")])) is None
