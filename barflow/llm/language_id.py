"""Language identification with a string kernel.

Two texts are as similar as the sets of letter sequences they hold (the blended-spectrum presence
kernel, normalised). Kernel ridge regression with one output for each language is solved in the
space of a few landmark texts (Nyström), so a prediction is a matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from barflow.llm.words import plain_letters, text_bytes
from barflow.sources.tables import read_table

LONGEST = 4
SLOT_BITS = 14
TEXTS_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 80
RIDGE = 1e-3
PARTS = 64
BATCH = 256
UNKNOWN = "und"
PREDICTION = "struct<language: string, score: double>"


@dataclass
class LanguageModel:
    """A weight for each letter sequence and language."""

    languages: list[str]
    weights: np.ndarray


def spectrum(texts: pa.Array) -> np.ndarray:
    """One row per text: 1 for every sequence of up to LONGEST bytes of letters that it holds."""
    data, offsets = text_bytes(texts)
    data = plain_letters(data)
    out = np.zeros((len(offsets) - 1, 1 << SLOT_BITS), dtype=np.float32)
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        own = data[start:end]
        own = own[(own != 32) | (np.append(own[1:], 32) != 32)].astype(np.uint32)
        code = own
        for n in range(1, LONGEST + 1):
            out[row, (code * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(32 - SLOT_BITS)] = 1
            code = (code[:-1] << np.uint32(8)) | own[n:]
            if not len(code):
                break
    return out


def _normal(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from up to texts_per_language whole texts of each lang; None if there are none.

    The texts are chosen by a hash of their doc_id, so refits agree. Rows without lang or text
    teach nothing; of rows that share doc_id and lang, one does. What reaches the driver is one bit for each letter sequence and chosen text.
    """
    chosen = (labelled.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang").distinct()
              .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))))
    for keys in (["lang", "part"], ["lang"]):  # a frequent language is narrowed down in parts first
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts_per_language)
    chosen = chosen.drop("part")

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(row > 0).tobytes() for k in range(0, len(texts), BATCH) for row in spectrum(texts[k:k + BATCH])], pa.binary())

    rows = (labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
            .groupBy("lang", "place").agg(F.min("text").alias("text"))
            .select("lang", "place", packed("text").alias("bits")).orderBy("lang", "place").collect())
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    texts = _normal(np.unpackbits(np.stack([np.frombuffer(r.bits, np.uint8) for r in rows]), axis=1).astype(np.float32))
    landmarks = texts[[r.place <= LANDMARKS_PER_LANGUAGE for r in rows]]
    wanted = np.array([[r.lang == x for x in languages] for r in rows], dtype=np.float64)
    kernel, own = (texts @ landmarks.T).astype(np.float64), (landmarks @ landmarks.T).astype(np.float64)
    solution = np.linalg.lstsq(kernel.T @ kernel + RIDGE * len(rows) * own, kernel.T @ wanted, rcond=None)[0]
    return LanguageModel(languages, (landmarks.T @ solution).astype(np.float32))


def predict_language(text: Column | str, model: LanguageModel | None) -> Column:
    """The language of a text and a score from 0 to 1: its share of the outputs of all languages.

    A text that is null or has no letter is UNKNOWN with score 0, and so is any without a model.
    """
    @F.arrow_udf(PREDICTION)
    def predicted(texts: pa.Array) -> pa.Array:
        best, score = [], []
        for k in range(0, len(texts), BATCH):
            outputs = np.clip(_normal(spectrum(texts[k:k + BATCH])) @ model.weights, 1e-6, None)
            best.append(outputs.argmax(axis=1))
            score.append(outputs.max(axis=1) / outputs.sum(axis=1))
        language = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([language, pa.array(np.concatenate(score), pa.float64())], ["language", "score"])

    text = F.col(text) if isinstance(text, str) else text
    nothing = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing
    # As one that may vary, the function isn't run again for each use of its result.
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted.asNondeterministic()(text)).otherwise(nothing)


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents that models never learn from; a null doc_id belongs to it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that saw only those not held out."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = predict_language("text", model)
    return (docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")))
