"""From raw documents to the token ids of a training mix.

Each stage gets the documents that the one before kept, as a stored table, and decides about all
of them. All stages but the last return documents with their columns.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barflow.llm.corpus import stored
from barflow.llm.decontamination import without_leaks
from barflow.llm.language_id import UNKNOWN, fit_languages, held_out, predict_language
from barflow.llm.mixing import mixed_documents
from barflow.llm.near_duplicates import without_near_duplicates
from barflow.llm.token_files import token_digests
from barflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language; others without a lang get the one found, if any document has a lang to learn from."""
    model = fit_languages(docs.where(~held_out()))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Packed, so that no column of docs can share a name with the prediction.
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), predict_language("text", model).alias("found"))
    lang = F.coalesce("d.lang", "found.language").alias("lang")
    return packed.where(F.col("found.language") != UNKNOWN).select(*[lang if c == "lang" else F.col(f"d.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some repeatedly, until each source has its share."""
    return mixed_documents(docs)


def stored_order(docs: DataFrame) -> list[Column] | None:
    """The place of each row in the files that docs was read from; None if it comes from elsewhere."""
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    try:
        docs.select(*place)
    except AnalysisException:
        return None
    return place


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token files, in the order of the mix; per document, where its ids lie and their checksum."""
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), stored_order(docs))


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is stored before the next starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
