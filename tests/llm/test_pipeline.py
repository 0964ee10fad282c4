import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import documents, odd_rows, prose


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents with a leaked benchmark item, copies and a text in no language."""
    root = str(tmp_path_factory.mktemp("corpus"))
    item = "Which river " + prose(777, 20) + "? The green one."
    rows = odd_rows() + [(100 + k, prose(k, 40 + k), ["en", "de"][k % 2], f"s{k % 3}") for k in range(80)]
    rows += [(500, f"{prose(90, 60)} {item} {prose(91, 60)}", "en", "s0"), (501, "12 34 --", "en", "s0")]
    rows += [(600 + k, prose(3, 43) + f" tail{k}", "en", "s1") for k in range(5)]
    documents(spark, rows).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, corpus).cache()
        assert docs.columns == columns
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
    language, copies, leaks, mix = kept
    assert not {3, 4, 5, 501} & set(language) and {500, 100, 600, None} <= set(language)
    assert set(range(600, 605)) & set(copies) == set() and {103, 500} <= set(copies) and 10 not in copies
    assert set(copies) - set(leaks) == {500}
    assert set(mix) <= set(leaks)


def test_token_files_keep_the_order_of_the_mix(spark, tmp_path):
    rows = [(k * 37 % 101, prose(k, 5), "en", "a") for k in range(300)]
    docs = documents(spark, rows)
    docs.coalesce(1).write.option("maxRecordsPerFile", 70).parquet(f"{tmp_path}/mix")
    for read, wanted in ((spark.read.parquet(f"{tmp_path}/mix"), [r[0] for r in rows]), (docs, sorted(r[0] for r in rows))):
        found = corpus_pipeline.write_tokens(spark, read, str(tmp_path)).collect()
        assert [r.doc_id for r in sorted(found, key=lambda r: r.start)] == wanted


def test_extra_columns_may_have_any_name(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for name in ("found", "d", "key", "words", "size", "place", "shards", "a.b"):
        docs = docs.withColumn(name, F.lit(1))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == columns and docs.count() > 0


def test_run_gives_token_places(spark, corpus):
    rows = sorted(corpus_pipeline.run(spark, corpus).collect(), key=lambda r: r.start)
    assert rows and all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))


def test_keeps_documents_without_any_lang(spark, corpus, tmp_path):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{corpus}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.where("lang is not null").count() == 0
    assert {r.doc_id for r in docs.select("doc_id").collect()} - {r.doc_id for r in kept.select("doc_id").collect()} == {3, 4, 5, 501}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
