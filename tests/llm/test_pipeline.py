"""The stages of the corpus pipeline, one by one, on invented documents."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rate double, copies int, copy string"


def document(doc_id, text, lang="en"):
    return (doc_id, text, lang, "web", len(text or ""), 0.5, 7, "x")


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


@pytest.fixture()
def folder(spark, tmp_path):
    benchmark = [(1, words("item", 40))]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i % 2 == 0), 0) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_low_quality_documents_go(spark, folder):
    docs = [document(i, words(i, 60) if i % 2 == 0 else "!!! BUY $$$ " * (5 + i % 7)) for i in range(400)]
    kept = pipeline.good_quality(spark, spark.createDataFrame(docs, SCHEMA), folder)
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]
    assert {r.doc_id for r in kept.collect()} == set(range(0, 400, 2))


def test_one_of_each_group_stays(spark, folder):
    docs = [document(i, words(i % 5, 80) + f" end{i}") for i in range(20)] + [document(50, None), document(51, None)]
    kept = pipeline.one_of_each_group(spark, spark.createDataFrame(docs, SCHEMA), folder)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 50, 51]


def test_repeated_passages_are_cut(spark, folder):
    docs = [document(1, words(1, 30)), document(2, "before " + words(1, 30) + " after"), document(3, None)]
    kept = pipeline.without_repeats(spark, spark.createDataFrame(docs, SCHEMA), folder)
    assert {r.doc_id: (r.text, r.n_chars, r.copy) for r in kept.collect()} == {1: (words(1, 30), 179, "x"), 2: ("before  after", 13, "x"), 3: ("", 0, "x")}


def test_documents_with_benchmark_items_go(spark, folder):
    docs = [document(1, words(1, 50)), document(2, words(2, 50) + " " + words("item", 40) + " " + words(3, 9)), document(3, "")]
    kept = pipeline.without_benchmarks(spark, spark.createDataFrame(docs, SCHEMA), folder)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_languages_are_mixed_beside_columns_of_the_same_names(spark, folder):
    docs = [document(i, f"{lang * 3} " * 50, lang) for i, lang in enumerate(["en", "de", "es", "fr"] * 30 + ["en"] * 200)]
    mixed = pipeline.mixed_languages(spark, spark.createDataFrame(docs, SCHEMA), folder)
    assert mixed.columns[-4:] == ["copies", "copy", "rate_in_mix", "copy_in_mix"]
    rows = mixed.collect()
    assert all(r.copy == "x" and r.copy_in_mix >= 1 for r in rows)
    share = sum(r.lang == "en" for r in rows) / len(rows)
    assert abs(share - 0.4) < 0.08
