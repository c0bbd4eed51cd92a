"""Corpus jobs: one function of (spark, data_dir) per operator, over whole tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmerge.llm import byte_repeats, decontamination, language_model, mixing, near_duplicates, url_filter, vector_search, word_repeats
from bucketmerge.llm import quality as quality_model
from bucketmerge.llm import toxicity as toxicity_model
from bucketmerge.llm import vector_codes as codes
from bucketmerge.llm.tables import stored
from bucketmerge.operators.joins import salted_join


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 50-word passages that earlier documents hold."""
    return word_repeats.remove_repeated_words(read(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that earlier documents hold."""
    return byte_repeats.remove_repeated_bytes(read(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, percent=85)


def _outside(parts: int, part: int) -> Column:
    """Whether crc32 of the id as text leaves another remainder than ``part``: those rows may be learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) != part


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance to be toxic, learned from two thirds of the labels."""
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic").where(_outside(3, 1))
    scored = toxicity_model.score_toxicity(read(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (~_outside(3, 1)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance to be of good quality, learned from four fifths of the labels."""
    labels = read(spark, data_dir, "labels").select("doc_id", "quality").where(_outside(5, 0))
    scored = quality_model.score_quality(read(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (~_outside(5, 0)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability, learned from six sevenths of the documents."""
    docs = read(spark, data_dir, "documents")
    scored = language_model.score_texts(docs, "crc32(cast(cast(doc_id as string) as binary)) % 7 <> 2")
    return scored.select("doc_id", (~_outside(7, 2)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every 20th one."""
    return vector_search.nearest_vectors(read(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


#: Hosts and paths with a fixed verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may enter the corpus."""
    labelled = spark.createDataFrame(url_filter.labelled_urls(), "label int, url string")
    return url_filter.judge_urls(read(spark, data_dir, "pages"), URL_RULES, labelled)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item."""
    return decontamination.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


#: Shares of all tokens that each language should have.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document to reach the target share of each language."""
    docs = read(spark, data_dir, "documents")
    return mixing.mixing_rates(docs, docs.select("doc_id", "lang"), LANGUAGE_TARGETS)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 entry numbers, with its error and that of all embeddings of its label."""
    coded, books = codes.compress_vectors(read(spark, data_dir, "embeddings"), keep=("label",))
    group = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    coded = stored(coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", group.alias("label")), "vector-codes")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return salted_join(coded, totals, "label").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
