"""Turn raw documents into a training corpus: five stages, each over all that the one before kept.

Every stage takes ``(spark, docs, data_dir)`` and returns documents with the
columns they came with. Null texts count as empty. Rows that repeat an id are one
document: they stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmerge.llm import jobs
from bucketmerge.llm.byte_repeats import remove_repeated_bytes
from bucketmerge.llm.decontamination import contaminated
from bucketmerge.llm.mixing import mixing_rates
from bucketmerge.llm.near_duplicates import near_duplicates
from bucketmerge.llm.quality import score_quality
from bucketmerge.llm.tables import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose chance of good quality is under 0.3."""
    labels = jobs.read(spark, data_dir, "labels").select("doc_id", "quality")
    return _without(docs, score_quality(docs, labels).where("score < 0.3"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles keep the one with the smallest id."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut 50-byte strings that an earlier document holds out of the texts."""
    texts = remove_repeated_bytes(docs, with_text=True).select("doc_id", F.col("kept_text").alias("text"), F.length("kept_text").cast("long").alias("n_chars"))
    others = docs.drop(*[c for c in ("text", "n_chars") if c in docs.columns]).dropDuplicates(["doc_id"])
    return others.join(texts, "doc_id").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold half of a benchmark item or more."""
    return _without(docs, contaminated(docs, jobs.read(spark, data_dir, "benchmark")))


def mixed_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that languages reach their share of tokens.

    Adds each document's ``rate``, and ``copy``, which numbers its rows; where
    documents have such a column already, the new one ends in ``_in_mix``.
    """
    rates = mixing_rates(docs, docs.select("doc_id", "lang"), jobs.LANGUAGE_TARGETS).where("copies > 0").dropDuplicates(["doc_id"])
    new = [F.col("_mix.rate"), F.explode(F.sequence(F.lit(1), "_mix.copies"))]
    names = [c + "_in_mix" * (c in docs.columns) for c in ("rate", "copy")]
    copies = docs.join(rates.select("doc_id", F.struct("rate", "copies").alias("_mix")), "doc_id")
    return copies.select(*docs.columns, *[c.alias(name) for c, name in zip(new, names, strict=True)])


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("language mix", mixed_languages),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; each result is stored and read again."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
