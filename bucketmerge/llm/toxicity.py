"""Toxicity: boosted trees over a few dense features of a text, calibrated."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketmerge.llm import text_arrays as ta
from bucketmerge.llm import text_features as tf

#: Words for the person spoken to, in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "you're", "du", "dein", "dich", "ihr", "tu", "toi", "vous", "votre", "usted", "ustedes", "eres"]


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts, and how many toxic ones, hold each term."""
    for batch in batches:
        data, offsets = ta.flat(batch["text"], " ")
        text, word, stem = tf.plain_words(data, offsets)
        pairs = np.unique(np.stack([np.concatenate([word, stem]), np.concatenate([text, text]).astype(np.uint64)], axis=1), axis=0)
        terms, which, count = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
        toxic = np.bincount(which, batch["label"].to_numpy()[pairs[:, 1].astype(int)], len(terms))
        yield pa.RecordBatch.from_pydict({"term": terms.view(np.int64), "texts": count, "toxic": toxic})


def score_toxicity(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", lexicon: int = 5_000, sample: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score``, the calibrated chance that a text is labelled toxic.

    ``labels`` holds the ids and 0/1 labels to learn from; about ``sample`` of
    them are used, a quarter of those for calibration. From that sample come a
    lexicon of up to ``lexicon`` words and stems that mark toxic texts, and the
    trees over: the densities of lexicon words and stems, how many are close to a
    second-person word, and the rates of capitals, punctuation and words with
    digits or symbols inside. Only the text is looked at.

    Null and empty texts have all features zero. Without labels of both kinds
    every score is the labels' mean (0 without labels). An empty table gives no
    rows; other columns are ignored; repeated rows stay.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    known = tf.labelled_sample(texts, labels, sample)
    base = known.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if base[1] == base[2]:
        return texts.select("doc_id", F.lit(base[0] or 0.0).alias("score"))
    counts = known.where(~tf.for_calibration()).select("text", "label").mapInArrow(_documents_with, "term long, texts long, toxic double")
    marks = counts.groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    odds = (F.col("toxic") + 0.1) / (F.col("texts") - F.col("toxic") + 1) * (1 - base[0]) / base[0]
    marks = marks.where("toxic >= 3").withColumn("odds", odds).where("odds > 8").orderBy(F.desc("odds"), "term").limit(lexicon).select("term").collect()
    terms = np.sort(np.array([m.term for m in marks], np.int64).view(np.uint64))
    you = " ".join(SECOND_PERSON).encode() + b" "
    you = tf.plain_words(np.frombuffer(you, np.uint8), np.array([0, len(you)]))[1]

    def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, word, stem = tf.plain_words(data, offsets)
        n = len(offsets) - 1
        total = lambda x: np.bincount(text, x, n)
        words, size = total(None), tf.per_text(~ta.IS_SPACE[data], offsets)
        in_words, in_stems = np.isin(word, terms), np.isin(stem, terms)
        spoken = np.concatenate([[0], np.cumsum(np.isin(word, you))])
        at = np.arange(len(word))
        close = (in_words | in_stems) & (spoken[np.minimum(at + 5, len(word))] > spoken[np.maximum(at - 4, 0)])
        inner = tf.LETTER[data[:-2]] & (tf.DIGIT | tf.SYMBOL)[data[1:-1]] & tf.LETTER[data[2:]]
        obfuscated = tf.per_text(np.concatenate([[False], inner, [False]])[: len(data)], offsets)
        counts = [total(in_words), total(in_stems)]
        return np.stack([*counts, *[100 * tf.share(c, words) for c in counts], 100 * tf.share(total(close), words), tf.share(tf.per_text(tf.UPPER[data], offsets), size), tf.share(tf.per_text(tf.PUNCTUATION[data], offsets), size), 100 * tf.share(obfuscated, words)], axis=1)

    table = tf.text_table(docs, features, id_column, text_column, "features").withColumn("vector", array_to_vector("features"))
    known = tf.labelled_sample(table, labels, sample).withColumn("held", tf.for_calibration())
    model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=15, maxDepth=4, stepSize=0.3, seed=5).fit(known.where("not held"))
    raw = lambda df: model.transform(df).withColumn("raw", vector_to_array("probability")[1])
    return tf.calibrated(raw(table).select("doc_id", "raw"), raw(known.where("held")).select("label", "raw")).select("doc_id", "score")
