"""Text quality: a Gaussian-kernel ridge classifier through random Fourier features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketmerge.llm import text_arrays as ta
from bucketmerge.llm import text_features as tf


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Size, shares of kinds of bytes, and how much the words of a text repeat."""
    size = tf.per_text(~ta.IS_SPACE[data], offsets)
    words, cuts, begin = ta.normalised_words(data, offsets)
    count = np.diff(begin).astype(float)
    hashes = ta.span_hashes(words, cuts[:-1], cuts[1:])
    text = np.repeat(np.arange(len(count)), np.diff(begin))

    def distinct(x: np.ndarray, owner: np.ndarray) -> np.ndarray:
        order = np.lexsort((x, owner))
        x, owner = x[order], owner[order]
        new = np.ones(len(x), bool)
        new[1:] = (x[1:] != x[:-1]) | (owner[1:] != owner[:-1])
        return np.bincount(owner[new], minlength=len(count)) / np.maximum(np.bincount(owner, minlength=len(count)), 1)

    pairs = hashes[:-1] * np.uint64(3) + hashes[1:]
    inside = text[:-1] == text[1:]
    last = words[np.maximum(cuts[1:] - 2, 0)]
    before = words[np.maximum(cuts[1:] - 3, 0)]
    shouted = tf.SYMBOL[last] & (tf.PUNCTUATION[before] | (last != ord("!")))
    columns = [
        np.log1p(count),
        np.sqrt(tf.share(size, count)),
        tf.share(tf.per_text(tf.UPPER[data], offsets), size),
        tf.share(tf.per_text(tf.PUNCTUATION[data], offsets), size),
        tf.share(tf.per_text(tf.SYMBOL[data], offsets), size),
        tf.share(tf.per_text(tf.DIGIT[data], offsets), size),
        tf.share(np.bincount(text, shouted, len(count)), count),
        distinct(hashes, text),
        distinct(pairs[inside], text[:-1][inside]),
        tf.share(np.bincount(text[:-1][inside], (hashes[:-1] == hashes[1:])[inside], len(count)), count),
    ]
    return np.stack(columns, axis=1)


def score_quality(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", fourier: int = 256, width: float = 2.0, ridge: float = 1e-3, sample: int = 40_000) -> DataFrame:
    """``doc_id`` and ``score``, the calibrated chance that a text's label is 1.

    ``labels`` holds the ids and 0/1 labels to learn from; about ``sample`` of
    them are used, a quarter of those for calibration. Only the text is looked at.
    Cosines of random projections stand for a Gaussian kernel of ``width`` over
    the statistics; each partition of the sample sums its part of the normal
    equations, and their solution scores every text.

    Null and empty texts are scored by their (zero) statistics. Without labels of
    both kinds every score is the labels' mean (0.5 without labels). An empty
    table gives no rows; other columns are ignored; repeated rows stay.
    """
    table = tf.text_table(docs, document_statistics, id_column, text_column, "statistics")
    known = tf.labelled_sample(table, labels, sample).withColumn("held", tf.for_calibration()).cache()
    mean = known.agg(F.avg("label"), F.min("label"), F.max("label"), *[F.avg(F.col("features")[i]) for i in range(10)], *[F.stddev_pop(F.col("features")[i]) for i in range(10)]).first()
    if mean[1] == mean[2]:
        return table.select("doc_id", F.lit(0.5 if mean[0] is None else mean[0]).alias("score"))
    middle, spread = np.array(mean[3:13], float), np.maximum(np.array(mean[13:], float), 1e-6)
    rng = np.random.default_rng(11)
    frequencies, phases = rng.normal(0, 1 / width, (10, fourier)), rng.uniform(0, 2 * np.pi, fourier)

    def lifted(features: pd.Series) -> np.ndarray:
        x = np.clip((np.stack(features.to_numpy()) - middle) / spread, -8, 8)
        return np.hstack([np.sqrt(2 / fourier) * np.cos(x @ frequencies + phases), np.ones((len(x), 1))])

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((fourier + 1, fourier + 2))
        for batch in batches:
            if len(batch):
                z = lifted(batch["features"])
                total += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"total": [total.ravel()]})

    parts = known.where(~F.col("held")).select("features", "label").coalesce(8).mapInPandas(sums, "total array<double>").collect()
    total = np.sum([np.array(p.total) for p in parts], axis=0).reshape(fourier + 1, fourier + 2)
    count = max(1.0, total[-1, -2])
    weights = np.linalg.solve(total[:, :-1] / count + ridge * np.eye(fourier + 1), total[:, -1] / count)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = lifted(batch["features"]) @ weights if len(batch) else np.zeros(0)
            yield batch.drop(columns="features").assign(raw=raw)

    raw = table.mapInPandas(score, "doc_id long, raw double")
    held = known.where("held").select("doc_id", "label", "features").mapInPandas(score, "doc_id long, label double, raw double")
    return tf.calibrated(raw, held).select("doc_id", "score")
