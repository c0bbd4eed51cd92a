"""Numbers that describe whole texts, and what classifiers over them share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketmerge.llm import text_arrays as ta
from bucketmerge.llm.tables import stored

_BYTES = np.arange(256)
UPPER = (_BYTES >= 65) & (_BYTES <= 90)
LETTER = UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
SYMBOL = np.isin(_BYTES, list(b"!#$%&*@^~|<>{}[]=+_\\/"))
PUNCTUATION = ~LETTER & ~DIGIT & ~ta.IS_SPACE & (_BYTES > 32)


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` within each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets]).astype(float)


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its text, its hash and its stem's hash: lower case, without marks around it; a stem is four bytes."""
    words, cuts, begin = ta.normalised_words(ta.LOWER[data], offsets)
    start, end = cuts[:-1], cuts[1:] - 1
    for _ in range(3):
        start = start + ((start < end) & PUNCTUATION[words[np.minimum(start, len(words) - 1)]])
        end = end - ((end > start) & PUNCTUATION[words[np.maximum(end - 1, 0)]])
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    stem = ta.span_hashes(words, start, np.minimum(end, start + 4)) ^ np.uint64(1)
    return text, ta.span_hashes(words, start, end), stem


def text_table(docs: DataFrame, features: Callable[[np.ndarray, np.ndarray], np.ndarray], id_column: str, text_column: str, label: str) -> DataFrame:
    """``doc_id`` and ``features``, stored: one pass over the texts serves training and scoring.

    ``features(data, offsets)`` gets a block of texts, each ending in a space."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.flat(batch["text"], " ")
            for first, last in ta.blocks(offsets):
                x = features(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                values = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:last], values], ["doc_id", "features"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return stored(texts.mapInArrow(rows, "doc_id long, features array<double>"), label)


def labelled_sample(table: DataFrame, labels: DataFrame, bound: int) -> DataFrame:
    """Rows of ``table`` with a 0/1 ``label`` (other labels are left out): all, or about ``bound`` picked by their id."""
    labels = labels.toDF("doc_id", "label").where("label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    part = min(1.0, bound / max(1, labels.count()))
    return table.join(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000)), "doc_id")


def for_calibration() -> Column:
    """A quarter of a sample, kept from the fit."""
    return F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0


def calibrated(scored: DataFrame, sample: DataFrame) -> DataFrame:
    """``scored`` (doc_id, raw) with ``score``: the isotonic fit of ``sample``'s labels to raw scores."""
    model = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(sample)
    return model.transform(scored).withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")))
