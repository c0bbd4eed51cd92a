"""Weight documents so that their domains reach target shares of all tokens."""

from __future__ import annotations

import logging
from itertools import chain

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketmerge.llm import text_arrays as ta
from bucketmerge.llm import text_features as tf
from bucketmerge.llm.tables import stored

log = logging.getLogger(__name__)

_KINDS = 128


def pair_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A text's number of words, and the share of each kind of byte pair (scaled)."""
    low = ta.LOWER[data]
    kind = (low[:-1] * np.uint8(31) + low[1:] * np.uint8(17)) % np.uint8(_KINDS)
    counts = np.stack([np.bincount(kind[i : j - 1], minlength=_KINDS) for i, j in zip(offsets[:-1], offsets[1:], strict=True)])
    space = ta.IS_SPACE[data]
    ends = tf.per_text(np.concatenate([[False], space[1:] & ~space[:-1]]), offsets)
    return np.column_stack([ends, 30 * counts / np.maximum(counts.sum(axis=1), 1)[:, None]])


#: Steps between two stored states of the rates: a document's rate is worked out again from the last one.
_STORED_EVERY = 10


def _fitted_rates(chances: DataFrame, share: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """``chances`` with a ``rate`` per document, fitted by projected gradient steps, and how far domains are off, in shares of all tokens.

    What is minimised is the sum of the domains' squared distances from their target
    tokens, each relative to what the domain holds, so that rare domains move as fast as
    common ones. Every step moves each document's rate by its chances times those
    distances, whatever the document's length, then raises negative rates to 0. Steps end
    when the targets are reached or come no closer.
    """
    p = [F.col("p")[i] for i in range(len(share))]
    total, *products = chances.agg(F.sum("n_tokens"), *[F.sum(F.col("n_tokens") * a * b) for a in p for b in p]).first()
    rated = chances.withColumn("rate", F.lit(1.0))
    if not total:
        return rated, np.zeros(len(share))
    holds = np.reshape(products, (len(share), -1)).sum(1)
    scale = np.divide(1, holds, out=np.zeros(len(share)), where=holds > 0)
    distance = lambda: np.array(rated.agg(*[F.sum(F.col("rate") * F.col("n_tokens") * a) for a in p]).first()) - share * total
    off, before, steps = distance(), np.inf, 0
    while np.abs(off).max() > 1e-4 * total and (now := float(off @ (off * scale))) < before * (1 - 1e-4):
        move = sum((F.lit(float(x)) * a for x, a in zip(off * scale, p, strict=True)), F.lit(0.0))
        rated = rated.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - move))
        before, steps = now, steps + 1
        if steps % _STORED_EVERY == 0:
            rated = stored(rated, "rates")
        off = distance()
    return rated, off / total


def mixing_rates(docs: DataFrame, domains: DataFrame, targets: dict[str, float], *, id_column: str = "doc_id", text_column: str = "text", sample: int = 10_000) -> DataFrame:
    """How often to use each document so that expected domain totals match ``targets``.

    ``domains`` holds ids and known domain names; a softmax regression over byte
    pairs learns from about ``sample`` of them and gives every document a chance
    for each domain of ``targets``. Rates then start at 1
    and move, never below 0 but as high as it takes, until the domains' expected
    tokens (rate * tokens * chance) are at their target share of all tokens. If no
    rates get there, the nearest are kept and a warning is logged. Each step of the fit
    needs one sum per domain over all documents; rates stay with their documents.

    Returns ``doc_id``, ``n_tokens``, ``chances`` (by domain name), ``rate`` and
    ``copies``: the rate rounded up or down at random, by the id, with the rate
    as its mean. Null and empty texts have no tokens and keep rate 1. Known domains
    outside ``targets`` and null ones are not learned from; with fewer than two
    left, all chances are equal. Repeated rows count each; other columns are
    ignored; an empty table gives no rows.
    """
    names = sorted(targets)
    share = np.array([targets[n] for n in names], float) / sum(targets.values())
    table = tf.text_table(docs, pair_shares, id_column, text_column, "pairs").select("doc_id", F.col("features")[0].alias("n_tokens"), array_to_vector(F.slice("features", 2, _KINDS)).alias("features"))
    number = F.create_map(*chain.from_iterable((F.lit(n), F.lit(float(i))) for i, n in enumerate(names)))
    known = domains.toDF("doc_id", "domain").where(F.col("domain").isin(names)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    part = min(1.0, sample / max(1, known.count()))
    known = table.join(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000)), "doc_id").select("features", number[F.col("domain")].alias("label")).cache()
    seen = sorted(r.label for r in known.select("label").distinct().collect())  # one row per domain
    if len(seen) < 2:
        chances = table.withColumn("p", F.array(*[F.lit(1 / len(names))] * len(names)))
    else:
        model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60).fit(known)
        found = vector_to_array("probability")
        chances = model.transform(table).withColumn("p", F.array(*[found[i] if i in seen else F.lit(0.0) for i in range(len(names))]))
    chances = stored(chances.select("doc_id", "n_tokens", "p"), "chances")

    rated, off = _fitted_rates(chances, share)
    if np.abs(off).max() > 1e-3:
        log.warning("No rates reach the target shares; the nearest are off by %s of all tokens", dict(zip(names, off.round(4).tolist(), strict=True)))
    chosen = rated.withColumn("rate", F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(1.0))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return chosen.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), F.map_from_arrays(F.array(*map(F.lit, names)), "p").alias("chances"), "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies"))
