"""Near-duplicate documents: minimum hashes, bands, exact confirmation, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketmerge.llm import text_arrays as ta
from bucketmerge.llm.components import connected_components
from bucketmerge.llm.tables import stored

#: Bytes kept of each shingle's hash when whole sets are compared.
_WIDTH = 6


def _shingles(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By block of texts: its first text, the distinct hashes of each text's word shingles, and their offsets."""
    data, offsets = ta.flat(texts, " ")
    data = ta.LOWER[data]
    for first, last in ta.blocks(offsets):
        part, cuts, words = ta.normalised_words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        count = np.diff(words)
        per = np.where(count >= size, count - size + 1, np.minimum(count, 1))
        begin = ta.ranges(words[:-1], per)
        text = np.repeat(np.arange(last - first), per)
        hashes = ta.span_hashes(ta.span_hashes(part, cuts[:-1], cuts[1:]), begin, np.minimum(begin + size, words[text + 1]))
        order = np.argsort(hashes)
        order = order[np.argsort(text[order].astype(np.min_scalar_type(last - first)), kind="stable")]
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield first, hashes[new], np.searchsorted(text[new], np.arange(last - first + 1))


def _sign(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 63, bands * rows, np.uint64)
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for first, hashes, offsets in _shingles(batch["text"], size):
            count = np.diff(offsets)
            some = np.flatnonzero(count)
            least = np.empty((len(some), len(factors)), np.uint64)
            buffer = np.empty_like(hashes)
            for i, (factor, shift) in enumerate(zip(factors, shifts, strict=True)):
                np.multiply(hashes, factor, out=buffer)
                np.add(buffer, shift, out=buffer)
                least[:, i] = np.minimum.reduceat(buffer, offsets[:-1][some]) if len(some) else 0
            keys = ta.mix(least.reshape(len(some), bands, rows) * factors[:rows]).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
            sets = np.stack([np.add.reduceat(ta.mix(hashes * f), offsets[:-1][some]) if len(some) else np.zeros(0, np.uint64) for f in factors[:2]], axis=1)
            here = ids[first : first + len(count)]
            identity = [x.tobytes() for x in here]  # texts without words are like no other
            signature, band = [b""] * len(count), [[]] * len(count)
            short = (ta.mix(least) >> np.uint64(48)).astype(np.uint16)  # the highest bits of a long text's minima are all zero
            for i, at in enumerate(some):
                identity[at], signature[at], band[at] = sets[i].tobytes(), short[i].tobytes(), keys[i].view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": here, "n_shingles": count, "same": pa.array(identity, pa.binary()), "signature": pa.array(signature, pa.binary()), "bands": pa.array(band, pa.list_(pa.int64()))})


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, offsets in _shingles(batch["text"], size):
            raw = np.ascontiguousarray((hashes >> np.uint64(64 - 8 * _WIDTH)).view(np.uint8).reshape(-1, 8)[:, :_WIDTH]).ravel()
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][first : first + len(offsets) - 1], "whole": ta.binary_array(raw, offsets * _WIDTH).cast(pa.binary())})


def _alike(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree in at least ``share`` of their places."""
    for batch in batches:
        if batch.num_rows:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("x", "y"))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).mean(axis=1) >= share))


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose whole sets overlap enough."""
    for batch in batches:
        linked = []
        for x, y in zip(batch["x"], batch["y"], strict=True):
            x, y = _whole(x), _whole(y)
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _whole(x: pa.Scalar) -> np.ndarray:
    out = np.zeros((len(x.as_buffer()) // _WIDTH, 8), np.uint8)
    out[:, :_WIDTH] = np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, _WIDTH)
    return out.view(np.uint64).ravel()


def _joined_in_block(block: pa.Table, percent: int) -> pa.Table:
    """Compare all documents of a block at once; return each with the first document its links lead to.

    Rows of a 0/1 matrix are documents, columns the shingles that several of them
    hold; its product with itself counts what each two have in common.
    """
    sets = [_whole(x) for x in block["whole"]]
    size = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    owner, which = owner[shared[which]], (np.cumsum(shared) - 1)[which][shared[which]]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        i, j = np.searchsorted(which, [low, low + 4096])
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[i:j], which[i:j] - low] = 1
        both += holds @ holds.T
    linked = 100 * both.astype(np.int64) >= percent * (size[:, None] + size[None, :] - both.astype(np.int64))
    np.fill_diagonal(linked, True)
    ids = block["doc_id"].to_numpy()
    label = ids
    while True:
        least = np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (least == label).all():
            break
        label = least
    return pa.table({"a": ids[ids != label], "b": label[ids != label]})


def _beside(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with ``column`` of both documents as x and y."""
    x = table.select(F.col("doc_id").alias("a"), F.col(column).alias("x"))
    y = table.select(F.col("doc_id").alias("b"), F.col(column).alias("y"))
    return pairs.join(y, "b").join(x, "a").select("a", "b", "x", "y")


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80, bands: int = 24, rows: int = 6, few: int = 32, block: int = 500) -> DataFrame:
    """Group documents whose sets of word shingles overlap by ``percent`` or more
    of their union, directly or through others.

    A-Z count as lower case; words are runs of bytes other than space and 09-0D.
    A text with fewer than ``shingle_words`` words has one shingle, all of them.
    Returns per document ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable) and ``kept`` (whether that is its own).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Other columns are ignored; an empty table gives no rows; rows that repeat an
    id each get a row.

    ``bands`` of ``rows`` minimum hashes find candidates: two documents that
    overlap by 80 % meet in a band with a probability of 0.9994 (85 %: 0.99999).
    Documents with equal sets count as one from the start. In each band bucket
    the members are first compared with one of them, in a second round with
    another. Buckets whose members then form one group are done. In the others all
    members are compared: pair by pair where there are up to ``few`` of them, else
    in blocks, so that no pair that could join two groups is left out and no task
    holds a whole bucket.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(docs.mapInArrow(lambda b: _sign(b, shingle_words, bands, rows), "doc_id long, n_shingles long, same binary, signature binary, bands array<long>"), "signatures")
    first = signed.groupBy("same").agg(F.min("doc_id").alias("group"))
    groups = stored(signed.select("doc_id", "n_shingles", "same").join(first, "same").select("doc_id", "n_shingles", "group"), "groups")
    distinct = signed.join(groups.where("doc_id = group").select("doc_id").distinct(), "doc_id", "left_semi")

    members = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    members = stored(members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "bucket").distinct(), "buckets")
    candidates = members.select("doc_id").distinct()
    signatures = stored(distinct.select("doc_id", "signature").join(candidates, "doc_id"), "candidates")
    sets = stored(docs.join(candidates, "doc_id").select("doc_id", "text").mapInArrow(lambda b: _sets(b, shingle_words), "doc_id long, whole binary"), "sets")

    links, labels = None, None
    for turn in range(3):
        placed = members.withColumn("component", F.col("doc_id"))
        if labels is not None:
            placed = members.join(labels, members.doc_id == labels.node, "left").select("doc_id", "bucket", F.coalesce("component", "doc_id").alias("component"))
        open_buckets = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min_by(F.struct("doc_id", "component"), F.xxhash64("doc_id", F.lit(turn))).alias("other"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket", "n", "other")
        placed = stored(placed.join(open_buckets, "bucket"), "open")
        if turn < 2:
            pairs = placed.select("doc_id", "component", "other.*").toDF("x", "x_component", "y", "y_component").where("x_component <> y_component")
        else:
            small = placed.where(F.col("n") <= few).select("bucket", "doc_id", "component")
            pairs = small.toDF("bucket", "x", "x_component").join(small.toDF("bucket", "y", "y_component"), "bucket").where("x < y and x_component <> y_component")
        pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        alike = _beside(pairs, signatures, "signature").mapInArrow(lambda b: _alike(b, percent / 100 - 0.15), "a long, b long")
        new = _beside(alike, sets, "whole").mapInArrow(lambda b: _confirmed(b, percent), "a long, b long")
        if turn == 2:
            parts = F.ceil(F.col("n") / block)
            large = placed.where(F.col("n") > few).select("bucket", "doc_id", F.pmod(F.xxhash64("doc_id"), parts).alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("beside"))
            large = large.select("bucket", "doc_id", F.least("part", "beside").alias("i"), F.greatest("part", "beside").alias("j")).distinct()
            new = new.unionByName(large.join(sets, "doc_id").groupBy("bucket", "i", "j").applyInArrow(lambda t: _joined_in_block(t, percent), "a long, b long"))
        new = stored(new, "links")
        links = new if links is None else links.unionByName(new)
        labels = connected_components(links)
    found = groups.join(labels, groups.group == labels.node, "left").withColumn("component_id", F.coalesce("component", "group"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
