"""Compress vectors to one byte per part: product quantisation by Lloyd's method over cover trees.

Each task keeps a cover tree of the rows it holds. In a round it sends only a sum
and a count per codebook entry, so a round moves the same few numbers however many
vectors there are. All arithmetic is on whole numbers: the result depends neither on
how rows are spread over tasks nor on their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bucketmerge.llm.cover_trees import CoverTrees
from bucketmerge.llm.tables import stored

#: Components in one tree, so that its memory has a bound whatever the vectors' length.
_TREE_VALUES = 1 << 20


def _grow_trees(batches: Iterator[pa.RecordBatch], parts: int, length: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, _TREE_VALUES // length)
    for batch in batches:
        for i in range(0, len(batch), rows):
            piece = batch.slice(i, rows)
            values = piece["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(piece), parts, -1)
            tree = CoverTrees.build(np.ascontiguousarray(values.transpose(1, 0, 2))).to_bytes()
            kept = pa.ListArray.from_arrays(pa.array([0, len(piece)], pa.int32()), piece["kept"])
            yield pa.RecordBatch.from_arrays([kept, pa.array([tree], pa.binary())], ["kept", "tree"])


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
    for batch in batches:
        for tree in batch["tree"]:
            more, rows = CoverTrees.from_bytes(tree.as_py()).sums(books)
            total, count = total + more, count + rows
    part, entry = np.nonzero(count)
    columns = [part.astype(np.int32), entry.astype(np.int32), count[part, entry]]
    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "count", "total"])


def _encode(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for kept, tree in zip(batch["kept"], batch["tree"], strict=True):
            codes, error = CoverTrees.from_bytes(tree.as_py()).codes(books)
            codes = [row.tobytes() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([kept.values, pa.array(codes, pa.binary()), pa.array(error)], ["kept", "code", "error"])


def compress_vectors(vectors: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding", keep: tuple[str, ...] = (), parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) they refer to.

    Components become floor(``scale`` * x), and each vector is cut into ``parts``
    equal parts. A part's codebook starts as that part of the ``entries`` vectors
    with the smallest ids. A round assigns all vectors' parts to their nearest entry
    (ties: the lower one) and moves each used entry to the floored mean of its parts.

    Returns per vector the id and ``keep`` columns, ``code`` (an entry number per
    part, as bytes) and ``error`` (squared distance to what the code stands for).
    Vectors that are null or hold null or non-finite components are left out; of
    equal ids, the smaller vector comes first. Vectors of different lengths, lengths
    that ``parts`` doesn't divide, and components whose squares would not fit a long
    raise an error. No vectors give no rows and empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part: from 1 to 256 entries")
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector_column).isNotNull() & F.coalesce(finite, F.lit(False)))
    largest = F.max(F.array_max(F.transform(vector, F.abs)))
    shortest, longest, largest = usable.select(vector.alias(vector_column)).agg(F.min(F.size(vector_column)), F.max(F.size(vector_column)), largest).first()
    kept = F.struct(*[F.col(c) for c in dict.fromkeys((id_column, *keep))])
    names = [f"kept.{c}" for c in dict.fromkeys((id_column, *keep))]
    if longest is None:
        nothing = usable.select(kept.alias("kept"), F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return nothing.select(*names, "code", "error"), np.zeros((parts, 0, 0), np.int64)
    if shortest != longest or longest == 0 or longest % parts:
        raise ValueError(f"vectors have {shortest} to {longest} components; all need the same number, a multiple of {parts}")
    if longest * (2.0 * (scale * (largest or 0) + 1)) ** 2 >= 2**62:
        raise ValueError("squared distances of vectors this large don't fit a long")

    whole = usable.select(kept.alias("kept"), F.transform(vector, lambda x: F.floor(x * scale).cast("long")).alias("vector"))
    first = whole.orderBy(F.col("kept")[id_column], "vector").limit(entries).collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    trees_schema = T.StructType([T.StructField("kept", T.ArrayType(whole.schema["kept"].dataType)), T.StructField("tree", T.BinaryType())])
    trees = stored(whole.mapInArrow(lambda b: _grow_trees(b, parts, longest), trees_schema), "cover-trees")
    for _ in range(rounds):
        # At most one row per part and entry reaches the driver.
        sums = trees.mapInArrow(lambda b, books=books: _sums(b, books), "part int, entry int, count long, total array<long>")
        width = range(longest // parts)
        for row in sums.groupBy("part", "entry").agg(F.sum("count"), F.array(*[F.sum(F.col("total")[i]) for i in width])).collect():
            books[row[0], row[1]] = [total // row[2] for total in row[3]]
    coded_schema = T.StructType([*whole.schema.fields[:1], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    coded = trees.mapInArrow(lambda b: _encode(b, books), coded_schema)
    return coded.select(*names, "code", "error"), books
