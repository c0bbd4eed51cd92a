"""Exact nearest vectors by inner product, over a bit-sliced index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LIMIT = 2.0**62
_Bits = dict[int, np.ndarray]


def _index(rows: pa.Table) -> pa.Table:
    """One row for a part of the vectors: for each attribute and binary digit a bitmap over the part's rows."""
    rows = rows.sort_by("vec_id")
    values = np.stack(rows["values"].to_numpy())
    low = values.min(axis=0)
    if max(-float(low.min(initial=0)), float(values.max(initial=0))) >= _LIMIT:
        raise OverflowError("A vector's scaled component does not fit a long; use a smaller scale")
    values = values - low
    digits = max(1, int(values.max()).bit_length())
    values = np.pad(values, ((0, -len(values) % 64), (0, 0)))
    slices = np.stack([np.packbits(((values >> d) & 1).astype(bool), axis=0, bitorder="little").T for d in range(digits)], axis=1)
    return pa.table({"part": rows["part"][:1].cast(pa.int32()), "ids": pa.array([rows["vec_id"].to_numpy().tobytes()], pa.binary()), "low": pa.array([low.tobytes()], pa.binary()), "digits": pa.array([digits], pa.int32()), "slices": pa.array([np.ascontiguousarray(slices).tobytes()], pa.binary())})


def _added(columns: dict[int, list[np.ndarray]]) -> _Bits:
    """Add bitmaps of different weight: three of one weight become one of it and one of twice it."""
    out: _Bits = {}
    weight = min(columns, default=0)
    while columns:
        rows = np.concatenate(columns.pop(weight)) if weight in columns else []
        while len(rows) > 1:
            third = len(rows) // 3
            if third:
                a, b, c = rows[:third], rows[third : 2 * third], rows[2 * third : 3 * third]
                half = a ^ b
                carry, rows = (a & b) | (c & half), np.concatenate([half ^ c, rows[3 * third :]])
            else:
                carry, rows = rows[:1] & rows[1:], rows[:1] ^ rows[1:]
            columns.setdefault(weight + 1, []).append(carry)
        if len(rows):
            out[weight] = rows[0]
        weight += 1
    return out


def _highest(total: _Bits, allowed: np.ndarray, k: int) -> np.ndarray:
    """Rows with the ``k`` highest totals, from the most significant slice down; ties go to the first rows."""
    sure, open_ = np.zeros_like(allowed), allowed
    for weight in sorted(total, reverse=True):
        ahead = open_ & total[weight]
        count = int(np.bitwise_count(sure | ahead).sum())
        if count > k:
            open_ = ahead
        else:
            sure, open_ = sure | ahead, open_ & ~total[weight]
            if count == k:
                break
    rows = lambda bits: np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
    first = rows(sure)
    return np.concatenate([first, rows(open_)[: k - len(first)]])


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, low, digits = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["low"], np.int64), row["digits"]
            slices = np.frombuffer(row["slices"], np.uint64).reshape(len(low), digits, -1)
            real = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
            queries = np.frombuffer(row["queries"], np.int64).reshape(-1, len(low) + 1)
            largest = np.maximum(np.abs(low.astype(float)), np.abs(low + 2.0**digits))
            if (np.abs(queries[:, 1:].astype(float)) @ largest).max(initial=0) >= _LIMIT:
                raise OverflowError("The vectors are so large that a score may not fit a long; use a smaller scale")
            found = []
            for query, weights in zip(queries[:, 0], queries[:, 1:], strict=True):
                size, columns = np.abs(weights), {}
                # a negative weight counts a row's distance from the largest value instead
                for bit in range(int(size.max(initial=0)).bit_length()):
                    on = (size >> bit) & 1 == 1
                    plus, minus = slices[on & (weights > 0)], ~slices[on & (weights < 0)]
                    for d in range(digits):
                        columns.setdefault(bit + d, []).append(np.concatenate([plus[:, d], minus[:, d]]))
                total = _added(columns)
                allowed = real.copy()
                own = np.searchsorted(ids, query)
                if own < len(ids) and ids[own] == query:
                    same = np.arange(own, np.searchsorted(ids, query, "right"))
                    np.bitwise_and.at(allowed, same // 64, ~(np.uint64(1) << (same % 64).astype(np.uint64)))
                rows = _highest(total, allowed, k)
                score = np.full(len(rows), weights @ low + weights[weights < 0].sum() * ((1 << digits) - 1))
                for weight, bits in total.items():
                    score += ((bits[rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << weight
                found.append(np.stack([np.full(len(rows), query), ids[rows], score]))
            query, vector, score = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_pydict({"query_id": query, "vec_id": vector, "score": score})


def nearest_vectors(vectors: DataFrame, queries: str, *, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 20, scale: int = 64, part_rows: int = 16_384) -> DataFrame:
    """For each row where ``queries`` (an SQL condition) holds, the ``k`` other rows
    with the highest inner product of floor(``scale`` * component).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and there are fewer rows if fewer vectors exist. Every vector
    is indexed: parts of ``part_rows`` rows hold one bitmap per attribute and
    binary digit. A query adds the bitmaps of its weights, then keeps rows from
    the most significant digit of the sum down, so its answer is exact.

    Vectors take no part if they are null or hold a null or non-finite component.
    Vectors of different lengths raise an error, and the search fails if components
    are so large that a score may not fit a long. Rows that repeat an id are ranked as
    rows of their own but never for themselves; as a query they ask once, with the
    smallest of their vectors. Other columns are ignored.
    """
    component = lambda x: x.cast("double")
    good = F.forall(vector_column, lambda x: F.coalesce(F.abs(component(x)) < float("inf"), F.lit(False)))  # NaN counts as larger
    rows = vectors.where(F.col(vector_column).isNotNull() & good & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("vec_id"), F.transform(vector_column, lambda x: F.floor(component(x) * scale).cast("long")).alias("values"), F.expr(queries).alias("asks"))
    sizes = rows.agg(F.max(F.size("values")), F.count("*"), F.count_if("asks"), F.min(F.size("values"))).first()
    if sizes[0] != sizes[3]:
        raise ValueError(f"vectors have {sizes[3]} to {sizes[0]} components; all need the same number")
    parts, chunks = sizes[1] // part_rows + 1, sizes[2] // 256 + 1
    index = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).select("part", "vec_id", "values").groupBy("part").applyInArrow(_index, "part int, ids binary, low binary, digits int, slices binary")

    def packed(asked: pa.Table) -> pa.Table:
        data = np.column_stack([asked["vec_id"].to_numpy(), np.stack(asked["values"].to_numpy())])
        return pa.table({"queries": pa.array([data.tobytes()], pa.binary())})

    asked = rows.where("asks").groupBy("vec_id").agg(F.min("values").alias("values")).withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks))).select("chunk", "vec_id", "values").groupBy("chunk").applyInArrow(packed, "queries binary")
    pairs = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(index, "part").repartition(parts * chunks)
    found = pairs.mapInArrow(lambda b: _search(b, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
