import math
import random

import numpy as np
import pytest

from bucketmerge.llm import jobs
from bucketmerge.llm.cover_trees import CoverTrees
from bucketmerge.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(vectors, parts, entries, rounds):
    """Plain Lloyd rounds: every part is compared with every entry of its codebook."""
    ids = sorted(vectors)
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in vectors[i]] for i in ids}
    width = len(whole[ids[0]]) // parts
    cut = {i: [tuple(whole[i][p * width : (p + 1) * width]) for p in range(parts)] for i in ids}
    books = [[cut[i][p] for i in ids[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda p, x: min(range(len(books[p])), key=lambda e: (distance(x, books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for i in ids:
                groups.setdefault(nearest(p, cut[i][p]), []).append(cut[i][p])
            for e, members in groups.items():
                books[p][e] = tuple(sum(x) // len(members) for x in zip(*members, strict=True))
    codes = {i: [nearest(p, cut[i][p]) for p in range(parts)] for i in ids}
    return {i: (bytes(codes[i]), sum(distance(cut[i][p], books[p][codes[i][p]]) for p in range(parts))) for i in ids}, books


def some_vectors():
    """Invented vectors in clusters, with many equal ones, equal parts and ties."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.5) for _ in range(8)] for _ in range(12)]
    out = {i: [x + rng.gauss(0, 0.05) for x in rng.choice(centres)] for i in range(-20, 500)}
    return out | {i: out[7] for i in range(500, 700)} | {i: [round(x, 1) for x in out[i - 700]] for i in range(700, 900)} | {900: [0.0] * 8, 901: [300.0] * 8}


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("entries,rounds", [(64, 2), (5, 3), (1, 1), (32, 0)])
def test_codes_match_brute_force(spark, partitions, entries, rounds):
    vectors = some_vectors()
    odd = [(2000, None, 1, ""), (2001, [None] * 8, 1, ""), (2002, [float("nan")] * 8, 1, ""), (2003, [float("-inf")] + [0.0] * 7, 1, "")]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors.items()] + odd, SCHEMA).repartition(partitions)
    coded, books = compress_vectors(df, parts=4, entries=entries, rounds=rounds)
    expected, expected_books = brute_force(vectors, 4, entries, rounds)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected
    assert [[tuple(e) for e in part] for part in books.tolist()] == expected_books


def test_trees_cover_their_points():
    rng = np.random.default_rng(1)
    parts = rng.integers(-40, 40, (3, 700, 2))
    trees = CoverTrees.from_bytes(CoverTrees.build(parts).to_bytes())
    assert sorted(trees.order.tolist()) == list(range(2100))
    assert (trees.points == parts.reshape(-1, 2)[trees.order]).all()
    for start, size, centre, radius in zip(trees.start, trees.size, trees.centre, trees.radius, strict=True):
        distance = np.sqrt(((trees.points[start : start + size] - centre) ** 2).sum(1))
        assert distance.min() == 0 and np.isclose(distance.max(), radius)


def test_no_vectors_and_wrong_lengths(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 1, "")], SCHEMA))
    assert coded.count() == 0 and books.shape == (16, 0, 0)
    for rows in ([[1.0] * 16, [1.0] * 32], [[1.0] * 15], [[]]):
        with pytest.raises(ValueError, match="components"):
            compress_vectors(spark.createDataFrame([(i, v, 1, "") for i, v in enumerate(rows)], SCHEMA))
    with pytest.raises(ValueError, match="fit a long"):
        compress_vectors(spark.createDataFrame([(1, [1e9] * 16, 1, "")], SCHEMA))


def test_errors_per_label(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 1) for _ in range(16)], [None, 1, 1, 2][i % 4], "") for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    out = jobs.vector_codes(spark, str(tmp_path)).collect()
    label = {r[0]: r[2] for r in rows}
    assert len(out) == 200
    for r in out:
        assert r.label_error == sum(x.error for x in out if label[x.vec_id] == label[r.vec_id])
        assert len(r.code) == 32 and int(r.code, 16) >= 0
