import math
import random

import pytest

from bucketmerge.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.mark.parametrize("part_rows", [40, 10_000])
def test_matches_brute_force(spark, part_rows):
    rng = random.Random(4)
    vectors = {i: [round(rng.gauss(0, 0.4), 3) for _ in range(8)] for i in range(300)}
    vectors |= {i: vectors[5] for i in range(300, 330)} | {330: [0.0] * 8, 331: [1000.0, -1000.0] + [0.0] * 6}
    odd = [(400, None, ""), (401, [None] + [0.0] * 7, ""), (402, [float("nan")] * 8, ""), (403, [float("inf")] * 8, "")]
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()] + odd, SCHEMA)
    whole = {r.vec_id: [math.floor(64 * float(x)) for x in r.embedding] for r in df.where("vec_id < 400").collect()}
    expected = []
    for q in range(0, 332, 5):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)]
    out = nearest_vectors(df, "vec_id % 5 = 0", part_rows=part_rows)
    assert sorted(map(tuple, out.select("query_id", "rank", "vec_id", "score").collect())) == expected


def test_few_and_no_vectors(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), "true").count() == 0
    two = spark.createDataFrame([(1, [0.5], ""), (2, [-0.5], "")], SCHEMA)
    assert sorted(map(tuple, nearest_vectors(two, "true").collect())) == [(1, 1, 2, -1024), (2, 1, 1, -1024)]


def test_large_components(spark):
    vectors = {1: [3e6, -2e6], 2: [5e6, 1e6], 3: [0.5, 0.25], 4: [-4e6, 2e6]}
    df = spark.createDataFrame([(i, v, "") for i, v in vectors.items()], SCHEMA)
    score = lambda a, b: sum(int(64 * x) * int(64 * y) for x, y in zip(vectors[a], vectors[b], strict=True))
    expected = [(q, rank, i, score(q, i)) for q in vectors for rank, i in enumerate(sorted(vectors.keys() - {q}, key=lambda i: -score(q, i)), 1)]
    assert sorted(map(tuple, nearest_vectors(df, "true").collect())) == expected


@pytest.mark.parametrize("size", [1e9, 1e30])
def test_scores_that_fit_no_long_are_refused(spark, size):
    df = spark.createDataFrame([(1, [size], ""), (2, [size], "")], SCHEMA)
    with pytest.raises(Exception, match="fit a long"):
        nearest_vectors(df, "true").collect()


def test_repeated_query_rows_ask_once(spark):
    rows = [(1, [1.0], "")] * 2 + [(2, [0.9], ""), (3, [0.8], ""), (4, [0.7], "")]
    out = nearest_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id in (1, 2)", k=3).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in out) == [(1, 1, 2), (1, 2, 3), (1, 3, 4), (2, 1, 1), (2, 2, 1), (2, 3, 3)]


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="components"):
        nearest_vectors(spark.createDataFrame([(1, [1.0], ""), (2, [1.0, 2.0], "")], SCHEMA), "true")
