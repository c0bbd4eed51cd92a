from bucketmerge.operators import components


def test_only_shared_values_are_joined(spark, monkeypatch):
    joined = []
    original = components.salted_join
    monkeypatch.setattr(components, "salted_join", lambda big, *rest: joined.append(big.count()) or original(big, *rest))
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "a"), (4, "b"), (4, "b"), (5, "c"), (6, None), (None, "a")]
    links = components.star_links(spark.createDataFrame(rows, "k bigint, v string"), "k", "v")
    assert sorted(map(tuple, links.collect())) == [(2, 1), (3, 1)]
    assert joined == [3]
