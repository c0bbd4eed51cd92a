from bucketmerge.llm.url_filter import judge_urls, labelled_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judged(spark, urls):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    out = judge_urls(pages, RULES, spark.createDataFrame(labelled_urls(), "label int, url string"))
    return [tuple(r[1:]) for r in sorted(out.collect())]


def test_rules_and_parts(spark):
    urls = ["https://WWW.Example.org/es/Ab?x=/fr/", "http://a.org/es/", "http://notorg/", "x://b.com/fr/#/de/", "http://com/de/", "http://b.org", "no address", None, "http://c.net?u=http://d.org/", ""]
    out = judged(spark, urls)
    assert [r[:3] for r in out] == [
        ("www.example.org", "/es/Ab", "example.org/es/"), ("a.org", "/es/", "org/"), ("notorg", "/", None), ("b.com", "/fr/", "com/fr/"), ("com", "/de/", "com/de/"),
        ("b.org", "", None), ("", "", None), ("", "", None), ("c.net", "", None), ("", "", None),
    ]
    assert [r[3] for r in out[:5] if r[2]] == ["block", "allow", "allow", "block"]


def test_classifier_on_addresses_it_has_not_seen(spark):
    out = judged(spark, ["http://casino-bonus.example.net/free-spins", "http://m.cheap-pills.example.net/order", "http://www.books.example.net/en/77", "http://blog.history.example.net/article/3"])
    assert [r[3] for r in out] == ["block", "block", "allow", "allow"]


def test_accuracy_on_hosts_kept_apart(spark):
    """A fifth of the hosts is judged by what the others teach."""
    rows = labelled_urls()
    apart, known = rows[::5], [r for i, r in enumerate(rows) if i % 5]
    pages = spark.createDataFrame([(i, u) for i, (_, u) in enumerate(apart)], "page_id long, url string")
    out = judge_urls(pages, [], spark.createDataFrame(known, "label int, url string")).collect()
    right = sum((r.verdict == "block") == (apart[r.page_id][0] == 1) for r in out)
    assert len(out) == len(apart) and right >= 0.9 * len(apart)


def test_no_pages(spark):
    assert judged(spark, []) == []
