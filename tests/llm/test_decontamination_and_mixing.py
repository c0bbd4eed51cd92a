import random
import tracemalloc

import numpy as np
import pytest

from bucketmerge.llm.decontamination import contaminated, greedy_tiles
from bucketmerge.llm.mixing import mixing_rates

SCHEMA = "doc_id long, text string, item_id string"


def test_copied_rearranged_and_clean_documents(spark):
    """Invented items in documents: whole, with parts swapped, too little of one, and odd rows."""
    item = [f"w{i}" for i in range(40)]
    other = " ".join(f"x{i}" for i in range(100))
    docs = [
        (1, f"{other} {' '.join(item).upper()}, {other}", ""), (2, " ".join(item[20:] + ["between"] + item[:20]), ""), (3, " ".join(item[:15]) + other, ""),
        (4, other, ""), (5, None, ""), (6, "", ""), (7, " ".join(item[:10] * 9), ""), (8, other * 300 + " " + " ".join(item), ""),
    ]
    items = spark.createDataFrame([(10, " ".join(item)), (11, "w1 w2"), (12, None), (13, "")], "item_id long, text string")
    for block_bytes in (50, 1 << 20):
        out = contaminated(spark.createDataFrame(docs, SCHEMA), items, block_bytes=block_bytes).collect()
        assert {(r.doc_id, r.item_id, r.covered_words) for r in out} == {(1, 10, 40), (2, 10, 40), (8, 10, 40)}
    assert contaminated(spark.createDataFrame([], SCHEMA), items).count() == 0
    assert contaminated(spark.createDataFrame(docs, SCHEMA), items.limit(0)).count() == 0


def tiles_by_trying_all(item, text, seed):
    """Mark the longest common run of free words, first in the item, then in the text, as long as there is one."""
    free, covered = ([True] * len(item), [True] * len(text)), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free[0][i + n] and free[1][j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < seed:
            return covered
        free[0][i : i + n], free[1][j : j + n] = [False] * n, [False] * n
        covered += n


def every(words, seed):
    """A number for every ``seed`` words that equals only its like."""
    return np.array([sum(w * 7**k for k, w in enumerate(words[i : i + seed])) for i in range(len(words) - seed + 1)], np.uint64)


def test_tiles_equal_those_of_trying_all_runs():
    rng = random.Random(9)
    for _ in range(300):
        kinds, seed = rng.randint(1, 6), rng.randint(2, 4)
        item, text = ([rng.randrange(kinds) for _ in range(rng.randint(0, n))] for n in (25, 40))
        if rng.random() < 0.5:
            text[5:5] = item[8:20]
        assert greedy_tiles(every(item, seed), every(text, seed), seed) == tiles_by_trying_all(item, text, seed)


def test_one_word_again_and_again_takes_little_memory():
    item, text = np.full(2_000, 5, np.uint64), np.full(20_000, 5, np.uint64)
    tracemalloc.start()
    assert greedy_tiles(item, text, 5) == 2_004
    assert tracemalloc.get_traced_memory()[1] < 20 << 20
    tracemalloc.stop()


def test_mix_reaches_its_targets(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        letters = "abcde" if i % 4 else "vwxyz"
        rows.append((i, " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(rng.randint(10, 60))), "first" if i % 4 else "second"))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "third")], "doc_id long, text string, rate string")
    out = mixing_rates(docs, docs.select("doc_id", "rate"), {"first": 0.5, "second": 0.5}).collect()
    assert len(out) == 402 and all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in out)
    total = sum(r.n_tokens for r in out)
    for name in ("first", "second"):
        assert sum(r.rate * r.n_tokens * r.chances[name] for r in out) == pytest.approx(total / 2, rel=0.01)


def made_up_words(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def test_long_documents_do_not_keep_a_mix_from_its_targets(spark):
    rng = random.Random(7)
    rows = [(i, made_up_words(rng, "vwxyz" if i % 4 else "abcde", rng.randint(100, 600)), "short" if i % 4 else "long") for i in range(400)]
    rows += [(i, made_up_words(rng, "abcde", 60_000), "long") for i in range(400, 403)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    out = mixing_rates(docs, docs.select("doc_id", "domain"), {"long": 0.2, "short": 0.8}).collect()
    total = sum(r.n_tokens for r in out)
    assert sum(r.rate * r.n_tokens * r.chances["short"] for r in out) == pytest.approx(0.8 * total, rel=0.01)
    assert sum(r.rate * r.n_tokens * r.chances["long"] for r in out) == pytest.approx(0.2 * total, rel=0.01)


def test_a_rare_domain_reaches_its_target(spark):
    rng = random.Random(8)
    rows = [(i, made_up_words(rng, "abcde" if i % 50 else "vwxyz", 100), "common" if i % 50 else "rare") for i in range(500)]
    rows += [(500, None, None), (501, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    out = mixing_rates(docs, docs.select("doc_id", "domain"), {"common": 0.5, "rare": 0.5}).collect()
    assert sum(r.rate * r.n_tokens * r.chances["rare"] for r in out) == pytest.approx(sum(r.n_tokens for r in out) / 2, rel=0.01)
    assert max(r.rate for r in out) > 20
    assert [r.rate for r in out if r.doc_id >= 500] == [1, 1]


def test_mix_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert mixing_rates(docs, docs.select("doc_id", "lang"), {"a": 1.0, "b": 1.0}).count() == 0
