import random
import re

import pytest

from bucketmerge.llm.components import connected_components
from bucketmerge.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, component string"


def shingles(text, size):
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = {doc: shingles(text, size) for doc, text, _ in rows}
    component = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    return sorted((doc, len(s), component[doc], component[doc] == doc) for doc, s in sets.items())


@pytest.mark.parametrize(("size", "percent", "few"), [(3, 85, 32), (5, 80, 2)])
def test_groups_match_all_pairs(spark, size, percent, few):
    """Invented texts: families that drift apart step by step, copies, and odd rows."""
    rng = random.Random(3)
    rows = []
    for family in range(12):
        words = [f"{rng.choice('abcXYZ')}{rng.randint(0, 999)}" for _ in range(rng.choice([3, 40, 200]))]
        for i in range(12):
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"new{rng.randint(0, 999)}"
            rows.append((family * 100 + (i * 7) % 12, "  ".join(words), "x"))
    rows += [(5000, None, None), (5001, "", ""), (5002, " \n", ""), (5003, "one two", ""), (5004, "ONE two", ""), (5005, "one two three", ""), (5006, "a " * 9000, ""), (5007, "A " * 5000, "")]
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=size, percent=percent, few=few, block=5)
    assert sorted(map(tuple, out.collect())) == expected(rows, size, percent)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 102), (101, 102), (7, 7)]
    random.Random(1).shuffle(chain)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}
