import math
import random
import re
from collections import Counter, defaultdict

import pytest

from bucketmerge.llm.language_model import score_texts

SCHEMA = "doc_id long, text string, batch string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(rows, learn):
    """One byte at a time over a dictionary of contexts."""
    contexts, words = defaultdict(Counter), Counter()
    tokens = lambda t: [w for w in re.split(r"[ \t-\r]+", lower(t)) if w] + [None]
    steps = lambda t: [((b"\0" * 4 + lower(t).encode())[i : i + 4], b) for i, b in enumerate(lower(t).encode() + b"\0")]
    for doc, text, _ in rows:
        if learn(doc):
            words.update(tokens(text))
            for context, byte in steps(text):
                for k in range(5):
                    contexts[context[k:]][byte] += 1
    total = sum(words.values())
    out = {}
    for doc, text, _ in rows:
        score = 0.0
        for context, byte in steps(text):
            gone = set()
            for k in range(5):
                seen = {b: n for b, n in contexts[context[k:]].items() if b not in gone}
                if byte in seen:
                    score += math.log10(seen[byte] / (sum(seen.values()) + len(seen)))
                    break
                if seen:
                    score += math.log10(len(seen) / (sum(seen.values()) + len(seen)))
                gone |= set(seen)
            else:
                score -= math.log10(256 - len(gone))
        base = sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in tokens(text))
        out[doc] = (len(tokens(text)), sum(words[w] > 0 for w in tokens(text)), total, pytest.approx(base), pytest.approx(score))
    return out


@pytest.mark.parametrize(("learn", "batch_bytes"), [("doc_id % 3 <> 0", 500), ("doc_id % 3 <> 0", 1 << 24), ("false", 500)])
def test_scores_match_a_plain_trie(spark, learn, batch_bytes):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["the", "The", "cat", "sät", "on", "zebra", "q"]) + rng.choice(["", "", "s", chr(97 + i % 26)]) for _ in range(rng.randint(0, 40))), "x") for i in range(90)]
    rows += [(100, None, None), (101, "", ""), (102, " \n", ""), (103, "\0odd\0", ""), (104, "x" * 3000, "")]
    out = score_texts(spark.createDataFrame(rows, SCHEMA), learn, batch_bytes=batch_bytes).collect()
    assert {r.doc_id: tuple(r[1:]) for r in out} == expected(rows, lambda d: learn != "false" and d % 3 != 0)


def test_no_documents(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), "true").count() == 0
