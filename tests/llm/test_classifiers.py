"""Held-out accuracy on invented texts, and odd rows."""

import random

import pytest

from bucketmerge.llm.quality import score_quality
from bucketmerge.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, score string"
ODD = [(9000, None, ""), (9001, "", ""), (9002, " \n", ""), (9003, "word " * 30_000, ""), (9004, "!", "")]


def texts(spoil):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 8))) for _ in range(rng.randint(20, 80))]
        bad = i % 3 == 0
        rows.append((i, " ".join(spoil(words, rng) if bad else words), ""))
        labels.append((i, int(bad)))
    return rows, labels


def shouted(words, rng):
    return [w.upper() + "!!" for w in words]


def insulted(words, rng):
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(["Idiot!", "you moron", "scum"]))
    return words


@pytest.mark.parametrize(("score", "spoil"), [(score_quality, shouted), (score_toxicity, insulted)])
def test_accuracy_on_texts_it_has_not_seen(spark, score, spoil):
    rows, labels = texts(spoil)
    learn = spark.createDataFrame(labels[:400] + [(1, None), (77777, 1)], "doc_id long, label int")
    out = {r.doc_id: r.score for r in score(spark.createDataFrame(rows + ODD, SCHEMA), learn).collect()}
    assert len(out) == 605 and all(0 <= s <= 1 for s in out.values())
    assert sum((out[i] >= 0.5) == bool(label) for i, label in labels[400:]) >= 190


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_without_documents_or_labels(spark, score):
    none = spark.createDataFrame([], "doc_id long, label int")
    assert score(spark.createDataFrame([], SCHEMA), none).count() == 0
    assert len({r.score for r in score(spark.createDataFrame(ODD, SCHEMA), none).collect()}) == 1
