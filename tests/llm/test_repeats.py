import hashlib
import random
import re

import numpy as np
import pytest

from bucketmerge.llm import byte_repeats
from bucketmerge.llm.byte_repeats import remove_repeated_bytes
from bucketmerge.llm.word_repeats import remove_repeated_words

SCHEMA = "doc_id long, text string, batch string"


def expected(rows, window, symbols, join):
    """Every window of every text in a dictionary with its smallest document."""
    first = {}
    for doc, text, _ in rows:
        s = symbols(text)
        for i in range(len(s) - window + 1):
            w = tuple(s[i : i + window])
            first[w] = min(first.get(w, doc), doc)
    out = []
    for doc, text, _ in rows:
        s = symbols(text)
        gone = set()
        for i in range(len(s) - window + 1):
            if first[tuple(s[i : i + window])] < doc:
                gone.update(range(i, i + window))
        spans = sum(i - 1 not in gone for i in gone)
        kept = join([x for i, x in enumerate(s) if i not in gone])
        out.append((doc, len(s), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def words(text):
    return [w for w in re.split(rb"[ \t-\r]+", (text or "").encode()) if w]


def texts(separator):
    """Invented texts with shared passages, copies, repetition, odd white space and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    passages = [separator.join(word() for _ in range(rng.randint(12, 60))) for _ in range(6)]
    rows = []
    for doc in range(120):
        parts = [separator.join(word() for _ in range(rng.randint(0, 30)))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(passages), separator.join(word() for _ in range(rng.randint(0, 5)))]
        rows.append((doc * 3, separator.join(parts), "x"))
    rows += [(1000, None, None), (1001, "", "x"), (1002, " \t\n ", "x"), (1003, "a " * 500, "x"), (1004, "a " * 300, "x"), (1005, passages[0], "x"), (1006, passages[0], "x"), (1006, passages[0], "x"), (-5, passages[1] + "  \n" + passages[2], "x")]
    return rows


@pytest.mark.parametrize("common", [3, 1000])
@pytest.mark.parametrize("batch_bytes", [2_000, 1 << 24])
def test_words_match_brute_force(spark, common, batch_bytes):
    rows = texts(" ")
    out = remove_repeated_words(spark.createDataFrame(rows, SCHEMA), window=10, batch_bytes=batch_bytes, common_documents=common)
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.n_spans, r.kept_sha256) for r in out.collect()) == expected(rows, 10, words, b" ".join)


@pytest.mark.parametrize("common", [3, 1000])
@pytest.mark.parametrize("batch_bytes", [2_000, 1 << 24])
def test_bytes_match_brute_force(spark, common, batch_bytes):
    rows = texts("  ")
    out = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), window=30, batch_bytes=batch_bytes, common_documents=common)
    assert sorted(map(tuple, out.collect())) == expected(rows, 30, lambda t: list((t or "").encode()), bytes)


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_no_documents_and_kept_text(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).count() == 0
    passage = " ".join(f"w{i}" for i in range(60))
    out = remove(spark.createDataFrame([(1, passage, ""), (2, f"before {passage} after", "")], SCHEMA), with_text=True)
    assert {r.doc_id: r.kept_text.split() for r in out.collect()} == {1: passage.split(), 2: ["before", "after"]}


def test_only_strings_with_a_window_in_common_are_put_in_suffix_order(monkeypatch):
    # Invented strings: the first and the last share six bytes, the second repeats only itself.
    strings = [b"xxabcdef", b"ghghghghgh", b"ijklmnop", b"abcdefyy"]
    data, ends = np.frombuffer(b"".join(strings), np.uint8), np.cumsum([len(s) for s in strings])
    ordered = []
    original = byte_repeats.collection_transform
    monkeypatch.setattr(byte_repeats, "collection_transform", lambda data, ends: ordered.append(bytes(data)) or original(data, ends))
    classes = byte_repeats.suffix_windows(data, np.arange(len(data) + 1), ends, 6)
    assert ordered == [b"xxabcdefabcdefyy"]
    assert classes[2] == classes[26] and len({int(classes[i]) for i in (0, 1, 2, 18, 19, 20, 27, 28)}) == 8
