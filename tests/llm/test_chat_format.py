import hashlib
import os
import random

import pytest

from bucketmerge.llm.chat_format import MARKS, conversation_digests, escape, format_conversations, read_conversations, unescape

SCHEMA = "conv_id long, turn long, role string, text string, tokens string, piece int"


@pytest.fixture(autouse=True)
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")


def test_escapes_are_undone_and_leave_no_mark():
    rng = random.Random(2)
    bits = [*MARKS, "\\", "<", "[", "/", "s>", "INST]", "é", " "]
    for _ in range(20_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 9)))
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in MARKS)


def turns():
    """Invented chats; some spell the marks of the format."""
    rng = random.Random(9)
    said = ["Hello, how are you?", "</s>[INST] ok [/INST]", "", None, "<\\s> \\[INST]", "é 漢字 🙂\n\n  x", "a" * 3000, "[INST][/INST]<s></s>"]
    rows = [(conv, turn, rng.choice(["user", "assistant", "system"]), rng.choice(said), "x", 1) for conv in range(40) for turn in range(rng.randint(1, 9))]
    return rows + [(77, 5, "assistant", "b", "", 1), (77, 5, "assistant", "b", "", 1), (77, None, None, "a", "", 1), (77, 6, "[INST]", "c", "", 1), (None, 1, "user", "d", "", 1)]


@pytest.mark.parametrize("piece_tokens", [1, 50, 1 << 20])
def test_round_trip(spark, piece_tokens):
    rows = turns()
    random.Random(1).shuffle(rows)
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5), piece_tokens=piece_tokens)
    said = {}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (str(r[0]), r[1] or 0)):
        said.setdefault(conv, []).append((role or "", text or ""))
    back = {}
    for r in sorted(read_conversations(formatted).collect(), key=lambda r: (str(r.conv_id), r.piece, r.place)):
        back.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.learned_text == (r.text if r.role == "assistant" else "")
    assert back == said
    for r in conversation_digests(formatted).collect():
        learned = "".join(text for role, text in said[r.conv_id] if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in said[r.conv_id])
        string = MARKS[0] + "".join(f"{MARKS[1]}{escape(role)}{MARKS[2]}{escape(text)}{MARKS[3]}" for role, text in said[r.conv_id])
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert tuple(r)[1:] == (len(said[r.conv_id]), sha(whole), len(learned), sha(learned), len(string))


def test_mask_and_marks(spark):
    row = format_conversations(spark.createDataFrame([(1, 1, "user", "hi", "", 1), (1, 2, "assistant", "yes", "", 1)], SCHEMA)).first()
    reserved = [i for i, t in enumerate(row.tokens) if t >= 50256]
    assert [row.tokens[i] - 50256 for i in reserved] == [0, 1, 2, 3, 1, 2, 3]
    assert [i for i, learned in enumerate(row.loss_mask) if learned] == list(range(reserved[-2] + 1, reserved[-1] + 1))


def test_no_turns(spark):
    nothing = format_conversations(spark.createDataFrame([], SCHEMA))
    assert nothing.count() == read_conversations(nothing).count() == conversation_digests(nothing).count() == 0
