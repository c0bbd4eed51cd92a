"""Format conversations as token sequences with a loss mask, and read them back.

A turn is ``[INST]role[/INST]text</s>``, and ``<s>`` begins a conversation. Role and
text are encoded apart from each other and from the marks, which are ids of their own
outside the vocabulary, so no text can be mistaken for one. Where a text spells such a
mark it is escaped as well, so that the decoded string can be read back too.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What begins a conversation, a turn's role and its text, and ends the turn. Their ids follow the vocabulary's.
MARKS = ("<s>", "[INST]", "[/INST]", "</s>")
_BEGIN, _ROLE, _TEXT, _END = range(4)

#: How byte-pair vocabularies of this kind cut text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The first character of a mark, if the rest follows after any number of backslashes. No mark's rest holds another's first character.
_SPELLED = "|".join(rf"{re.escape(m[0])}(?={{0}}\\*{re.escape(m[1:])})" for m in MARKS)
_PLAIN, _ESCAPED = re.compile(_SPELLED.format("")), re.compile("(" + _SPELLED.format(r"\\") + r")\\")


def escape(text: str) -> str:
    """Put a backslash into each mark that ``text`` spells, and one more where some are there already."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1], text)


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("chat", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _vocabulary(path: str | None) -> tuple[bytes, int]:
    """The file of ranks and the first id after them."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        data = file.read()
    return data, max(int(line.split()[1]) for line in data.splitlines()) + 1


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: bytes, free: int) -> Iterator[pa.RecordBatch]:
    """Tokens of each turn, and at which of them its text begins."""
    encode = _encoding(vocabulary).encode_ordinary
    for batch in batches:
        tokens, begins = [], []
        for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
            head = [free + _ROLE, *encode(escape(role)), free + _TEXT]
            tokens.append(np.array([*head, *encode(escape(text)), free + _END], np.int32))
            begins.append(len(head))
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("conv_id", "turn", "role")), pa.array(tokens, pa.list_(pa.int32())), pa.array(begins, pa.int32())], ["conv_id", "turn", "role", "tokens", "begins"])


def _pieces(turns: Iterable[dict], piece_tokens: int) -> Iterator[tuple[int, list[dict]]]:
    """Whole turns of one conversation, in runs of about ``piece_tokens`` tokens."""
    held, tokens, number = [], 0, 0
    for turn in turns:
        if held and tokens + len(turn["tokens"]) > piece_tokens:
            yield number, held
            held, tokens, number = [], 0, number + 1
        held.append(turn)
        tokens += len(turn["tokens"])
    yield number, held


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) if pa.types.is_list(column.type) else column.to_pylist() for column in batch.columns]
        for row in zip(*columns, strict=True):
            yield dict(zip(batch.schema.names, row, strict=True))


def _batched(rows: Iterable[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows, given with their weight, as batches of bounded weight."""
    held, weight = [], 0
    batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
    for more, row in rows:
        held.append(row)
        weight += more
        if weight >= 1 << 20:
            yield batch()
            held, weight = [], 0
    if held:
        yield batch()


def _assemble(batches: Iterator[pa.RecordBatch], learn: tuple[str, ...], free: int, piece_tokens: int) -> Iterator[tuple[int, tuple]]:
    """Join the turns of each conversation, which arrive in order."""
    for conv_id, turns in groupby(_rows(batches), lambda turn: turn["conv_id"]):
        for number, piece in _pieces(turns, piece_tokens):
            begin = [np.array([free + _BEGIN], np.int32)] * (number == 0)
            tokens = np.concatenate(begin + [turn["tokens"] for turn in piece])
            ends = len(begin) + np.cumsum([len(turn["tokens"]) for turn in piece])
            learned = np.array([turn["role"] in learn for turn in piece])
            # +1 where a learned text begins, -1 after its turn: the running sum is the mask.
            steps = np.zeros(len(tokens) + 1, np.int8)
            starts = ends - [len(turn["tokens"]) - turn["begins"] for turn in piece]
            steps[starts[learned]] += 1
            steps[ends[learned]] -= 1
            mask = np.cumsum(steps[:-1]).astype(bool)
            yield len(tokens), (conv_id, number, tokens, mask)


def format_conversations(turns: DataFrame, *, vocabulary: str | None = None, learn: tuple[str, ...] = ("assistant",), piece_tokens: int = 1 << 20) -> DataFrame:
    """Each conversation as token ids with a loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn`` (null first), equal ones by role and then
    tokens; repeated rows count. Null roles and texts are empty; rows without a
    conv_id are one conversation. No turns give no rows.

    Returns ``conv_id``, ``piece``, ``tokens`` and ``loss_mask``, which is true for the
    texts of ``learn`` roles and the id that ends their turn. A conversation longer
    than ``piece_tokens`` continues in further rows, cut between turns, so that none
    is ever held whole. Turns are encoded where they are stored; only then do they
    move to their conversation. ``vocabulary`` is a file of byte-pair ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    ranks, free = _vocabulary(vocabulary)
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    plain = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *texts)
    encoded = plain.mapInArrow(lambda b: _encode(b, ranks, free), "conv_id long, turn long, role string, tokens array<int>, begins int")
    ordered = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "tokens")
    schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int32()), ("tokens", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_()))])
    return ordered.mapInArrow(lambda b: _batched(_assemble(b, learn, free, piece_tokens), schema), "conv_id long, piece int, tokens array<int>, loss_mask array<boolean>")


def _turns(tokens: np.ndarray, mask: np.ndarray, vocabulary: bytes, free: int) -> Iterator[tuple[str, str, str, int]]:
    """Role, text, the text under the mask and the formatted length of each turn of a piece."""
    decode = _encoding(vocabulary).decode_bytes
    marks = np.flatnonzero(tokens >= free)
    begins = tokens[0] == free + _BEGIN
    for role_at, text_at, end in marks[int(begins) :].reshape(-1, 3):
        role = decode(tokens[role_at + 1 : text_at].tolist()).decode()
        text = decode(tokens[text_at + 1 : end].tolist()).decode()
        inside = slice(text_at + 1, end)
        learned = text if mask[inside].all() else decode(tokens[inside][mask[inside]].tolist()).decode(errors="replace")
        learned = learned if mask[inside].any() else ""
        length = len(role) + len(text) + sum(map(len, MARKS[_ROLE:]))
        yield unescape(role), unescape(text), unescape(learned), length


def read_conversations(formatted: DataFrame, *, vocabulary: str | None = None) -> DataFrame:
    """The turns that ``format_conversations`` wrote: ``conv_id``, ``piece``, ``place`` (in the piece), ``role``, ``text``
    and ``learned_text`` (what the loss mask covers of it, empty if nothing)."""
    ranks, free = _vocabulary(vocabulary)

    schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int32()), ("place", pa.int32()), ("role", pa.string()), ("text", pa.string()), ("learned_text", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        for row in _rows(batches):
            for place, (role, text, learned, length) in enumerate(_turns(row["tokens"], row["loss_mask"], ranks, free)):
                yield length, (row["conv_id"], row["piece"], place, role, text, learned)

    return formatted.mapInArrow(lambda b: _batched(read(b), schema), "conv_id long, piece int, place int, role string, text string, learned_text string")


def conversation_digests(formatted: DataFrame, *, vocabulary: str | None = None) -> DataFrame:
    """What formatted conversations say, in short, to compare an export with its source.

    Returns per conversation, all read back from the tokens: ``n_turns``,
    ``turns_sha256`` (of role, line feed, text, line feed for each turn), ``loss_chars``
    and ``loss_sha256`` (of the texts under the loss mask, joined), and
    ``formatted_chars`` (length as one string, marks and escapes included). Pieces are
    read one by one, in order.
    """
    ranks, free = _vocabulary(vocabulary)
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        for conv_id, pieces in groupby(_rows(batches), lambda piece: piece["conv_id"]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, len(MARKS[_BEGIN])
            for piece in pieces:
                for role, text, learned, length in _turns(piece["tokens"], piece["loss_mask"], ranks, free):
                    turns.update(f"{role}\n{text}\n".encode())
                    loss.update(learned.encode())
                    n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(learned), chars + length
            yield 256, (conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return ordered.mapInArrow(lambda b: _batched(digest(b), schema), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
