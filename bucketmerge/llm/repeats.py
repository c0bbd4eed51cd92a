"""Find and remove passages that also occur in an earlier document.

A window is ``window`` consecutive symbols (words or bytes) of one text. Each
window belongs to its minimiser, the smallest hash among its short grams, so
equal windows always have equal minimisers. Consecutive windows that share one
travel as one packed string to the slice of that minimiser, where a ``judge``
compares whole windows exactly and returns, per window, the smallest document
that holds it.

The work runs in five steps, each a grouped job over a shuffle:

1. each batch of documents sends the distinct minimisers it holds to slices;
2. a slice answers which of them occur in more than one document;
3. each batch sends the distinct strings of those minimisers (unique text never moves);
4. the slice's judge compares their windows;
5. each batch removes what the answers cover.

The documents are shuffled once, into batches; steps 1, 3 and 5 read that same
shuffle. A string that many documents share is sent once per batch. Windows of
a minimiser that very many documents hold are dealt out one by one, by their own
hash, so a common phrase with ever new surroundings doesn't fill one slice.
All state is in shuffles, so lost executors only repeat their own part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketmerge.llm import text_arrays as ta

#: judge(data, cuts, ends, window): packed strings as bytes, the byte offset of each
#: symbol, and each string's end in symbols; returns a class number for each symbol,
#: equal where the windows that start there are equal (any value where none does).
Judge = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]

_BINS = 32
_REPLY = "batch int, slice int, a binary, b binary, c binary"


@dataclass(frozen=True)
class Plan:
    """What a window is, and how the work is cut."""

    words: bool
    window: int
    gram: int
    slices: int
    common_documents: int
    judge: Judge


def find_repeats(docs: DataFrame, plan_words: bool, judge: Judge, *, id_column: str, text_column: str, window: int, gram: int, batch_bytes: int, common_documents: int, with_text: bool) -> DataFrame:
    """One row per document: its id, ``n_symbols``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` and, if ``with_text``, ``kept_text``."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // batch_bytes + 1
    plan = Plan(plan_words, window, min(gram, window), parts, common_documents, judge)
    batches = docs.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))

    sent = batches.groupBy("batch").applyInArrow(lambda t: _send_minimisers(plan, t), _REPLY)
    shared = sent.groupBy("slice").applyInArrow(lambda t: _shared_minimisers(plan, t), _REPLY)
    strings = batches.groupBy("batch").cogroup(shared.groupBy("batch")).applyInArrow(lambda d, s: _send_strings(plan, d, s), "batch int, slice int, data binary, sizes binary, docs binary, keys binary")
    judged = strings.groupBy("slice").applyInArrow(lambda t: _judge_strings(plan, t), _REPLY)
    answers = shared.withColumn("judged", F.lit(False)).unionByName(judged.withColumn("judged", F.lit(True)))
    schema = "doc_id long, n_symbols long, n_removed long, n_spans long, kept_sha256 string" + ", kept_text string" * with_text
    return batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(lambda d, a: _remove(plan, d, a, with_text), schema)


def _symbols(plan: Plan, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray | None, np.ndarray, np.ndarray]:
    """Bytes, the byte offset of each symbol (None: each byte is one), the texts' offsets in symbols, and a hash of each gram."""
    k = plan.gram
    if plan.words:
        data, cuts, offsets = ta.normalised_words(data, offsets)
        x = ta.span_hashes(data, cuts[:-1], cuts[1:])
        n = max(0, len(x) - k + 1)
        return data, cuts, offsets, ta.span_hashes(x, np.arange(n), np.arange(n) + k)
    n = max(0, len(data) - k + 1)
    if k != 16:
        return data, None, offsets, ta.span_hashes(data, np.arange(n), np.arange(n) + k)
    halves = np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64) if n else np.zeros(8, np.uint64)
    x = ta.mix(halves * np.uint64(0xA0761D6478BD642F))
    return data, None, offsets, ta.mix(x[:n] * np.uint64(3) + x[8 : 8 + n])


def _runs(plan: Plan, grams: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: text, first window, number of windows, minimiser."""
    width = plan.window - plan.gram + 1
    if len(grams) < width:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    least = ta.sliding_minimum(grams, width)
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    new[offsets[offsets < len(least)]] = True
    start = np.flatnonzero(new)
    text = np.searchsorted(offsets, start, "right") - 1
    count = np.minimum(np.append(start[1:], len(least)), offsets[text + 1] - plan.window + 1) - start
    ok = count > 0
    start, text, count = start[ok], text[ok], count[ok]
    if len(count) and count.max() > width:  # one gram again and again: strings stay short all the same
        pieces = -(-count // width)
        at = ta.ranges(np.zeros(len(count), np.int64), pieces) * width
        start, text, count = np.repeat(start, pieces) + at, np.repeat(text, pieces), np.minimum(np.repeat(count, pieces) - at, width)
    return text, start, count, least[start]


def _sorted(docs: pa.Table) -> tuple[int, np.ndarray, pa.ChunkedArray]:
    """A batch in one order, whatever order its rows arrived in."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return docs["batch"][0].as_py(), docs["doc_id"].to_numpy(), docs["text"]


def _slices(plan: Plan, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slice of each minimiser and the 32 bits that tell it apart there."""
    n = np.uint64(plan.slices)
    return (keys % n).astype(np.int64), ((keys // n) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _by_slice(plan: Plan, batch: int, slices: np.ndarray, columns: dict[str, Callable[[np.ndarray], np.ndarray]]) -> pa.Table:
    """One row per slice; each column's function gets the positions that belong to it."""
    order = np.argsort(slices, kind="stable")
    bounds = np.searchsorted(slices[order], np.arange(plan.slices + 1))
    used = np.flatnonzero(bounds[1:] > bounds[:-1])
    groups = [order[bounds[i] : bounds[i + 1]] for i in used]
    return pa.table({"batch": pa.array([batch] * len(used), pa.int32()), "slice": pa.array(used, pa.int32())} | {name: pa.array([f(g).tobytes() for g in groups], pa.binary()) for name, f in columns.items()})


def _send_minimisers(plan: Plan, docs: pa.Table) -> pa.Table:
    batch, ids, texts = _sorted(docs)
    data, offsets = ta.flat(texts, " " if plan.words else "")
    keys, rows = [], []
    for first, last in ta.blocks(offsets):
        _, _, symbols, grams = _symbols(plan, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        text, _, _, key = _runs(plan, grams, symbols)
        keys.append(key)
        rows.append(ids[text + first])
    keys, rows = np.concatenate(keys), np.concatenate(rows)
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    new_key = np.ones(len(keys), bool)
    new_key[1:] = keys[1:] != keys[:-1]
    new_doc = new_key.copy()
    new_doc[1:] |= rows[1:] != rows[:-1]
    at = np.flatnonzero(new_key)
    counts = np.minimum(np.add.reduceat(new_doc, at, dtype=np.int64) if len(at) else np.zeros(0, np.int64), 65535).astype(np.uint16)
    slices, values = _slices(plan, keys[at])
    return _by_slice(plan, batch, slices, {"a": lambda g: values[g], "b": lambda g: counts[g], "c": lambda g: values[:0]})


def _shared_minimisers(plan: Plan, sent: pa.Table) -> pa.Table:
    """For each batch, the minimisers (a) that several documents hold, and whether very many do (b)."""
    values = [np.frombuffer(x.as_buffer(), np.uint32) for x in sent["a"]]
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint16) for x in sent["b"]]).astype(np.int64)
    distinct, which = np.unique(np.concatenate(values), return_inverse=True)
    documents = np.bincount(which, counts, len(distinct))[which]
    ends = np.cumsum([len(v) for v in values])
    a, b = [], []
    for v, end in zip(values, ends, strict=True):
        n = documents[end - len(v) : end]
        a.append(v[n > 1].tobytes())
        b.append((n[n > 1] > plan.common_documents).tobytes())
    return pa.table({"batch": sent["batch"], "slice": sent["slice"], "a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary()), "c": pa.array([b""] * len(a), pa.binary())})


def _lookup(plan: Plan, shared: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The shared minimisers of a batch as sorted numbers, and which of them are common."""
    n = np.uint64(plan.slices)
    keys = [np.frombuffer(a.as_buffer(), np.uint32).astype(np.uint64) * n + np.uint64(s.as_py()) for s, a in zip(shared["slice"], shared["a"], strict=True)]
    common = [np.frombuffer(b.as_buffer(), bool) for b in shared["b"]]
    keys, common = np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, bool), *common])
    order = np.argsort(keys)
    return keys[order], common[order]


@dataclass
class _Strings:
    """The packed strings of a batch: where each occurs, and each distinct one once."""

    data: np.ndarray
    offsets: np.ndarray
    symbols: np.ndarray
    sizes: np.ndarray
    slices: np.ndarray
    keys: np.ndarray
    string: np.ndarray
    text: np.ndarray
    at: np.ndarray
    distinct: pa.Array
    first: np.ndarray


def _strings(plan: Plan, texts: pa.ChunkedArray, keys: np.ndarray, common: np.ndarray) -> _Strings:
    data, offsets = ta.flat(texts, " " if plan.words else "")
    n = np.uint64(plan.slices)
    packed, where, sizes, kept_data, symbol_offsets, before = [], [], [], [], [np.zeros(1, np.int64)], 0
    for first, last in ta.blocks(offsets):
        part, cuts, symbols, grams = _symbols(plan, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        text, start, count, key = _runs(plan, grams, symbols)
        slices, values = _slices(plan, key)
        short = values.astype(np.uint64) * n + slices.astype(np.uint64)
        at = np.minimum(np.searchsorted(keys, short), max(0, len(keys) - 1))
        found = keys[at] == short if len(keys) else np.zeros(len(short), bool)
        text, start, count, slices, at, values = text[found], start[found], count[found], slices[found], at[found], values[found]
        if len(at) and (alone := common[at]).any():
            single = ta.ranges(start[alone], count[alone])
            from_byte = single if cuts is None else cuts[single]
            to_byte = single + plan.window if cuts is None else cuts[single + plan.window]
            own = ta.span_hashes(part, from_byte, to_byte)
            text = np.concatenate([text[~alone], np.repeat(text[alone], count[alone])])
            slices = np.concatenate([slices[~alone], (own % n).astype(np.int64)])
            values = np.concatenate([values[~alone], (own >> np.uint64(32)).astype(np.uint32)])
            start, count = np.concatenate([start[~alone], single]), np.concatenate([count[~alone], np.ones(len(single), np.int64)])
        end = start + count + plan.window - 1
        a, b = (start, end) if cuts is None else (cuts[start], cuts[end])
        packed.append(ta.binary_array(part[ta.ranges(a, b - a)], np.concatenate([[0], np.cumsum(b - a)])))
        where.append(np.stack([text + first, start + before, slices, values.astype(np.int64)]))
        sizes.append(count + plan.window - 1)
        kept_data.append(part)
        symbol_offsets.append(symbols[1:] + before)
        before += int(symbols[-1])
    coded = pa.concat_arrays(packed).dictionary_encode()
    string = coded.indices.to_numpy().astype(np.int64)
    text, at, slices, values = np.concatenate(where, axis=1)
    first = np.zeros(len(coded.dictionary), np.int64)
    first[string[::-1]] = np.arange(len(string))[::-1]
    return _Strings(np.concatenate(kept_data), offsets, np.concatenate(symbol_offsets), np.concatenate(sizes)[first], slices[first], values[first].astype(np.uint32), string, text, at, coded.dictionary, first)


def _send_strings(plan: Plan, docs: pa.Table, shared: pa.Table) -> pa.Table:
    if not docs.num_rows:
        return pa.table({"batch": pa.array([], pa.int32()), "slice": pa.array([], pa.int32())} | {c: pa.array([], pa.binary()) for c in ("data", "sizes", "docs", "keys")})
    batch, ids, texts = _sorted(docs)
    s = _strings(plan, texts, *_lookup(plan, shared))
    data, offsets = np.frombuffer(s.distinct.buffers()[2] or b"", np.uint8), np.frombuffer(s.distinct.buffers()[1], np.int64)
    length = np.diff(offsets[: len(s.distinct) + 1])
    smallest = ids[s.text[s.first]]
    sizes = np.stack([s.sizes, length], axis=1).astype(np.int32)
    return _by_slice(plan, batch, s.slices, {"data": lambda g: data[ta.ranges(offsets[g], length[g])], "sizes": lambda g: sizes[g], "docs": lambda g: smallest[g], "keys": lambda g: s.keys[g]})


def _judge_strings(plan: Plan, sent: pa.Table) -> pa.Table:
    """For each batch and string of it: runs of windows (a: string, b: first window) and the smallest document that holds them (c)."""
    sizes = [np.frombuffer(x.as_buffer(), np.int32).reshape(-1, 2) for x in sent["sizes"]]
    rows = np.repeat(np.arange(len(sizes)), [len(x) for x in sizes])
    within = np.concatenate([np.arange(len(x)) for x in sizes])
    sizes = np.concatenate(sizes).astype(np.int64)
    docs = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in sent["docs"]])
    keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in sent["keys"]])
    data = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in sent["data"]])
    starts = np.cumsum(sizes[:, 1]) - sizes[:, 1]
    found = []
    for b in range(_BINS):
        here = np.flatnonzero((keys >> np.uint32(7)) % np.uint32(_BINS) == b)
        if not len(here):
            continue
        length = sizes[here, 1]
        coded = ta.binary_array(data[ta.ranges(starts[here], length)], np.concatenate([[0], np.cumsum(length)])).dictionary_encode()
        which, offsets = coded.indices.to_numpy(), np.frombuffer(coded.dictionary.buffers()[1], np.int64)[: len(coded.dictionary) + 1]
        smallest = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(smallest, which, docs[here])
        size, key = np.zeros(len(smallest), np.int64), np.zeros(len(smallest), np.uint32)
        size[which], key[which] = sizes[here, 0], keys[here]
        # a string that is the only one of its minimiser has no equal window elsewhere
        _, same, count = np.unique(key, return_inverse=True, return_counts=True)
        several = count[same] > 1
        text = np.frombuffer(coded.dictionary.buffers()[2], np.uint8)
        alone, several = np.flatnonzero(~several), np.flatnonzero(several)
        string, begin, least = _compare(plan, text[ta.ranges(offsets[several], np.diff(offsets)[several])], size[several], smallest[several])
        string, begin, least = np.concatenate([alone, several[string]]), np.concatenate([np.zeros(len(alone), np.int64), begin]), np.concatenate([smallest[alone], least])
        order = np.argsort(string, kind="stable")
        per = np.bincount(string, minlength=len(size))
        runs = order[ta.ranges((np.cumsum(per) - per)[which], per[which])]
        found.append((np.repeat(here, per[which]), begin[runs], least[runs]))
    owner, first, least = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(owner, kind="stable")
    owner, first, least = owner[order], first[order].astype(np.int32), least[order]
    bounds = np.searchsorted(rows[owner], np.arange(sent.num_rows + 1))
    cut = lambda x: pa.array([x[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
    return pa.table({"batch": sent["batch"], "slice": sent["slice"], "a": cut(within[owner].astype(np.int32)), "b": cut(first), "c": cut(least)})


def _compare(plan: Plan, text: np.ndarray, size: np.ndarray, smallest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one smallest document: string, first window, document."""
    if not len(size):
        return (np.zeros(0, np.int64),) * 3
    cuts = np.concatenate([[0], np.flatnonzero(text == 32) + 1]) if plan.words else np.arange(len(text) + 1)
    ends, windows = np.cumsum(size), size - plan.window + 1
    at = ta.ranges(ends - size, windows)
    string = np.repeat(np.arange(len(size)), windows)
    classes = plan.judge(text, cuts, ends, plan.window)[at]
    least = np.full(int(classes.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, classes, smallest[string])
    least = least[classes]
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (string[1:] != string[:-1])
    return string[new], (at - (ends - size)[string])[new], least[new]


def _remove(plan: Plan, docs: pa.Table, answers: pa.Table, with_text: bool) -> pa.Table:
    names = ["doc_id", "n_symbols", "n_removed", "n_spans", "kept_sha256"]
    if not docs.num_rows:
        return pa.table([pa.array([], pa.int64())] * 4 + [pa.array([], pa.string())] * (1 + with_text), names + ["kept_text"] * with_text)
    _, ids, texts = _sorted(docs)
    judged = answers["judged"].to_numpy()
    s = _strings(plan, texts, *_lookup(plan, answers.filter(pa.array(~judged))))
    order = np.argsort(s.slices, kind="stable")
    bounds = np.searchsorted(s.slices[order], np.arange(plan.slices + 1))
    string, first, least = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part, a, b, c in zip(*(answers.filter(pa.array(judged))[x] for x in ("slice", "a", "b", "c")), strict=True):
        string.append(order[bounds[part.as_py()] + np.frombuffer(a.as_buffer(), np.int32)])
        first.append(np.frombuffer(b.as_buffer(), np.int32))
        least.append(np.frombuffer(c.as_buffer(), np.int64))
    string, first, least = np.concatenate(string), np.concatenate(first), np.concatenate(least)
    order = np.argsort(string, kind="stable")
    string, first, least = string[order], first[order], least[order]
    last = np.append(first[1:], 0)
    final = np.append(string[1:] != string[:-1], True)[: len(string)]
    last[: len(string)][final] = (s.sizes[string] - plan.window + 1)[final]
    last = last[: len(string)]
    per = np.bincount(string, minlength=len(s.sizes))
    runs = ta.ranges((np.cumsum(per) - per)[s.string], per[s.string])
    use = np.repeat(np.arange(len(s.string)), per[s.string])
    earlier = least[runs] < ids[s.text[use]]
    runs, use = runs[earlier], use[earlier]
    text, begin, end = _spans(s.text[use], s.at[use] + first[runs], s.at[use] + last[runs] + plan.window - 1)
    n_spans = np.bincount(text, minlength=len(ids))
    n_removed = np.bincount(text, end - begin, len(ids)).astype(np.int64)
    if plan.words:
        cuts = np.concatenate([[0], np.flatnonzero(s.data == 32) + 1])
        begin, end, edges = cuts[begin], cuts[end], cuts[s.symbols]
    else:
        edges = s.symbols
    data, digests, kept_texts, span = memoryview(np.ascontiguousarray(s.data)), [], [], 0
    for start, stop, spans in zip(edges[:-1].tolist(), edges[1:].tolist(), n_spans.tolist(), strict=True):
        gaps = zip([start, *end[span : span + spans].tolist()], [*begin[span : span + spans].tolist(), stop], strict=True)
        kept = b"".join([data[i:j] for i, j in gaps])
        kept, span = kept[: -1 if plan.words else None], span + spans
        digests.append(hashlib.sha256(kept).hexdigest())
        if with_text:
            kept_texts.append(kept.decode("utf-8", "ignore"))
    columns = [pa.array(ids), pa.array(np.diff(s.symbols)), pa.array(n_removed), pa.array(n_spans), pa.array(digests, pa.string())]
    if with_text:
        columns.append(pa.array(kept_texts, pa.string()))
    return pa.table(columns, names + ["kept_text"] * with_text)


def _spans(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join ranges of one text that overlap or touch; in order."""
    order = np.argsort(begin, kind="stable")
    text, begin, reach = text[order], begin[order], np.maximum.accumulate(end[order])
    new = np.ones(len(begin) + 1, bool)
    new[1:-1] = (begin[1:] > reach[:-1]) | (text[1:] != text[:-1])
    return text[new[:-1]], begin[new[:-1]], reach[new[1:]]
