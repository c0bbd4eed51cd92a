"""Score texts with prediction by partial matching over bytes, and with word frequencies.

The model is a trie of byte contexts, four long, with counts from the texts to
learn from. Batches of documents send the distinct contexts and words they hold,
with their counts, to slices by hash, which add up the counts. Each distinct
context then goes once to the branch of the trie that ends in the same two bytes;
there each next byte's probability is worked out, and the slices answer the
batches. A slice gets a like share of what all batches hold, and a branch at most
2**24 entries (three bytes are open), so no task grows with the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketmerge.llm import text_arrays as ta

_ORDER = 4
_END_OF_TEXT = np.uint64(1)  # stands for the hash of the token that ends each text
_SENT = "batch int, slice int, words boolean, keys binary, counts binary"
_BRANCH = "slice int, branch int, keys binary, counts binary"


def _gram_blocks(texts: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """By block of texts: for each byte of each lower-cased text, and a zero at its end, that byte after the four before it; and each text's number of them."""
    data, offsets = ta.flat(texts, "\0" * (_ORDER + 1))
    for first, last in ta.blocks(offsets):
        part = np.concatenate([np.zeros(_ORDER, np.uint8), ta.LOWER[data[offsets[first] : offsets[last]]]])
        grams = np.zeros(len(part) - _ORDER, np.uint64)
        for i in range(_ORDER + 1):
            grams <<= np.uint64(8)
            grams |= part[i : i + len(grams)]
        real = np.ones(len(grams), bool)
        ends = offsets[first + 1 : last + 1] - offsets[first]
        real[ta.ranges(ends - _ORDER, np.full(len(ends), _ORDER))] = False
        yield grams[real], np.diff(offsets[first : last + 1]) - _ORDER


def _grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The grams of all texts, and the texts' offsets in them."""
    found, sizes = zip(*_gram_blocks(texts), strict=True)
    return np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of each text, and for its end."""
    data, offsets = ta.flat(texts, " ")
    data = ta.LOWER[data]
    found, sizes = [], [np.zeros(1, np.int64)]
    for first, last in ta.blocks(offsets):
        part, cuts, begin = ta.normalised_words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        found.append(np.insert(ta.span_hashes(part, cuts[:-1], cuts[1:]), begin[1:], _END_OF_TEXT))
        sizes.append(np.diff(begin) + 1)
    return np.concatenate(found), np.cumsum(np.concatenate(sizes))


def _packed(part: np.ndarray, *columns: np.ndarray) -> list[tuple]:
    """For each value of ``part`` that occurs: it, and its share of each column as bytes."""
    order = np.argsort(part, kind="stable")
    values, first = np.unique(part[order], return_index=True)
    bounds = np.append(first, len(part))
    return [(int(v), *(c[order[i:j]].tobytes() for c in columns)) for v, i, j in zip(values, bounds[:-1], bounds[1:], strict=True)]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _distinct(items: np.ndarray, offsets: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct items and how often the texts to learn from hold them."""
    mask = np.repeat(learn, np.diff(offsets))
    known, count = np.unique(items[mask], return_counts=True)
    keys = np.union1d(known, items[~mask])
    counts = np.zeros(len(keys), np.int64)
    counts[np.searchsorted(keys, known)] = count
    return keys, counts


def _send(docs: pa.Table, slices: int) -> pa.Table:
    batch, learn = docs["batch"][0].as_py(), docs["learn"].to_numpy()
    rows = []
    for words, items in ((True, _words), (False, _grams)):
        keys, counts = _distinct(*items(docs["text"]), learn)
        part = (keys if words else ta.mix(keys.copy())) % np.uint64(slices)
        rows += [(batch, i, words, k, c) for i, k, c in _packed(part, keys, counts)]
    types = {"batch": pa.int32(), "slice": pa.int32(), "words": pa.bool_(), "keys": pa.binary(), "counts": pa.binary()}
    return pa.table({name: pa.array(x, t) for (name, t), x in zip(types.items(), zip(*rows, strict=True), strict=True)})


def _vocabulary(sent: pa.Table) -> pa.Table:
    """How many tokens a slice has from the texts to learn from, and how many distinct ones."""
    sent = sent.filter(sent["words"])
    keys, counts = _joined(sent["keys"], np.uint64), _joined(sent["counts"], np.int64)
    return pa.table({"tokens": pa.array([int(counts.sum())], pa.int64()), "kinds": pa.array([len(np.unique(keys[counts > 0]))], pa.int64())})


def _branches(sent: pa.Table, slices: int) -> pa.Table:
    """A slice's distinct grams with their counts, by the branch of the trie they belong to."""
    part = sent.filter(pc.invert(sent["words"]))
    keys, which = np.unique(_joined(part["keys"], np.uint64), return_inverse=True)
    counts = np.bincount(which, _joined(part["counts"], np.int64), len(keys)).astype(np.int64)
    branch = ta.mix((keys >> np.uint64(8)) & np.uint64(0xFFFF)) % np.uint64(min(slices, 1 << 16))
    rows = [(sent["slice"][0].as_py(), *row) for row in _packed(branch, keys, counts)]
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)], ["slice", "branch", "keys", "counts"])


def _chances(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of each gram's last byte after its first four.

    From the longest context down: a byte seen there takes its share; otherwise
    the escape, as likely as the context has distinct bytes, is paid and the next
    shorter context asked, without the bytes the longer one would have offered.
    """
    symbol = (grams & np.uint64(255)).astype(np.int64)
    singles = pairs.sum(axis=0)
    out, open_ = np.zeros(len(grams)), np.ones(len(grams), bool)
    longer_seen = np.zeros(len(grams), bool)
    for order in range(_ORDER, -1, -1):
        keys = grams & np.uint64((1 << 8 * (order + 1)) - 1)
        _, at, entry = np.unique(keys, return_index=True, return_inverse=True)
        if order >= 2:
            n = np.bincount(entry, counts, len(at))[entry]
        else:
            n = (pairs[(keys >> np.uint64(8)).astype(np.int64), symbol] if order else singles[symbol]).astype(float)
        _, context = np.unique(keys >> np.uint64(8), return_inverse=True)
        if order >= 2:
            total, distinct = (np.bincount(context[at], x[at], context.max() + 1)[context] for x in (n, (n > 0).astype(float)))
        elif order:
            before = (keys >> np.uint64(8)).astype(np.int64)
            total, distinct = pairs.sum(axis=1)[before], (pairs > 0).sum(axis=1)[before]
        else:
            total, distinct = np.full(len(grams), singles.sum()), np.full(len(grams), (singles > 0).sum())
        if order < _ORDER:  # leave out what the next longer context has seen
            if order >= 1:
                _, first = np.unique(longer, return_index=True)
                _, above = np.unique(longer >> np.uint64(8), return_inverse=True)
                gone, kinds = (np.bincount(above[first], np.where(longer_seen, x, 0)[first], above.max() + 1)[above] for x in (n, np.ones(len(n))))
            else:
                before = (longer >> np.uint64(8)).astype(np.int64)
                gone, kinds = ((pairs > 0) @ singles)[before], (pairs > 0).sum(axis=1)[before]
            total, distinct = total - gone, distinct - kinds
        hit, some = open_ & (n > 0), total > 0
        out[hit] += np.log10(n[hit] / (total + distinct)[hit])
        open_ &= n == 0
        escape = open_ & some
        out[escape] += np.log10(distinct[escape] / (total + distinct)[escape])
        longer, longer_seen = keys, n > 0
    out[open_] -= np.log10(256 - (singles > 0).sum()) if open_.any() else 0
    return out


def _with_chances(branch: pa.Table, pairs: np.ndarray) -> pa.Table:
    """The grams of a branch with their chances, for each slice that sent some."""
    chances = _chances(_joined(branch["keys"], np.uint64), _joined(branch["counts"], np.int64), pairs)
    ends = np.cumsum([len(k) // 8 for k in branch["keys"].to_pylist()])
    values = [x.tobytes() for x in np.split(chances, ends[:-1])]
    return pa.table({"slice": branch["slice"], "keys": branch["keys"], "chances": pa.array(values, pa.binary())})


def _answer(sent: pa.Table, known: pa.Table) -> pa.Table:
    """For each batch its words' counts and its grams' chances, in the order asked."""
    answers = []
    for words in (True, False):
        part = sent.filter(pa.array(sent["words"].to_numpy() == words))
        asked = _joined(part["keys"], np.uint64)
        if words:
            distinct, which = np.unique(asked, return_inverse=True)
            values = np.bincount(which, _joined(part["counts"], np.int64), len(distinct))[which].astype(float)
        else:
            keys, chances = _joined(known["keys"], np.uint64), _joined(known["chances"], np.float64)
            order = np.argsort(keys)
            values = chances[order[np.searchsorted(keys[order], asked)]]
        ends = np.cumsum([len(k) // 8 for k in part["keys"].to_pylist()], dtype=np.int64)
        cut = [x.tobytes() for x in np.split(values, ends[:-1])] if len(ends) else []
        answers.append(part.select(["batch", "words", "keys"]).append_column("values", pa.array(cut, pa.binary())))
    return pa.concat_tables(answers)


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    names = ["doc_id", "n_tokens", "n_known", "word_score", "score"]
    if not docs.num_rows:
        return pa.table([pa.array([], t) for t in [pa.int64()] * 3 + [pa.float64()] * 2], names)

    def looked_up(words: bool, items: np.ndarray) -> np.ndarray:
        part = answers.filter(pa.array(answers["words"].to_numpy() == words))
        return _joined(part["values"], np.float64)[pc.index_in(pa.array(items), value_set=pa.array(_joined(part["keys"], np.uint64))).to_numpy()]

    words, offsets = _words(docs["text"])
    counts = looked_up(True, words)
    word_score = np.add.reduceat(np.log10(counts + 1), offsets[:-1])
    known = np.add.reduceat((counts > 0).astype(np.int64), offsets[:-1])
    grams, ends = _grams(docs["text"])
    chances = looked_up(False, grams)
    return pa.table([docs["doc_id"], pa.array(np.diff(offsets)), pa.array(known), pa.array(word_score), pa.array(np.add.reduceat(chances, ends[:-1]))], names)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for grams, _ in _gram_blocks(batch["text"]):
            total += np.bincount((grams & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"pair": at, "n": total[at]})


def score_texts(docs: DataFrame, learn: str, *, id_column: str = "doc_id", text_column: str = "text", batch_bytes: int = 8 << 20) -> DataFrame:
    """Log10 probability of each text under models of the documents where ``learn`` (an SQL condition) holds.

    A-Z count as lower case. ``score`` is that of the text's bytes and its end,
    by prediction by partial matching: contexts of four bytes and fewer, escapes
    as likely as a context has distinct followers, and bytes that a longer
    context offers left out of shorter ones. ``base_score`` is that of its words
    and one end token from their frequencies, each count plus one. Also returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in the learned
    texts) and ``train_tokens``.

    Null texts count as empty: their end alone is scored. With nothing to learn
    from, all bytes are equally likely. An empty table gives no rows; other
    columns are ignored; repeated rows stay. Words are told apart by 64-bit
    hashes. ``batch_bytes`` sets how much text one task holds.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"), F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    pairs = np.zeros((256, 256), np.int64)
    for row in docs.where("learn").select("text").mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():  # 65,536 rows at most
        pairs[row.pair >> 8, row.pair & 255] = row.n
    slices = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // batch_bytes + 1
    batches = docs.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("int"))
    sent = batches.groupBy("batch").applyInArrow(lambda t: _send(t, slices), _SENT)
    branches = sent.groupBy("slice").applyInArrow(lambda t: _branches(t, slices), _BRANCH)
    known = branches.groupBy("branch").applyInArrow(lambda t: _with_chances(t, pairs), "slice int, keys binary, chances binary")
    answers = sent.groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(_answer, "batch int, words boolean, keys binary, values binary")
    scored = batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(_score, "doc_id long, n_tokens long, n_known long, word_score double, score double")
    learned = sent.groupBy("slice").applyInArrow(_vocabulary, "tokens long, kinds long").agg(F.struct(F.sum("tokens").alias("tokens"), F.sum("kinds").alias("kinds"))).scalar()
    base = F.col("word_score") - F.col("n_tokens") * F.log10(learned["tokens"] + learned["kinds"] + 1)
    return scored.select("doc_id", "n_tokens", "n_known", learned["tokens"].alias("train_tokens"), base.alias("base_score"), "score")
