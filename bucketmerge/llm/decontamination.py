"""Find documents that hold benchmark items, in order or rearranged."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketmerge.llm import text_arrays as ta
from bucketmerge.llm.text_features import plain_words

#: Distinct seeds of a document whose items are looked up together.
_SEEDS_AT_ONCE = 256


def greedy_tiles(item: np.ndarray, text: np.ndarray, seed: int) -> int:
    """How many words of a test item lie in tiles, common runs of words that overlap neither in the item nor in the document.

    ``item`` and ``text`` are the hashes of every ``seed`` words, in order. The
    longest run that both hold is marked again and again, until none of ``seed``
    words is left; of equally long ones the first in the item, then the first in the
    document. The greatest length comes from a binary search: whether a length
    occurs in both shows in their running hashes. So memory grows with the two
    texts, not with their matches.
    """
    free = [np.isin(item, text), np.isin(text, item)]
    covered, most = 0, len(item)
    while True:
        room = [_room(x) for x in free]
        low, high, found = 1, min(most, *(int(r.max(initial=0)) for r in room)), None
        while low <= high:
            length = (low + high + 1) // 2
            starts = [np.flatnonzero(r >= length) for r in room]
            hashes = [ta.span_hashes(x, at, at + length) for x, at in zip((item, text), starts, strict=True)]
            shared = np.isin(hashes[0], hashes[1])
            if shared.any():
                found, low = (length, starts[0][shared], hashes[0][shared], starts[1], hashes[1]), length + 1
            else:
                high = length - 1
        if found is None:
            return covered
        most, first, wanted, places, hashes = found
        order = np.argsort(hashes, kind="stable")
        places, hashes = places[order], hashes[order]
        following, ends = (dict(zip(wanted.tolist(), np.searchsorted(hashes, wanted, side).tolist(), strict=True)) for side in ("left", "right"))
        for i, key in zip(first.tolist(), wanted.tolist(), strict=True):
            # Tiles so far are no shorter, so one that overlaps this run covers an end of it.
            if not (free[0][i] and free[0][i + most - 1]):
                continue
            at, end = following[key], ends[key]
            while at < end and not (free[1][places[at]] and free[1][places[at] + most - 1]):
                at += 1
            following[key] = at
            if at < end:
                for x, start in zip(free, (i, int(places[at])), strict=True):
                    x[max(0, start - seed + 1) : start + most + seed - 1] = False
                covered += most + seed - 1


def _room(free: np.ndarray) -> np.ndarray:
    """How many places in a row are free from each one on."""
    taken = np.append(np.flatnonzero(~free), len(free))
    at = np.arange(len(free))
    return taken[np.searchsorted(taken, at)] - at


def _runs(texts: pa.Array | pa.ChunkedArray, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By block: its first text, each text's number of words, and the text and running hash of every ``seed`` words."""
    data, offsets = ta.flat(texts, " ")
    for first, last in ta.blocks(offsets):
        text, words, _ = plain_words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        count = np.bincount(text, minlength=last - first)
        start = np.flatnonzero(text[: len(text) - seed + 1] == text[seed - 1 :]) if len(text) >= seed else np.zeros(0, np.int64)
        yield first, count, text[start] + first, ta.span_hashes(words, start, start + seed)


def contaminated(docs: DataFrame, items: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", seed: int = 5, coverage: float = 0.5, block_bytes: int = 8 << 20) -> DataFrame:
    """Pairs of a document and a benchmark item that it covers by ``coverage`` or more.

    Returns ``doc_id``, ``item_id``, ``item_words``, ``covered_words`` and
    ``coverage``, the share of the item's words in greedy string tiles of at
    least ``seed`` words; so an item whose sentences were put in another order is
    found too. Words are compared in lower case (A-Z), without marks around them.

    Null and empty texts and items of fewer than ``seed`` words match nothing.
    Repeated items and documents give repeated pairs. Other columns are ignored;
    empty tables give no rows. Items are sent to all tasks in blocks of
    ``block_bytes`` of text, each with one pass over the documents, so any number
    of items works.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    items = items.select(F.col(item_column).cast("long").alias("item_id"), F.col(item_text_column).cast("string").alias("text"))
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    schema = "doc_id long, item_id long, item_words long, covered_words long, coverage double"
    out = None
    for block in range(blocks):
        found = docs.mapInArrow(_finder(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow(), seed, coverage), schema)
        out = found if out is None else out.unionByName(found)
    return out


def _finder(items: pa.Table, seed: int, coverage: float):
    parts = list(_runs(items["text"], seed))
    size = np.concatenate([np.zeros(0, np.int64), *[p[1] for p in parts]])
    owner = np.concatenate([np.zeros(0, np.int64), *[p[2] for p in parts]])
    runs = np.concatenate([np.zeros(0, np.uint64), *[p[3] for p in parts]])
    begin = np.searchsorted(owner, np.arange(len(size) + 1))
    # Each distinct seed of an item once, with how often the item holds it.
    order = np.lexsort((owner, runs))
    seeds, holder = runs[order], owner[order]
    new = np.ones(len(seeds), bool)
    new[1:] = (seeds[1:] != seeds[:-1]) | (holder[1:] != holder[:-1])
    times = np.diff(np.append(np.flatnonzero(new), len(seeds)))
    seeds, holder = seeds[new], holder[new]
    ids = items["item_id"].to_numpy()

    def candidates(text: np.ndarray) -> np.ndarray:
        """Items with enough seeds in a text to be covered by any tiling."""
        held = np.zeros(len(size), np.int64)
        text = np.unique(text)
        low, high = np.searchsorted(seeds, text), np.searchsorted(seeds, text, "right")
        for i in range(0, len(text), _SEEDS_AT_ONCE):
            match = ta.ranges(low[i : i + _SEEDS_AT_ONCE], (high - low)[i : i + _SEEDS_AT_ONCE])
            np.add.at(held, holder[match], times[match])
        return np.flatnonzero((held > 0) & (held * seed >= coverage * size))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, _, text, hashes in _runs(batch["text"], seed):
                hit = text[np.isin(hashes, seeds)]
                for t in np.unique(hit).tolist():
                    own = hashes[slice(*np.searchsorted(text, [t, t + 1]))]
                    for item in candidates(own[np.isin(own, seeds)]).tolist():
                        covered = greedy_tiles(runs[begin[item] : begin[item + 1]], own, seed)
                        if covered >= coverage * size[item]:
                            rows.append((batch["doc_id"][t].as_py(), int(ids[item]), int(size[item]), covered, covered / size[item]))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.float64()], strict=True)], ["doc_id", "item_id", "item_words", "covered_words", "coverage"])

    return find
