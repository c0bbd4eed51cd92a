"""Remove long byte strings that an earlier document already holds, by suffix order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from bucketmerge.llm import text_arrays as ta
from bucketmerge.llm.repeats import find_repeats


def collection_transform(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of many strings, built by columns.

    Each round puts one more symbol, from the right, before the last suffix of every
    string that has one left, and inserts the new suffixes where they belong among
    those found so far. Two columns are carried from round to round, both in suffix
    order: the symbol before each suffix (the transform) and how many symbols it
    shares with the one above it.

    Returns the transform (-1 where a suffix is a whole string), the shared lengths,
    and how many suffixes start with each symbol. The strings' empty suffixes come
    first, in the order of the strings.
    """
    lengths = np.diff(ends, prepend=0)
    longest = int(lengths.max(initial=0))
    absent = np.flatnonzero(np.bincount(data, minlength=257) == 0)[0]  # stands for what comes before a string
    before = np.append(data, absent).astype(np.uint8 if absent < 256 else np.uint16)
    transform = np.where(lengths > 0, before[ends - 1], absent).astype(before.dtype)
    shared = np.zeros(len(ends) + 1, np.uint8 if longest < 256 else np.int32)
    heads = np.zeros(257, np.int64)
    strings = np.flatnonzero(lengths > 0)
    place = strings
    for length in range(1, longest + 1):
        symbol = transform[place]
        # The k-th suffix with a symbol before it becomes the k-th suffix that starts with that symbol.
        by_symbol = np.argsort(transform, kind="stable").astype(np.int32)
        rank = np.empty(len(transform), np.int32)
        rank[by_symbol] = np.arange(len(transform), dtype=np.int32)
        counts = np.bincount(transform, minlength=257)
        at, first = rank[place], (np.cumsum(counts) - counts)[symbol]
        heads += np.bincount(symbol, minlength=257)
        new = len(ends) + (np.cumsum(heads) - heads)[symbol] + at - first
        # Neighbours share one symbol more than the least that lies between them one symbol later.
        above, below = at > first, at + 1 < first + counts[symbol]
        with_above = _least(shared, by_symbol[at[above] - 1], place[above]) + 1
        with_below = _least(shared, place[below], by_symbol[at[below] + 1]) + 1
        old = np.ones(len(transform) + len(new), bool)
        old[new] = False
        more = lengths[strings] > length
        grown = np.empty(len(old), transform.dtype)
        grown[old], grown[new] = transform, np.where(more, before[ends[strings] - length - 1], absent)
        kept = np.zeros(len(old) + 1, shared.dtype)
        kept[:-1][old] = shared[:-1]
        kept[new + 1] = 0
        kept[new] = 0
        kept[new[below] + 1] = with_below
        kept[new[above]] = with_above
        transform, shared, strings, place = grown, kept, strings[more], new[more]
    return np.where(transform == absent, np.int16(-1), transform.astype(np.int16)), shared[:-1], heads[:256]


def with_shared_windows(data: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """The strings that hold a window whose hash also occurs in another string."""
    starts = np.append(0, ends[:-1])
    windows = np.maximum(ends - starts - window + 1, 0)
    at = ta.ranges(starts, windows)
    hashes = ta.span_hashes(data, at, at + window)
    order = np.argsort(hashes, kind="stable")  # equal windows stay in the order of their strings
    hashes, string = hashes[order], np.repeat(np.arange(len(ends)), windows)[order]
    pair = np.flatnonzero((hashes[1:] == hashes[:-1]) & (string[1:] != string[:-1]))
    return np.unique(np.concatenate([string[pair], string[pair + 1]]))


def suffix_windows(data: np.ndarray, cuts: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Number all windows of bytes so that equal windows get equal numbers.

    Strings that have no window in common with another one are left out of the
    suffix order: most strings share a minimiser by chance only, and more of them do
    the larger a corpus is.
    """
    chosen = with_shared_windows(data, ends, window)
    lengths = np.diff(ends, prepend=0)
    at = ta.ranges((ends - lengths)[chosen], lengths[chosen])
    classes = np.arange(len(data))
    if len(chosen):
        classes[at] = len(data) + _numbered(data[at], np.cumsum(lengths[chosen]), window)
    return classes


def _numbered(data: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Numbers of windows by suffix order: neighbours in it that share at least
    ``window`` bytes get the same one."""
    transform, shared, heads = collection_transform(data, ends)
    number = np.cumsum(shared < window)
    # Where each suffix goes when the symbol before it is put in front.
    by_symbol = np.argsort(transform, kind="stable")
    by_symbol = by_symbol[np.count_nonzero(transform < 0) :]
    longer = np.zeros(len(transform), np.int64)
    longer[by_symbol] = len(ends) + np.arange(len(by_symbol))
    classes = np.zeros(len(data), np.int64)
    strings, place = np.arange(len(ends)), np.arange(len(ends))
    lengths = np.diff(ends, prepend=0)
    for length in range(1, int(lengths.max(initial=0)) + 1):
        left = lengths[strings] >= length
        strings, place = strings[left], longer[place[left]]
        classes[ends[strings] - length] = number[place]
    return classes


def _least(values: np.ndarray, after: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[after + 1 : last + 1]`` for each pair."""
    if not len(after):
        return np.zeros(0, values.dtype)
    order = np.argsort(-after)  # from the back, so that nothing between two ranges is read
    pairs = np.stack([after[order] + 1, last[order] + 1], axis=1).ravel()
    out = np.empty(len(after), values.dtype)
    out[order] = np.minimum.reduceat(values, pairs)[::2]
    return out


def remove_repeated_bytes(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", window: int = 50, batch_bytes: int = 8 << 20, common_documents: int = 20_000, with_text: bool = False) -> DataFrame:
    """Remove each byte covered by a ``window``-byte string that also starts in a
    document with a smaller id.

    Texts count as UTF-8 bytes; overlaps count, and the input's strings are
    judged, not what is left. Returns per document ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` (of the
    remaining bytes), and with ``with_text`` also ``kept_text``, from which parts
    of characters at the edges of removed runs are left out.

    Null texts count as empty. Rows that share an id count as one document and
    each gets a row. Other columns are ignored. An empty table gives no rows.
    ``batch_bytes`` and ``common_documents`` size the work only, as in
    ``remove_repeated_words``.
    """
    out = find_repeats(docs, False, suffix_windows, id_column=id_column, text_column=text_column, window=window, gram=16, batch_bytes=batch_bytes, common_documents=common_documents, with_text=with_text)
    return out.select("doc_id", out.n_symbols.alias("n_bytes"), "n_removed", "n_spans", "kept_sha256", *["kept_text"] * with_text)
