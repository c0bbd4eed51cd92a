"""Remove long word sequences that an earlier document already holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from bucketmerge.llm import text_arrays as ta
from bucketmerge.llm.repeats import find_repeats


def sorted_windows(data: np.ndarray, cuts: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Number all windows of words so that equal windows get equal numbers.

    Words get exact numbers from a dictionary; sorting pairs of numbers then
    doubles the length that a number stands for until it spans the window.
    """
    ranks = ta.binary_array(data, cuts).dictionary_encode().indices.to_numpy().astype(np.int64)
    length = 1
    while length < window:
        step = min(length, window - length)
        pairs = ranks * (int(ranks.max()) + 1)
        pairs[:-step] += ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        length += step
    return ranks


def remove_repeated_words(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", window: int = 50, batch_bytes: int = 8 << 20, common_documents: int = 20_000, with_text: bool = False) -> DataFrame:
    """Remove each word covered by a ``window``-word sequence that also starts in
    a document with a smaller id.

    Words are runs of bytes other than space and 09-0D, compared unchanged; the
    input's windows count, not what is left. Returns per document ``doc_id``,
    ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by one
    space, UTF-8), ``n_spans``, and with ``with_text`` also ``kept_text``.

    Null and empty texts have no words. Rows that share an id count as one
    document and each gets a row. Other columns are ignored. An empty table
    gives no rows. ``batch_bytes`` sets how much text one task holds;
    ``common_documents`` from how many documents on a phrase is dealt out window
    by window. Neither changes the result.
    """
    out = find_repeats(docs, True, sorted_windows, id_column=id_column, text_column=text_column, window=window, gram=6, batch_bytes=batch_bytes, common_documents=common_documents, with_text=with_text)
    return out.select("doc_id", out.n_symbols.alias("n_words"), "n_removed", "kept_sha256", "n_spans", *["kept_text"] * with_text)
