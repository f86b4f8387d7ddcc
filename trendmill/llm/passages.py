"""Remove passages that an earlier document already holds, word for word.

A window is a run of consecutive words.  Comparing every window of a large
corpus is wasteful, so the search starts from anchors: shorter runs hashed only
where their position, modulo a period, is in a difference cover.  For any two
positions the cover has a common offset below the period that puts both on the
cover, so two equal windows always share an anchor.  Only windows around an
anchor that occurs twice are then compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendmill.llm.slices import CLAIMS, SLICE_BYTES, answered, claims, dealt, held_elsewhere, ids, ranges_for, repeated, shortened
from trendmill.llm.textarrays import Words, hashed_words, member

#: Every difference modulo 7 is one of two members of this cover.
PERIOD, COVER = 7, (0, 1, 3)


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchors and the index of their first word."""
    hashes, at = words.windows(size)
    on = np.isin((at - words.firsts[words.rows[at]]) % PERIOD, COVER)
    return hashes[on], at[on]


def _near(at: np.ndarray, anchors: np.ndarray, n_words: int) -> np.ndarray:
    """Which windows, given by their first word, hold an anchor in their first ``PERIOD`` places."""
    seen = np.zeros(n_words + PERIOD + 1, np.int64)
    seen[anchors + 1] = 1
    total = np.cumsum(seen)
    return total[at + PERIOD] > total[at]


def _firsts(keys: np.ndarray, orders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the smallest order value of each."""
    by_key = np.argsort(keys, kind="stable")
    ranked = keys[by_key]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if keys.size else np.zeros(0, np.int64)
    return ranked[starts], np.minimum.reduceat(orders[by_key], starts) if keys.size else np.zeros(0, np.int64)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Each document without the words of windows that start in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``: the kept words
    joined by one space.  Windows are judged on the input.  A null text counts
    as empty; a row without an id comes after all others; rows that repeat an id
    count as one document and never remove words from each other.  Other columns
    are left out.  ``window`` is at least 7 (the period of the anchors).
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD}")
    size = window - PERIOD + 1
    rows, count = dealt(docs, id_col, text_col, slice_bytes)
    ranges = ranges_for(count)

    def send_anchors(table: pa.Table) -> pa.Table:
        keys, _ = _anchors(hashed_words(table["text"]), size)
        return claims(table["slice"][0].as_py(), np.unique(shortened(keys, ranges)), ranges)

    def send_windows(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words = hashed_words(docs["text"])
        keys, anchors = _anchors(words, size)
        short = shortened(keys, ranges)
        shared = member(short, answered(answers)) | member(keys, repeated(keys))
        hashes, at = words.windows(window)
        near = _near(at, anchors[shared], words.hashes.size)
        keys, orders = _firsts(hashes[near], ids(docs)[words.rows[at[near]]])
        return claims(docs["slice"][0].as_py(), keys, ranges, orders)

    def keep(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words, own = hashed_words(docs["text"]), ids(docs)
        hashes, at = words.windows(window)
        order = own[words.rows[at]]
        keys, least = _firsts(hashes, order)
        late = member(hashes, answered(answers))
        if keys.size:
            late |= order > least[np.searchsorted(keys, hashes)]
        edge = np.zeros(words.hashes.size + 1, np.int64)
        edge[at[late]] += 1
        edge[at[late] + window] -= 1
        kept = np.cumsum(edge)[:-1] == 0
        texts, counts, removed = [], [], []
        bounds = np.r_[words.firsts, words.hashes.size]
        for k, text in enumerate(docs["text"]):
            flags = kept[bounds[k] : bounds[k + 1]]
            parts = (text.as_py() or "").encode().split()
            counts.append(len(parts))
            removed.append(int(flags.size - flags.sum()))
            if removed[-1]:
                parts = [w for w, f in zip(parts, flags.tolist(), strict=True) if f]
            texts.append(b" ".join(parts).decode())
        return pa.table(
            {"doc_id": docs["id"], "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.string())}
        )

    by_slice = rows.groupBy("slice")
    shared = held_elsewhere(by_slice.applyInArrow(send_anchors, CLAIMS), ranges)
    late = held_elsewhere(by_slice.cogroup(shared.groupBy("slice")).applyInArrow(send_windows, CLAIMS), ranges)
    return by_slice.cogroup(late.groupBy("slice")).applyInArrow(
        keep, "doc_id long, n_words long, n_removed long, text string"
    )
