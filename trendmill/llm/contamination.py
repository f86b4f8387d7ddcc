"""Find passages of benchmark items in documents.

Windows as long as an item are compared with it by the weighted similarity of their
shingles.  That can reach the threshold only where the shingles that a stretch of text
shares with the item weigh enough together, so an index of the items by shingle finds all
that need comparing and misses none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm.textarrays import hashed_words, member, mix, tidy

#: Items compared in one pass over the documents; their shingles are broadcast.
PASS_ITEMS = 20_000
#: Window starts searched together.
STARTS = 512


def _shingles(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, the text of each and the first shingle of each text; a short text is one shingle."""
    words = hashed_words(texts, lower=True)
    counts = np.diff(np.r_[words.firsts, words.hashes.size])
    rows, at, hashes = [], [], []
    for n in range(1, size + 1):
        found, first = words.windows(n)
        use = counts[words.rows[first]] == n if n < size else np.ones(first.size, bool)
        rows.append(words.rows[first[use]])
        at.append(first[use])
        hashes.append(mix(found[use] + np.uint64(n)))
    order = np.argsort(np.concatenate(at), kind="stable")
    row = np.concatenate(rows)[order]
    return np.concatenate(hashes)[order], row, np.searchsorted(row, np.arange(len(texts) + 1))


class Index:
    """Benchmark items by shingle; ``held`` has the number of texts that hold each of the sorted ``keys``."""

    def __init__(self, ids: np.ndarray, texts: pa.ChunkedArray, size: int, keys: np.ndarray, held: np.ndarray):
        hashes, rows, bounds = _shingles(texts, size)
        self.size, self.ids, self.keys = size, ids, keys
        self.weights = 1 / held  # a shingle that many texts share says less
        self.lengths = np.diff(bounds)
        self.sets = [Counter(hashes[a:b].tolist()) for a, b in zip(bounds, bounds[1:], strict=False)]
        at = np.searchsorted(keys, hashes)
        self.totals = np.bincount(rows, self.weights[at], minlength=len(self.sets))
        pairs, self.times = np.unique(np.stack([at, rows]), axis=1, return_counts=True)
        self.items = pairs[1]
        self.firsts = np.searchsorted(pairs[0], np.arange(keys.size + 1))

    def near(self, hashes: np.ndarray, similarity: float) -> np.ndarray:
        """Items whose shared shingles weigh enough for a window among the given shingles to be similar."""
        known, counts = np.unique(hashes[member(hashes, self.keys)], return_counts=True)
        at = np.searchsorted(self.keys, known)
        sizes = self.firsts[at + 1] - self.firsts[at]
        entry = np.arange(sizes.sum()) + np.repeat(self.firsts[at] - np.cumsum(sizes) + sizes, sizes)
        shared = np.minimum(self.times[entry], np.repeat(counts, sizes)) * np.repeat(self.weights[at], sizes)
        items, place = np.unique(self.items[entry], return_inverse=True)
        return items[np.bincount(place, shared, minlength=items.size) >= (similarity - 1e-9) * self.totals[items]]

    def best(self, hashes: np.ndarray, begin: int, end: int, item: int) -> tuple[float, int]:
        """Highest weighted similarity of an item and the windows of its length, and where that window starts.

        A shingle of the window that the item lacks weighs as much as the item's average one.
        """
        length = int(self.lengths[item])
        held, total = self.sets[item], float(self.totals[item])
        part = hashes[begin : end + length - 1]
        at = np.minimum(np.searchsorted(self.keys, part), self.keys.size - 1)
        values, weights = part.tolist(), self.weights[at].tolist()
        window: Counter = Counter()
        both, others = 0.0, 0
        top = (0.0, begin)
        for k, value in enumerate(values):
            window[value] += 1
            if window[value] <= held.get(value, 0):
                both += weights[k]
            else:
                others += 1
            if k >= length:
                gone = values[k - length]
                if window[gone] <= held.get(gone, 0):
                    both -= weights[k - length]
                else:
                    others -= 1
                window[gone] -= 1
            score = both / (total + others * total / length)
            if score > top[0]:
                top = (score, begin + max(k - length + 1, 0))
        return top


def _texts_by_shingle(items: DataFrame, size: int) -> DataFrame:
    """Number of distinct texts that hold each shingle; case and white space make no difference."""

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows, _ = _shingles(pa.chunked_array([batch.column("text")]), size)
            found = np.unique(np.stack([rows.astype(np.uint64), hashes]), axis=1)[1]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["shingle"])

    texts = items.select(F.trim(F.regexp_replace(F.translate("text", ascii_uppercase, ascii_lowercase), r"\s+", " ")).alias("text")).distinct()
    return texts.mapInArrow(list_shingles, "shingle long").groupBy("shingle").agg(F.count("*").alias("held"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.75, size: int = 5, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Benchmark items that a document holds, wholly or nearly.

    Returns ``doc_id``, ``item_id``, ``similarity`` and ``start`` (the number of the
    passage's first word) of the best window for each document and item found.
    Both tables keep their texts in ``text_col``.  Case is ignored for the letters A
    to Z.  Texts that are null or have no word match nothing, rows without an id are left
    out, and rows that repeat one are searched each.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).cast("string").alias("text")).dropna()
    passes = max(1, -(-items.count() // PASS_ITEMS))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    found = None
    for k in range(passes):
        part, held = items, _texts_by_shingle(items, size)
        if passes > 1:
            part = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k)
            held = held.join(_texts_by_shingle(part, size).select("shingle"), "shingle", "left_semi")
        known, counts = part.toArrow(), held.toArrow()
        keys = counts["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        index = Index(known["item"].to_numpy(), known["text"], size, keys[order], counts["held"].to_numpy()[order])
        one = _search(rows, index, similarity)
        found = one if found is None else found.unionByName(one)
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best"))
    return best.select("doc_id", "item_id", "best.similarity", (-F.col("best.start")).alias("start"))


def _search(rows: DataFrame, index: Index, similarity: float) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def regions(hits: np.ndarray, reach: int, first: int, last: int) -> Iterator[tuple[int, int]]:
        """Runs of window starts that can hold one of the hits."""
        cuts = np.flatnonzero(np.diff(hits) > reach)
        for a, b in zip(np.r_[0, cuts + 1], np.r_[cuts, hits.size - 1], strict=True):
            for begin in range(max(first, int(hits[a]) - reach + 1), int(hits[b]) + 1, STARTS):
                yield begin, min(begin + STARTS, int(hits[b]) + 1, last)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        reach = int(known.lengths.max(initial=0))
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch, out = whole.slice(at, 512), []
                hashes, texts, bounds = _shingles(pa.chunked_array([batch.column("text")]), known.size)
                hits = np.flatnonzero(member(hashes, known.keys)) if reach else np.zeros(0, np.int64)
                for text in np.unique(texts[hits]).tolist():
                    own = hits[np.searchsorted(hits, bounds[text]) : np.searchsorted(hits, bounds[text + 1])]
                    values = hashes[bounds[text] : bounds[text + 1]]
                    for begin, end in regions(own - bounds[text], reach, 0, values.size):
                        for item in known.near(values[begin : end + reach - 1], similarity).tolist():
                            score, start = known.best(values, begin, end, item)
                            if score >= similarity - 1e-9:
                                out.append((batch.column("id")[text].as_py(), int(known.ids[item]), score, start))
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], ["doc_id", "item_id", "similarity", "start"])

    return rows.mapInArrow(tidy(search), "doc_id long, item_id long, similarity double, start long")
