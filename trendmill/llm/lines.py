"""Remove blocks of lines that a document shares with an earlier one, by pairwise alignment.

Runs of lines that are just long enough to be removed find the documents to compare: each
run that is in several documents points to the first that has it, so a document is aligned
with a few others for each of its lines at most, however many copies there are.  The alignment
is a patience diff: lines that occur once in both documents, in the longest common order, are
its anchors.  A diff keeps to one order and pairs each line once, so shared runs that it
leaves, as they were moved or stand there repeatedly, are matched by themselves.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trendmill.llm.textarrays import mix, spans, tidy

#: Documents that one task compares with the same earlier one; more of them are dealt into parts.
PARTNERS = 1 << 10
#: Last characters of lines in which the expression ``\s+$`` can find something.
_LINE_ENDS = " \t\n\x0b\f\r\x85\u2028\u2029"


def split_lines(text: Column) -> Column:
    """Lines of a text; a null text has none."""
    return F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))


def trimmed(line: Column) -> Column:
    """A line without white space at its end and spaces at its start; most lines have none and cost no search."""
    return F.trim(F.when(F.right(line, F.lit(1)).isin(*_LINE_ENDS), F.regexp_replace(line, r"\s+$", "")).otherwise(line))


def dealt(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs with the ``part`` they are compared in, and the parts of each document that has several.

    A line in many documents leads all of them to the first that has it, so the
    documents to compare with that one grow with the corpus; no task gets them all.
    """
    parts = pairs.groupBy("first").agg(F.ceil(F.count("*") / PARTNERS).cast("int").alias("parts")).where("parts > 1")
    part = F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(0)).cast("int")
    # at most one row for every PARTNERS pairs
    return pairs.join(F.broadcast(parts), "first", "left").select("id", "first", part.alias("part")), parts


def _once(lines: list[int], begin: int, end: int) -> dict[int, int]:
    counts = Counter(lines[begin:end])
    return {lines[k]: k for k in range(begin, end) if counts[lines[k]] == 1}


def align(old: list[int], new: list[int]) -> list[tuple[int, int]]:
    """Places of equal lines in two texts, in order in both, by patience diff."""
    out: list[tuple[int, int]] = []
    todo = [(0, len(old), 0, len(new))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and old[a] == new[b]:
            out.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and old[a_end - 1] == new[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        ours, theirs = _once(old, a, a_end), _once(new, b, b_end)
        # longest run of lines unique in both that ascends in both, by piles
        tops: list[int] = []
        piles: list[tuple[int, int]] = []
        back: dict[tuple[int, int], tuple[int, int] | None] = {}
        for line, place in theirs.items():
            if line in ours:
                pile = bisect_left(tops, ours[line])
                pair = (ours[line], place)
                back[pair] = piles[pile - 1] if pile else None
                tops[pile : pile + 1], piles[pile : pile + 1] = [pair[0]], [pair]
        pair = piles[-1] if piles else None
        while pair:
            todo.append((pair[0] + 1, a_end, pair[1] + 1, b_end))
            out.append(pair)
            a_end, b_end = pair
            pair = back[pair]
        if piles:
            todo.append((a, a_end, b, b_end))
    return sorted(out)


def common_blocks(old: list[int], new: list[int], sizes: list[int], least: int) -> list[int]:
    """Places in ``new`` of aligned runs of lines that have at least ``least`` characters."""
    out: list[int] = []
    run: list[int] = []
    last = (-2, -2)
    for pair in [*align(old, new), (-9, -9)]:
        if pair != (last[0] + 1, last[1] + 1):
            if sum(sizes[k] for k in run) >= least:
                out += run
            run = []
        run.append(pair[1])
        last = pair
    return out


def shortest_runs(hashes: pa.ListArray, sizes: pa.ListArray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text, first line and end of the shortest runs of ``least`` characters from each line on and up to each line.

    Together they cover every longer run.  Lines are numbered through all texts.
    """
    counts = np.diff(hashes.offsets.to_numpy())
    bounds = np.r_[0, np.cumsum(counts)]
    rows = np.repeat(np.arange(counts.size), counts)
    values = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    total = np.r_[0, np.cumsum(sizes.flatten().to_numpy(zero_copy_only=False), dtype=np.int64)]
    places = np.arange(values.size)
    ends = np.searchsorted(total, total[:-1] + least)
    starts = np.searchsorted(total, total[1:] - least, "right") - 1
    on, up = ends <= bounds[rows + 1], starts >= bounds[rows]
    row, start, end = np.r_[rows[on], rows[up]], np.r_[places[on], starts[up]], np.r_[ends[on], places[up] + 1]
    return spans(values, start, end), row, start, end


@F.arrow_udf(StringType())
def without_lines(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Texts without the lines at the given places; null texts stay null."""
    out = []
    for text, gone in zip(texts, places, strict=True):
        own = text.as_py()
        if own is not None:
            removed = set(gone.as_py())
            own = "\n".join(line for k, line in enumerate(own.split("\n")) if k not in removed)
        out.append(own)
    return pa.array(out, pa.string())


def remove_shared_lines(docs: DataFrame, least: int = 30, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without blocks of lines aligned with an earlier document's.

    Earlier means a smaller id; all documents are compared as they came.  Adds
    ``n_lines`` and ``n_removed`` (columns of these names are replaced) and keeps
    all others.  Lines are equal if they are after trimming white space; a block
    with fewer than ``least`` characters stays.  A null text has no lines and stays null; rows without an id and rows
    that repeat one stay whole, as it isn't clear which is the earlier.
    """
    docs = docs.drop("n_lines", "n_removed")
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), split_lines(F.col(text_col).cast("string")).alias("lines"))
    clean = texts.select("id", F.transform("lines", trimmed).alias("lines"))
    hashed = clean.select("id", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"), F.transform("lines", F.length).alias("sizes"))

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, _, _ = shortest_runs(batch.column("hashes"), batch.column("sizes"), least)
            found = np.unique(np.stack([rows.astype(np.uint64), keys]), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(found[0].view(np.int64))), pa.array(found[1].view(np.int64))], ["id", "run"])

    runs = hashed.mapInArrow(tidy(list_runs), "id long, run long")
    firsts = runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last").drop("last")
    pairs = runs.join(firsts, "run").where("id != first").select("id", "first").distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new, sizes, old, old_sizes = (batch.column(n) for n in ("hashes", "sizes", "old", "old_sizes"))
            keys, rows, starts, ends = shortest_runs(new, sizes, least)
            held, held_rows, _, _ = shortest_runs(old, old_sizes, least)
            both = np.isin(keys ^ mix(rows.astype(np.uint64)), held ^ mix(held_rows.astype(np.uint64)))
            edges = np.bincount(starts[both], minlength=len(sizes.flatten()) + 1) - np.bincount(ends[both], minlength=len(sizes.flatten()) + 1)
            shared, begin, found = np.cumsum(edges) > 0, 0, []
            for ours, theirs, size in zip(new.to_pylist(), old.to_pylist(), sizes.to_pylist(), strict=True):
                left = np.flatnonzero(shared[begin : begin + len(ours)]).tolist()
                found.append(sorted({*common_blocks(theirs, ours, size, least), *left}))
                begin += len(ours)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int32()))], ["id", "places"])

    # a repeated id has no text of its own to align
    single = hashed.groupBy("id").agg(F.count("*").alias("rows"), F.first("hashes").alias("hashes"), F.first("sizes").alias("sizes")).where("rows = 1").drop("rows")
    pairs, parts = dealt(pairs)
    part = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
    earlier = single.select(F.col("id").alias("first"), F.col("hashes").alias("old"), F.col("sizes").alias("old_sizes"))
    earlier = earlier.join(F.broadcast(parts), "first", "left").select("first", "old", "old_sizes", part)
    both = pairs.join(single, "id").join(earlier, ["first", "part"]).drop("first", "part")
    removed = both.mapInArrow(tidy(compare), "id long, places array<int>").groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("__places"))
    joined = docs.join(removed.withColumnRenamed("id", "__removed_from"), F.col(id_col).cast("long") == F.col("__removed_from"), "left")
    text, gone = F.col(text_col).cast("string"), F.col("__places")
    n_removed = F.coalesce(F.size(gone), F.lit(0))
    kept = without_lines(F.when(n_removed > 0, text), gone)
    return joined.select(
        *(F.when(n_removed > 0, kept).otherwise(F.col(c)).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns),
        F.size(split_lines(text)).cast("long").alias("n_lines"),
        n_removed.cast("long").alias("n_removed"),
    )
