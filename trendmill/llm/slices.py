"""Ask all documents at once which of a slice's hashes also occur elsewhere.

Documents are dealt by id into slices of bounded size.  Each slice sends every
distinct hash once, packed by hash range; the task of a range compares the
slices and answers each with the hashes that another slice holds too (or holds
with a smaller order value).  A hash in a third of all documents so costs one
entry per slice, and no task sees the documents behind it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm.textarrays import member

#: Text bytes of a slice; its arrays take some ten times as much in a task.
SLICE_BYTES = 6 << 20
CLAIMS = "slice long, range long, keys binary, orders binary"
ANSWERS = "slice long, keys binary"
#: Order value of a row without an id: after every other.
LAST = np.iinfo(np.int64).max


def dealt(docs: DataFrame, id_col: str, text_col: str, slice_bytes: int = SLICE_BYTES) -> tuple[DataFrame, int]:
    """Columns ``id``, ``text`` and ``slice`` of the documents, and the number of slices."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / slice_bytes))
    return rows.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(count)).cast("long")), count


def ids(table: pa.Table) -> np.ndarray:
    return table["id"].fill_null(LAST).to_numpy()


def ranges_for(slices: int) -> int:
    """Number of hash ranges, a power of two, for a number of slices."""
    return 1 << max(slices // 2, 1).bit_length()


def shortened(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Hashes without the bits that are not sent: 32 remain below those that name the range.

    More slices make more ranges, so chance matches stay as rare when a corpus grows.
    """
    low = np.uint64(33 - ranges.bit_length())
    return (keys >> low) << low


def claims(slice_id: int, keys: np.ndarray, ranges: int, orders: np.ndarray | None = None) -> pa.Table:
    """Rows that send sorted, distinct hashes to the tasks of their ranges: in full with order values, else shortened ones."""
    bits = ranges.bit_length() - 1
    cuts = np.searchsorted(keys >> np.uint64(64 - bits) if bits else np.zeros(keys.size), np.arange(ranges + 1))
    if orders is None:
        keys = ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
    full = np.flatnonzero(np.diff(cuts)).tolist()

    def cut(x: np.ndarray) -> pa.Array:
        return pa.array([x[cuts[k] : cuts[k + 1]].tobytes() for k in full], pa.binary())

    sent = cut(orders) if orders is not None else pa.nulls(len(full), pa.binary())
    return pa.table({"slice": pa.array([slice_id] * len(full), pa.int64()), "range": pa.array(full, pa.int64()), "keys": cut(keys), "orders": sent})


def held_elsewhere(sent: DataFrame, ranges: int) -> DataFrame:
    """Answer each slice with its hashes that another slice holds too.

    With order values, only those that another slice holds with a smaller one.
    """

    def answer(table: pa.Table) -> pa.Table:
        short = table["orders"].null_count > 0
        keys = [np.frombuffer(x.as_py(), np.uint32 if short else np.uint64) for x in table["keys"]]
        every = np.concatenate(keys)
        if short:
            every.sort()
            found = np.unique(every[1:][every[1:] == every[:-1]])
            bits = ranges.bit_length() - 1
            top = np.uint64((table["range"][0].as_py() << (64 - bits)) if bits else 0)
            hits = [(k[member(k, found)].astype(np.uint64) << np.uint64(32 - bits)) | top for k in keys]
        else:
            orders = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["orders"]])
            by_key = np.argsort(every, kind="stable")
            ranked = every[by_key]
            starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
            least = np.repeat(np.minimum.reduceat(orders[by_key], starts), np.diff(np.r_[starts, every.size]))
            late = np.zeros(every.size, bool)
            late[by_key] = orders[by_key] > least
            hits = [k[x] for k, x in zip(keys, np.split(late, np.cumsum([k.size for k in keys])[:-1]), strict=True)]
        kept = [k for k, x in enumerate(hits) if x.size]
        return pa.table({"slice": table["slice"].take(pa.array(kept, pa.int64())), "keys": pa.array([hits[k].tobytes() for k in kept], pa.binary())})

    return sent.groupBy("range").applyInArrow(answer, ANSWERS)


def answered(table: pa.Table) -> np.ndarray:
    """All hashes a slice was answered, sorted."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_py(), np.uint64) for x in table["keys"])]))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Sorted keys that occur more than once."""
    ranked = np.sort(keys)
    return np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
