"""Nearest neighbours by cosine, in blocks, exact.

Vectors are scaled to length one and rounded to 8-bit integers.  The product of two
blocks of integers gives all cosines of a tile up to a known rounding error, so only pairs
that can still be among a query's nearest are computed again from the original vectors.
Blocks meet in sets, so a block is copied once per set of the other side, not once per block,
and a task keeps only each query's nearest while its tiles go by.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, BLOCK = 512, 1024
#: Blocks of a set: every set of query blocks meets every set of the others once.
SET_BLOCKS = 8


def usable(vector: Column) -> Column:
    """Whether a vector takes part: it has only finite components and not all are zero."""
    value = vector.cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def _packed(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Vectors in blocks of about ``size``, one row per block and dimension, and the number of blocks."""
    count = max(1, -(-rows.count() // size))

    def pack(table: pa.Table) -> pa.Table:
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        return pa.table(
            {
                "dim": pa.array([vectors.shape[1]], pa.int32()),
                "block": table["block"][:1],
                "ids": pa.array([table["id"].to_numpy().tobytes()], pa.binary()),
                "vectors": pa.array([vectors.tobytes()], pa.binary()),
            }
        )

    blocks = rows.withColumns({"dim": F.size("vector"), "block": F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")})
    return blocks.groupBy("dim", "block").applyInArrow(pack, "dim int, block int, ids binary, vectors binary"), count


def _unpacked(blocks: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of each block."""
    for dim, ids, vectors in zip(blocks["dim"], blocks["ids"], blocks["vectors"], strict=True):
        yield np.frombuffer(ids.as_py(), np.int64), np.frombuffer(vectors.as_py()).reshape(-1, dim.as_py())


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers of the unit vectors, their scales, the length of what rounding lost, and the norms."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest  # so that squares neither overflow nor vanish
    unit = scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    lost = np.sqrt(((unit - codes * scale) ** 2).sum(axis=1))
    return codes, scale[:, 0], lost, unit


def _tile(queries: tuple, block: tuple, own: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray) -> Iterator[tuple[int, float, int]]:
    """Pairs of a tile that may be among the ``k`` nearest: query's place, cosine, id."""
    (q, q_scale, q_lost, q_unit), (c, c_scale, c_lost, c_unit) = queries, block
    # integer sums below 2**24 are exact in single precision, which has fast products
    kind = np.float32 if q.shape[1] * 127 * 127 < 1 << 24 else np.float64
    about = (q.astype(kind) @ c.astype(kind).T) * np.outer(q_scale, c_scale)
    # |uv - u'v'| <= |u - u'||v| + |u'||v - v'|, and |u'| <= 1 + |u - u'|
    error = q_lost[:, None] + (1 + q_lost[:, None]) * c_lost + 1e-6
    low = about - error
    same = own[:, None] == ids
    low[same] = -np.inf
    if ids.size > k:
        floor = np.maximum(floor, np.partition(low, ids.size - k, axis=1)[:, ids.size - k])
    row, column = np.nonzero((about + error >= floor[:, None]) & ~same)
    for begin in range(0, row.size, 1 << 16):
        r, s = row[begin : begin + (1 << 16)], column[begin : begin + (1 << 16)]
        yield from zip(r.tolist(), (q_unit[r] * c_unit[s]).sum(axis=1).tolist(), ids[s].tolist(), strict=True)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each row of ``queries``, by largest cosine.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``.
    A row with the query's own id is no neighbour; ties go to the smaller id.
    Vectors that are null, zero or not finite take no part, nor do rows without an id,
    and only vectors of one length are compared.  Other columns are left out.
    """

    def read(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector")))

    # of equal vectors only the smallest ids can be among the nearest, and one may be the query's own
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = read(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    asked, query_count = _packed(read(queries).distinct(), QUERY_BLOCK)
    held, count = _packed(distinct, BLOCK)

    def dealt(blocks: DataFrame, own: str, other: str, others: int) -> DataFrame:
        """Each block in its set, once for every set of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit((others - 1) // SET_BLOCKS)))
        return blocks.withColumn(own, F.floor(F.col("block") / SET_BLOCKS).cast("int")).withColumn(other, every)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        blocks = [(ids, _quantised(vectors)) for ids, vectors in _unpacked(held)]
        rows: list[tuple[int, float, int]] = []
        for own, vectors in _unpacked(asked):
            q = _quantised(vectors)
            heaps: list[list[tuple[float, int]]] = [[] for _ in range(own.size)]
            for ids, c in blocks:
                floor = np.array([-h[-1][0] - 1e-9 if len(h) == k else -np.inf for h in heaps])
                fresh: dict[int, list[tuple[float, int]]] = {}
                for row, score, i in _tile(q, c, own, ids, k, floor):
                    fresh.setdefault(row, []).append((-score, i))
                for row, pairs in fresh.items():
                    heaps[row] = heapq.nsmallest(k, heapq.merge(heaps[row], sorted(pairs)))
            rows += [(query, -minus, i) for query, heap in zip(own.tolist(), heaps, strict=True) for minus, i in heap]
        kinds = {"query_id": pa.int64(), "score": pa.float64(), id_col: pa.int64()}
        return pa.table({name: pa.array([r[n] for r in rows], kind) for n, (name, kind) in enumerate(kinds.items())})

    # sets meet by a shuffle on both sides; a join might send all copies of the queries through the driver
    meet = ["dim", "query_set", "held_set"]
    asked = dealt(asked, "query_set", "held_set", count).groupBy(*meet)
    held = dealt(held, "held_set", "query_set", query_count).groupBy(*meet)
    found = asked.cogroup(held).applyInArrow(search, f"query_id long, score double, `{id_col}` long")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
