"""Draw the documents of a corpus that look most like a target, by importance over hashed word runs.

Runs of one to three words fall into buckets by the CRC-32 of their bytes.  A bucket is worth
the log of how much more often it occurs in the target than in the corpus, and a document the
sum over its runs.  Adding Gumbel noise and taking the highest scores draws without replacement
in proportion to importance.

CRCs are worked out for whole matrices: the distinct runs of equal length form a matrix of bytes,
and one step takes the next byte of all of them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.config import new_work_dir
from trendmill.llm.textarrays import LOWER, pieces, row_parts, utf8, word_bounds

BUCKETS, RUN, SEED = 10_000, 3, 42
#: Bytes that part words, once A to Z are lower case: ASCII without letters and digits.
PARTING = np.arange(256) < 128
PARTING[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1)]] = False
#: Words handled at a time, and the longest run that goes into a matrix.
CHUNK, LONGEST, MATRIX = 1 << 17, 200, 1 << 22

_crc = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _crc = np.where(_crc & 1, (_crc >> 1) ^ np.uint32(0xEDB88320), _crc >> 1)
CRC_TABLE = _crc


def crc32(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of spans of ``data``, one matrix of bytes per length."""
    out = np.empty(starts.size, np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, cuts = np.unique(lengths[order], return_index=True)
    for size, own in zip(sizes.tolist(), np.split(order, cuts)[1:], strict=True):
        if size > LONGEST:  # few, and each would need a matrix of its own
            out[own] = [zlib.crc32(data[s : s + size]) for s in starts[own].tolist()]
            continue
        step = max(1, MATRIX // size)
        for part in (own[k : k + step] for k in range(0, own.size, step)):
            crc = np.full(part.size, 0xFFFFFFFF, np.uint32)
            for column in data[starts[part] + np.arange(size)[:, None]]:
                crc = CRC_TABLE[crc.astype(np.uint8) ^ column] ^ (crc >> np.uint32(8))
            out[part] = ~crc
    return out


def _numbered(values: pa.Array) -> np.ndarray:
    """A number for each value, equal for equal values, from 0 without gaps."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def run_buckets(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row of each word, and row and bucket of each run of words, for a column of texts, part by part."""
    data, offsets = utf8(column)
    for begin, end in pieces(offsets):
        part, own = LOWER[data[offsets[begin] : offsets[end]]], offsets[begin : end + 1] - offsets[begin]
        starts, ends = word_bounds(part, own, PARTING)
        rows = np.searchsorted(own, starts, "right") - 1 + begin
        for first in range(0, starts.size, CHUNK):
            last = min(first + CHUNK, starts.size)
            over = min(last + RUN - 1, starts.size)  # runs that start in the chunk may end beyond it
            yield rows[first:last], *_chunk_buckets(part[starts[first] : ends[over - 1]], (ends - starts)[first:over], rows[first:over], last - first)


def _chunk_buckets(data: np.ndarray, lengths: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    letters = data[~PARTING[data]]
    bounds = np.r_[0, np.cumsum(lengths)]
    words = pa.Array.from_buffers(pa.large_binary(), lengths.size, [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    # every word followed by one space, so that a run of words is one span
    spaced = np.full(letters.size + lengths.size, 32, np.uint8)
    spaced[np.arange(letters.size) + np.repeat(np.arange(lengths.size), lengths)] = letters
    at = bounds + np.arange(bounds.size)
    word = number = _numbered(words)
    spans = []
    for size in range(1, RUN + 1):
        if size > 1:  # a run's number is that of the run without its last word, and of that word
            number = _numbered(pa.array((number[:-1] << 32) | word[size - 1 :]))
        begins = np.flatnonzero(rows[size - 1 :] == rows[: rows.size - size + 1])
        begins = begins[begins < count]
        spans.append((begins, number[begins]))
        if number.size < 2:
            break
    out_rows, out = [], []
    for size, (begins, numbers) in enumerate(spans, 1):
        one = np.zeros(int(numbers.max(initial=-1)) + 1, np.int64)
        one[numbers] = begins  # some place where each distinct run stands
        used = np.unique(numbers)
        starts = at[one[used]]
        found = np.zeros(one.size, np.int64)
        found[used] = crc32(spaced, starts, at[one[used] + size] - 1 - starts) % BUCKETS
        out_rows.append(rows[begins])
        out.append(found[numbers])
    return np.concatenate(out_rows), np.concatenate(out)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of all texts (column ``text``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in row_parts(batches, "text"):
            for _, _, buckets in run_buckets(batch.column("text")):
                total += np.bincount(buckets, minlength=BUCKETS)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        out[row[0]] = row[1]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, smoothed by one."""
    every, wanted = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * every / ((s + 1) * wanted) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def _weights(docs: DataFrame, worth: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches, "text"):
            words, runs, weight = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for word_rows, rows, buckets in run_buckets(batch.column("text")):
                words += np.bincount(word_rows, minlength=words.size)
                runs += np.bincount(rows, minlength=runs.size)
                # sums of whole numbers far below 2**53 are exact in doubles
                weight += np.bincount(rows, worth[buckets], minlength=weight.size).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (words, runs, weight))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _ranked(rows: DataFrame, folder: str) -> DataFrame:
    """Number rows from 1 by falling score, then by id, without bringing them together.

    Rows are dealt by score range; a row's number is its place in its range, plus the sizes of the ranges before.
    """
    placed = rows.repartitionByRange(F.desc("score"), F.asc("doc_id")).withColumn("part", F.spark_partition_id())
    placed.write.parquet(f"{folder}/ranges")  # range bounds are sampled anew on each run
    placed = rows.sparkSession.read.schema(placed.schema).parquet(f"{folder}/ranges")
    sizes = placed.groupBy("part").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("score"), F.asc("doc_id")))
    # one row per range
    return placed.withColumn("place", place).join(F.broadcast(sizes.select("part", before.alias("before"))), "part").withColumn("rank", F.col("place") + F.col("before"))


def resample(docs: DataFrame, target: DataFrame, share: str = "0.05", least_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all documents by likeness to the texts of ``target``, and rank the share that is drawn.

    Returns ``doc_id``, ``n_features`` (word runs), ``weight``, ``score`` (weight plus noise that
    depends on the id only) and ``rank``, from 1 for the highest score, ties to the smaller id; it is
    null for documents that aren't drawn.  ``share`` counts documents of ``least_words`` words or
    more, and only they are drawn.  A null text has no words.  A row without an id has no score and
    isn't drawn; rows that repeat an id are separate documents.  Other columns are left out.
    """
    folder = new_work_dir(docs.sparkSession, "resampling")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    worth = gains(bucket_counts(rows), bucket_counts(target.select(F.col(text_col).cast("string").alias("text"))))
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    _weights(rows, worth).withColumn("score", F.col("weight") + noise).write.parquet(f"{folder}/scored")
    scored = docs.sparkSession.read.parquet(f"{folder}/scored")
    fit = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = int(scored.where(fit).count() * Fraction(share))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = _ranked(scored.where(fit), folder).select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return ranked.unionByName(scored.where(~fit).select(*columns, F.lit(None).cast("long").alias("rank")))
