"""Near-duplicate documents by the Jaccard similarity of their word shingles, exact.

A document's shingles are hashed into the words of a parity sketch: a shingle toggles a
random pattern in one sketch word, so what two documents share cancels and the number
of words that differ is at most their symmetric difference.  Similar documents of a size
band therefore share most sketch words.  By the pigeonhole principle it is enough to
compare each document's rarest ones, one more than can differ, and only words that
occur twice in the corpus leave their documents.

Documents that share a sketch word are candidates.  First each is checked against the
one it shares most words with and was there before it; then, as long as a word is shared by
documents of different groups, the parity bits rule out most pairs of them and the shingle sets
decide the rest.  So a group of copies costs one check per copy, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.config import new_work_dir
from trendmill.llm.slices import CLAIMS, answered, claims, dealt, held_elsewhere, ranges_for, repeated, shortened
from trendmill.llm.textarrays import give_back, hashed_words, member, mix, pieces, row_parts, utf8

#: Bits of a shingle's hash and of a sketch word's key; texts are handled 2**ROW_BITS at a time.
HASH_BITS, KEY_BITS, ROW_BITS = 46, 40, 18
#: Documents with fewer shingles than 2**SINGLE_BAND keep every shingle in a sketch word of its own.
SINGLE_BAND = 5
#: How often sketch words occur is counted in slots, one for about this many bytes of text.  So a slot has as many other
#: words in it whatever the corpus, and a word that stands out from them is common in few documents.
SLOT_TEXT = 256
#: Least and most slots, as powers of two; slots travel in parts of the least number.  Most: 16 MB for all tasks.
SLOT_BITS, MOST_SLOT_BITS = 16, 24
MIN_BITS = 9
#: Texts to compare are found again by a bitmap over this many slots of their ids: 1 MB.
ID_SLOTS = 1 << 23
#: Documents of one sketch word that are compared with each other in one array.
SMALL_GROUP, PAIRS = 48, 1 << 17
#: A sketch word of more documents is split: every two blocks of them make a group of their own.
BLOCK = 1 << 10
#: Bytes of the candidates that a task compares at a time, and of the texts whose shingles it makes at a time.
GROUP_BYTES, PART_BYTES = 4 << 20, 1 << 20
#: Smallest sketch words that a document carries along, so that only the first one that two documents share pairs them.
LEAST_WORDS = 12
#: Text bytes of a slice: two thirds of the usual size, as shingles and sketch words are held together.
SLICE_BYTES = 4 << 20
DESCRIBED = "id long, n_shingles long, digest binary, keys array<long>, parity binary"


def shingle_sets(column: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted by text and hash, and where each text's set starts.

    A text with fewer than ``size`` words has its whole sequence as one shingle.
    """
    words = hashed_words(column, lower=True)
    counts = np.diff(np.r_[words.firsts, words.hashes.size])
    hashes, at = words.windows(size)
    found = [(words.rows[at].astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS))]
    for short in range(1, size):
        hashes, at = words.windows(short)
        whole = counts[words.rows[at]] == short
        hashes = mix(hashes[whole] + np.uint64(short)) >> np.uint64(64 - HASH_BITS)
        found.append((words.rows[at[whole]].astype(np.uint64) << np.uint64(HASH_BITS)) | hashes)
    every = np.sort(np.concatenate(found))
    every = every[np.append(True, every[1:] != every[:-1])[: every.size]]
    rows = (every >> np.uint64(HASH_BITS)).astype(np.int64)
    return every & np.uint64((1 << HASH_BITS) - 1), np.searchsorted(rows, np.arange(len(column) + 1))


class Sketcher:
    """Sketch words of the texts of a column, for a least similarity."""

    def __init__(self, size: int, similarity: Fraction):
        self.size, self.similarity = size, similarity

    def words(self, shingles: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Text and key of every sketch word that is not empty, for each text's own size band and for the next.

        A text near the end of its size band also joins the next band, so any two similar texts share one.
        """
        counts = np.diff(bounds)
        band = np.frexp(counts)[1] - 1
        out = []
        owner = np.repeat(np.arange(counts.size), counts)
        share = self.similarity
        upper = counts * share.denominator >= (np.int64(1) << np.maximum(band + 1, 0)) * share.numerator
        for step, use in ((0, counts > 0), (1, (counts > 0) & upper)):
            mine = use[owner]
            own, values = owner[mine], shingles[mine]
            label = band[own] + step
            shift = np.where(label < SINGLE_BAND, 0, np.maximum(HASH_BITS - 1 - label, 0)).astype(np.uint64)
            place = values >> shift
            starts = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (own[1:] != own[:-1]))[: own.size])
            word = np.bitwise_xor.reduceat(mix(values + np.uint64(1)), starts) if own.size else values
            out.append((own[starts], mix(word + label[starts].astype(np.uint64)) >> np.uint64(64 - KEY_BITS)))
        return out

    def rarest(self, column: pa.ChunkedArray, commonness: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Shingles, their bounds, and text and key of each text's rarest sketch words, one more than can differ."""
        shingles, bounds = shingle_sets(column, self.size)
        sizes = np.diff(bounds)
        differ = sizes * (self.similarity.denominator - self.similarity.numerator) // self.similarity.numerator
        out_rows, out_keys = [], []
        for rows, keys in self.words(shingles, bounds):
            common = commonness[slots_of(keys, commonness.size)].astype(np.uint64)
            order = np.sort((rows.astype(np.uint64) << np.uint64(KEY_BITS + 6)) | (common << np.uint64(KEY_BITS)) | keys)
            own = (order >> np.uint64(KEY_BITS + 6)).astype(np.int64)
            nth = np.arange(own.size) - np.searchsorted(own, own)
            use = nth <= differ[own]
            out_rows.append(own[use])
            out_keys.append(order[use] & np.uint64((1 << KEY_BITS) - 1))
        return shingles, bounds, np.concatenate(out_rows), np.concatenate(out_keys)


def slots_of(keys: np.ndarray, slots: int) -> np.ndarray:
    """The slot, of a power of two, that each sketch word is counted in."""
    return (keys >> np.uint64(KEY_BITS + 1 - slots.bit_length())).astype(np.int64)


def parity(shingles: np.ndarray) -> bytes:
    """Parity bits of a set: twice as many as it has shingles, to a power of two."""
    bits = max(MIN_BITS, int(2 * shingles.size - 1).bit_length())
    odd = np.bincount((mix(shingles) >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def fold(bits: np.ndarray, size: int) -> np.ndarray:
    """Parity bits, packed, brought down to ``size`` bytes: neighbouring bits are added."""
    while bits.shape[-1] > size:
        both = np.unpackbits(bits, axis=-1)
        bits = np.packbits(both[..., ::2] ^ both[..., 1::2], axis=-1)
    return bits


def _parts(table: pa.Table) -> Iterator[pa.Table]:
    for begin, end in pieces(utf8(table["text"])[1], PART_BYTES):
        for first in range(begin, end, 1 << ROW_BITS):
            yield table.slice(first, min(end - first, 1 << ROW_BITS))


def _stored(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them again."""
    rows.write.parquet(f"{folder}/{name}")
    return rows.sparkSession.read.parquet(f"{folder}/{name}")


def _commonness(rows: DataFrame, sketcher: Sketcher, text_bytes: int) -> np.ndarray:
    """How common the sketch words of each slot are over all documents, as the binary exponent of their number."""
    slots = 1 << min(max(SLOT_BITS, (text_bytes // SLOT_TEXT).bit_length()), MOST_SLOT_BITS)
    parts = slots >> SLOT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.uint32)
        for batch in row_parts(batches, "text"):
            for part in _parts(pa.Table.from_batches([batch])):
                for _, keys in sketcher.words(*shingle_sets(part["text"], sketcher.size)):
                    np.add.at(total, slots_of(keys, slots), np.uint32(1))
            give_back()
        for k, own in enumerate(np.split(total, parts)):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), pa.array([own.tobytes()], pa.binary())], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_py(), np.uint32)
        return pa.table({"part": table["part"][:1], "counts": pa.array([np.frexp(total)[1].astype(np.uint8).tobytes()], pa.binary())})

    kind = "part long, counts binary"
    found = rows.select("text").mapInArrow(count, kind).groupBy("part").applyInArrow(add, kind).collect()
    return np.concatenate([np.frombuffer(r["counts"], np.uint8) for r in sorted(found)]) if found else np.zeros(slots, np.uint8)


def _sets(rows: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Shingle sets of the documents in pairs, read from their texts."""
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS)) + 1
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).withColumn("slot", slot)
    maps = ids.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    wanted = np.zeros(ID_SLOTS // 8, np.uint8)
    for row in maps:
        begin = (row["bucket"] - 1) * len(row["bits"])
        wanted[begin : begin + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches, "text"):
            place = batch.column("slot").to_numpy() - 1
            found = batch.filter(pa.array((shared.value[place >> 3] >> (place & 7)) & 1 == 1))
            for part in _parts(pa.Table.from_batches([found])):
                shingles, bounds = shingle_sets(part["text"], size)
                sets = [shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([part["id"].combine_chunks(), pa.array(sets[: part.num_rows], pa.binary())], ["id", "shingles"])
            give_back()

    return rows.where("id is not null").select("id", "text", slot.alias("slot")).mapInArrow(read, "id long, shingles binary").dropDuplicates(["id"])


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Pairs ``a``, ``b`` whose shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("first"), batch.column("second"), strict=True):
                one, two = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
                both = int(np.count_nonzero(member(one, two)))
                linked.append(both * similarity.denominator >= (one.size + two.size - both) * similarity.numerator)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
            give_back()

    one, two = (sets.select(F.col("id").alias(i), F.col("shingles").alias(s)) for i, s in (("a", "first"), ("b", "second")))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "first", "second").mapInArrow(compare, "a long, b long")


class Candidates:
    """Documents that share sketch words, with what is needed to rule out pairs."""

    def __init__(self, table: pa.Table, similarity: Fraction):
        names = ("group", "block", "across", "key", "id", "root", "n_shingles")
        self.group, self.block, self.across, self.key, self.id, self.root, self.size = (table[n].to_numpy() for n in names)
        self.parity = table["parity"].to_pylist()
        self.up, self.low = similarity.denominator - similarity.numerator, similarity.denominator + similarity.numerator
        lengths = np.array([len(x) for x in self.parity])
        self.short = np.zeros((lengths.size, (1 << MIN_BITS) // 8), np.uint8)
        for n in np.unique(lengths):
            own = np.flatnonzero(lengths == n)
            bits = np.frombuffer(b"".join([self.parity[k] for k in own]), np.uint8).reshape(-1, n)
            self.short[own] = fold(bits, self.short.shape[1])
        self.words = self.short.view(np.uint64)
        self.least = np.full((lengths.size, LEAST_WORDS), np.iinfo(np.int64).max)
        sizes = table["least"].combine_chunks().value_lengths().to_numpy()
        self.least[np.arange(LEAST_WORDS) < sizes[:, None]] = table["least"].combine_chunks().flatten().to_numpy()

    def paired_before(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Which pairs of rows also share a smaller sketch word, which pairs them already.

        The smallest word that two documents share is never left out for another with the same documents.
        """
        out, open_pairs = np.zeros(one.size, bool), np.arange(one.size)
        for k in range(LEAST_WORDS):
            word = self.least[one[open_pairs], k]
            smaller = word < self.key[one[open_pairs]]
            open_pairs, word = open_pairs[smaller], word[smaller]
            if not open_pairs.size:
                break
            shared = (self.least[two[open_pairs]] == word[:, None]).any(axis=1)
            out[open_pairs[shared]] = True
            open_pairs = open_pairs[~shared]
        return out

    def possible(self, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of pairs of rows, those in different groups, not paired before, whose parity bits differ little enough, and by how much."""
        use = self.root[one] != self.root[two]
        one, two = one[use], two[use]
        sizes = self.size[one], self.size[two]  # sets differ at least by the difference of their sizes
        use = np.abs(sizes[0] - sizes[1]) * self.low <= (sizes[0] + sizes[1]) * self.up
        use &= ~self.across[one] | (self.block[one] != self.block[two])  # each block is also compared with itself, once
        one, two = one[use], two[use]
        apart = np.bitwise_count(self.words[one] ^ self.words[two]).sum(axis=1, dtype=np.int64)
        use = apart * self.low <= (self.size[one] + self.size[two]) * self.up
        one, two, apart = one[use], two[use], apart[use]
        use = ~self.paired_before(one, two)
        one, two, apart = one[use], two[use], apart[use]
        for k in range(one.size):  # large sets have more bits
            x, y = self.parity[one[k]], self.parity[two[k]]
            size = min(len(x), len(y))
            if size > self.short.shape[1]:
                x, y = (fold(np.frombuffer(v, np.uint8), size) for v in (x, y))
                apart[k] = int(np.bitwise_count(x ^ y).sum())
        use = apart * self.low <= (self.size[one] + self.size[two]) * self.up
        return one[use], two[use], apart[use]

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """All possible pairs among the documents of each sketch word."""
        starts = np.flatnonzero(np.append(True, self.group[1:] != self.group[:-1])[: self.group.size])
        sizes = np.diff(np.append(starts, self.group.size))
        for n in np.unique(sizes[(sizes > 1) & (sizes <= SMALL_GROUP)]):
            rows = starts[sizes == n]
            i, j = np.triu_indices(n, 1)
            for begin in range(0, rows.size, max(1, PAIRS // i.size)):
                part = rows[begin : begin + max(1, PAIRS // i.size), None]
                yield self.possible((part + i).ravel(), (part + j).ravel())
        for start, n in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
            for k in range(start, start + n - 1):
                rest = np.arange(k + 1, start + n)
                rest = rest[self.root[rest] != self.root[k]]
                if rest.size:
                    yield self.possible(np.full(rest.size, k), rest)


def _crossing(shared: DataFrame, size: int, similarity: Fraction, every: bool) -> DataFrame:
    """Pairs of different groups among the documents of each sketch word that their parity bits don't rule out.

    Unless ``every``, only the closest pair of a document and another group; for the rest there is
    one row with ``b`` null and the document and the group's root in ``a`` and ``root``.
    """

    def pairs_of(table: pa.Table) -> tuple[set[tuple], set[tuple]]:
        rows = Candidates(table, similarity)
        closest: dict[tuple[int, int], tuple[int, int, int]] = {}
        pairs: set[tuple] = set()
        left: set[tuple] = set()
        for one, two, apart in rows.pairs():
            columns = (rows.id[one], rows.id[two], rows.root[two], apart)
            for a, b, root, distance in zip(*(c.tolist() for c in columns), strict=True):
                pair = (min(a, b), max(a, b))
                if every:
                    pairs.add((*pair, None))
                    continue
                best = closest.setdefault((a, root), (distance, *pair))
                if best[1:] != pair:
                    left.add((a, None, root))
                    closest[a, root] = min(best, (distance, *pair))
        return pairs | {(a, b, None) for _, a, b in closest.values()}, left

    def search(table: pa.Table) -> pa.Table:
        give_back()
        found = list(set().union(*pairs_of(table.sort_by([("group", "ascending"), ("id", "ascending")]))))
        return pa.table({name: pa.array([r[k] for r in found], pa.int64()) for k, name in enumerate(("a", "b", "root"))})

    # grouping, unlike a repartition, obliges Spark to bring all documents of a sketch word together
    return _grouped(shared, size).groupBy("bucket").applyInArrow(search, "a long, b long, root long").distinct()


def _together(placed: DataFrame, mixed: DataFrame) -> DataFrame:
    """Documents of the sketch words in ``mixed``, where words with nearly the same documents become one.

    Near copies share many words, and each word would compare them all again.  So the words with the
    same first document (``lead``) are taken together, under the smallest of them, unless that makes more
    pairs than the words have one by one.  No pair is lost: all documents of a word stay together.
    """
    rows = placed.join(mixed, "key")
    apart = mixed.groupBy("lead").agg(F.sum(F.col("n") * F.col("n")).alias("pairs"), F.min("key").alias("first"))
    joint = rows.select("lead", "id").distinct().groupBy("lead").agg(F.count("*").alias("docs"))
    joint = joint.join(apart, "lead").where(F.col("docs") * F.col("docs") <= F.col("pairs")).select("lead", "first", "docs")
    key, n = F.coalesce("first", "key").alias("key"), F.coalesce("docs", "n").alias("n")
    return rows.join(joint, "lead", "left").select(key, "id", "root", "width", n).distinct()


def _grouped(shared: DataFrame, size: int) -> DataFrame:
    """Rows of sketch words with the group they are compared in, dealt into buckets; ``size`` is their bytes together.

    A word of up to ``BLOCK`` documents is one group.  The documents of a more common one are dealt
    into blocks, and every two blocks make a group, so that no task gets all of them.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("id", "key"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    rows = shared.select("key", "id", "root", "n_shingles", "parity", "least", "n", block.alias("block")).select("*", other.alias("other"))
    ends = F.least("block", "other"), F.greatest("block", "other")
    rows = rows.withColumns({"group": F.xxhash64("key", *ends), "across": F.col("block") != F.col("other")})
    return rows.withColumn("bucket", F.pmod("group", F.lit(size // GROUP_BYTES + 1))).drop("n", "other")


def _joined(roots: DataFrame | None, links: DataFrame, folder: str, name: str) -> DataFrame:
    """Roots of all documents that some link changes: ``id`` and the smallest id of its group.

    Each round hangs every root below the smallest root it is linked with, then
    shortens the paths; links inside a group drop out.
    """
    step = 0
    while True:
        edges = links
        for end in ("a", "b"):
            if roots is not None:
                edges = edges.join(roots.select(F.col("id").alias(end), F.col("root").alias("top")), end, "left").withColumn(end, F.coalesce("top", end)).drop("top")
        edges = edges.where(F.col("a") != F.col("b"))
        hung = edges.groupBy(F.greatest("a", "b").alias("id")).agg(F.min(F.least("a", "b")).alias("root"))
        hung = _stored(hung, folder, f"{name}-{step}-hung")
        if hung.isEmpty():
            return roots if roots is not None else hung
        jumps = 0
        while True:  # until every path has one step
            further = hung.select(F.col("id").alias("root"), F.col("root").alias("top"))
            longer = hung.join(further, "root", "left").select("id", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved"))
            longer = _stored(longer, folder, f"{name}-{step}-path-{jumps}")
            hung, jumps = longer.select("id", "root"), jumps + 1
            if longer.where("moved").isEmpty():
                break
        if roots is not None:
            further = hung.select(F.col("id").alias("root"), F.col("root").alias("top"))
            old = roots.join(further, "root", "left").select("id", F.coalesce("top", "root").alias("root"))
            hung = old.unionByName(hung.join(roots, "id", "left_anti"))
        roots = _stored(hung, folder, f"{name}-{step}-roots")
        step += 1


def group_similar(
    docs: DataFrame, size: int = 5, similarity: str = "0.75", id_col: str = "doc_id", text_col: str = "text", slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Groups of documents linked by shingle sets of at least the given Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that can be
    reached by links.  A text with fewer than ``size`` words has its whole sequence as one
    shingle; one that is null or has no word is linked with nothing.  A row without an id
    keeps none and is linked with nothing; rows that repeat an id share its group.
    Other columns are left out.  ``similarity`` is a decimal from 0.5 to 1.
    """
    share = Fraction(similarity)
    if not Fraction(1, 2) <= share <= 1:
        raise ValueError("similarity must be between 0.5 and 1")
    folder = new_work_dir(docs.sparkSession, "similar")
    rows, slices = dealt(docs, id_col, text_col, slice_bytes)
    ranges, sketcher = ranges_for(slices), Sketcher(size, share)
    by_slice = rows.groupBy("slice")
    common = docs.sparkSession.sparkContext.broadcast(_commonness(rows, sketcher, slices * slice_bytes))
    up = np.uint64(64 - KEY_BITS)

    def send_keys(table: pa.Table) -> pa.Table:
        give_back()
        keys = [np.zeros(0, np.uint64), *(sketcher.rarest(part["text"], common.value)[3] for part in _parts(table))]
        sent = np.sort(shortened(np.concatenate(keys) << up, ranges))
        return claims(table["slice"][0].as_py(), sent[np.append(True, sent[1:] != sent[:-1])[: sent.size]], ranges)

    def describe(table: pa.Table, answers: pa.Table) -> pa.Table:
        give_back()
        found = answered(answers)
        parts = [(part, *sketcher.rarest(part["text"], common.value)) for part in _parts(table)]
        own = repeated(np.concatenate([np.zeros(0, np.uint64), *(p[4] for p in parts)]))
        out: dict[str, list] = {"n_shingles": [], "digest": [], "keys": [], "parity": []}
        for part, shingles, bounds, texts, keys in parts:
            use = member(shortened(keys << up, ranges), found) | member(keys, own)
            texts, keys = texts[use], keys[use].astype(np.int64)
            by_text = np.argsort(texts, kind="stable")
            cuts = np.searchsorted(texts[by_text], np.arange(part.num_rows + 1))
            keys = keys[by_text]
            for k in range(part.num_rows):
                mine, words = shingles[bounds[k] : bounds[k + 1]], keys[cuts[k] : cuts[k + 1]]
                sums = (mix(mine).sum(dtype=np.uint64), mix(mine ^ np.uint64(1 << 60)).sum(dtype=np.uint64), np.uint64(mine.size))
                out["n_shingles"].append(mine.size)
                out["digest"].append(np.array(sums, np.uint64).tobytes() if mine.size else None)
                out["keys"].append(words)
                out["parity"].append(parity(mine) if words.size else None)
        types = {"n_shingles": pa.int64(), "keys": pa.list_(pa.int64())}
        return pa.table({"id": table["id"], **{n: pa.array(v, types.get(n, pa.binary())) for n, v in out.items()}})

    shared = held_elsewhere(by_slice.applyInArrow(send_keys, CLAIMS), ranges)
    found = _stored(by_slice.cogroup(shared.groupBy("slice")).applyInArrow(describe, DESCRIBED), folder, "described")

    # one document stands for all with the same set
    known = found.where(F.col("id").isNotNull() & F.col("digest").isNotNull())
    firsts = _stored(known.groupBy("digest").agg(F.min("id").alias("first")), folder, "firsts")
    sets = found.where(F.size("keys") > 0).join(firsts.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    width = F.octet_length("parity") + 8 * LEAST_WORDS + 64
    words = _stored(sets.select("id", width.alias("width"), F.explode(F.array_distinct("keys")).alias("key")), folder, "words")
    leads = words.groupBy("key").agg(F.min("id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    partners = words.join(leads, "key").where("id != lead").groupBy("id", "lead").count()
    best = partners.groupBy("id").agg(F.max_by("lead", F.struct("count", -F.col("lead"))).alias("lead"))
    bits = sets.select("id", "n_shingles", "parity", F.slice(F.array_sort(F.array_distinct("keys")), 1, LEAST_WORDS).alias("least"))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        return _stored(_verified(pairs, _sets(rows, pairs, size), share), folder, name)

    # each document and its best partner, as far as their parity bits allow
    best = best.select("id", F.explode(F.array(F.struct(F.col("id").alias("doc")), F.struct(F.col("lead").alias("doc")))).alias("one"), "lead")
    best = best.select(F.col("id").alias("key"), F.col("one.doc").alias("id")).join(bits, "id").withColumn("root", F.col("id"))
    best = best.withColumn("least", F.array().cast("array<long>"))  # the keys are no sketch words here
    total = sets.agg(2 * F.sum(width)).first()[0] or 0
    pairs = _stored(_crossing(best.withColumn("n", F.lit(2)), total, share, True).select("a", "b"), folder, "pairs-0")
    roots = _joined(None, linked(pairs, "links-0"), folder, "groups-0")

    # sketch words that join different groups; of those with the same documents one is enough
    number, every = 1, False
    while True:
        placed = words.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        members = F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members")
        sums = members, F.count("*").alias("n"), F.min("id").alias("lead")
        mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), *sums)
        mixed = mixed.where("low != high").groupBy("members", "n").agg(F.min(F.struct("key", "lead")).alias("one"))
        mixed = _stored(mixed.select("one.key", "one.lead", "n"), folder, f"mixed-{number}")
        shared = _stored(_together(placed, mixed), folder, f"shared-{number}")
        total = shared.agg(F.sum(F.col("width") * F.ceil(F.col("n") / BLOCK))).first()[0] or 0
        crossing = _stored(_crossing(shared.drop("width").join(bits, "id"), int(total), share, every), folder, f"pairs-{number}")
        links = linked(crossing.where("b is not null").select("a", "b"), f"links-{number}")
        roots = _joined(roots, links, folder, f"groups-{number}")
        # pairs that were left out matter only if their groups are still apart
        tops = [roots.select(F.col("id").alias(c), F.col("root").alias(f"{c}_top")) for c in ("a", "root")]
        left = crossing.where("b is null").join(tops[0], "a", "left").join(tops[1], "root", "left")
        left = left.where(F.coalesce("a_top", "a") != F.coalesce("root_top", "root")).select(F.col("a").alias("id"))
        if left.isEmpty():
            break
        words = words.join(words.join(left, "id", "left_semi").select("key").distinct(), "key", "left_semi")
        number, every = number + 1, True

    groups = firsts.join(roots.select(F.col("id").alias("first"), "root"), "first", "left").select("digest", F.coalesce("root", "first").alias("component"))
    return found.select("id", "n_shingles", "digest").join(groups, "digest", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    )
