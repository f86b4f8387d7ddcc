"""Remove byte strings that occur earlier in the corpus, by a collection suffix order.

A collection's suffixes are sorted column by column: each round puts one more
symbol in front of every string, which inserts one row per string into the
Burrows-Wheeler transform of the collection and updates the lengths of common
prefixes beside it.  Neighbours in the finished order that share a window's
length hold the same window.

To spread that work, documents are cut into fragments whose windows share an
anchor: of the short byte runs in a window, the first with the smallest hash.
Equal windows have equal anchors in the same place, so the fragments of an anchor
meet in one task and nothing else needs to, and in the strings to sort one short
code stands for the whole anchor.  Anchors found once in the corpus are left out,
and equal fragments are collapsed to the earliest before the sort, so a passage
in many documents is sorted once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendmill.llm.slices import CLAIMS, SLICE_BYTES, answered, claims, dealt, held_elsewhere, ids, ranges_for, repeated, shortened
from trendmill.llm.textarrays import member, mix, powers, sums, utf8

#: Places where a window's anchor can start, so also the windows of a fragment at most.
REACH = 32
#: Bytes that never occur in UTF-8 write the anchors' codes.
DIGITS = np.r_[0xC0:0xC2, 0xF5:0xFF].astype(np.uint8)
CODE = 4
#: Symbols sorted together, unless the fragments of one anchor hold more.
SORT_SYMBOLS = 1 << 19
PIECE_BYTES = 1 << 18
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
FRAGMENTS = "slice long, range long, keys binary, anchors binary, counts binary, lefts binary, docs binary, starts binary, bytes binary"
MASKS = "slice long, keys binary, masks binary"


def suffix_order(data: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of at least ``width`` symbols in order: string, offset, and common prefix with the suffix before.

    ``data`` holds the strings one after another; none is empty and no symbol is 255.
    """
    strings, ends, longest = sizes.size, np.cumsum(sizes), int(sizes.max(initial=0))
    kind = np.uint8 if longest < 255 else np.uint32
    column = data[ends - 1] + np.uint8(1)  # the symbol before each suffix; 0 if there is none
    common = np.zeros(strings, kind)
    live = np.arange(strings)  # strings with a longer suffix to come, by the row of their longest so far
    row, done = live, 0
    for size in range(1, longest + 1):
        going = sizes[live] >= size
        live, row = live[going], row[going]
        order = np.argsort(column, kind="stable")
        newest = np.zeros(column.size, bool)
        newest[row] = True
        hits = np.flatnonzero(newest[order])
        live = live[np.argsort(column[row], kind="stable")]
        # common prefixes of the new rows and of the rows after them, each with the row before
        after = hits[np.append(np.diff(hits) > 1, True)] + 1
        touched = np.concatenate([hits, after[after < column.size]])
        here, before = order[touched], order[touched - 1]
        shares = (touched > done) & (column[here] == column[before])
        at = np.flatnonzero(shares)
        at = at[np.argsort(-here[at])]
        bounds = np.stack([before[at] + 1, here[at] + 1], 1).ravel()
        prefix = np.zeros(touched.size, kind)
        if at.size:
            prefix[at] = np.minimum.reduceat(np.append(common, common[:1]), bounds)[::2] + kind(1)
        # merge the new rows in
        shift = strings - done
        row = hits + shift
        old = np.ones(column.size + live.size, bool)
        old[row] = False
        symbol = np.where(sizes[live] > size, data[ends[live] - size - (sizes[live] > size)] + np.uint8(1), np.uint8(0))
        merged, prefixes = np.empty(old.size, np.uint8), np.empty(old.size, kind)
        merged[old], merged[row] = column, symbol
        prefixes[old] = common
        prefixes[touched + shift] = prefix
        column, common, done = merged, prefixes, done + int(np.count_nonzero(symbol == 0))
    # walk every string from its end: the row of the next longer suffix
    step = np.empty(column.size, np.int64)
    step[np.argsort(column, kind="stable")] = np.arange(column.size)
    string, offset = np.full(column.size, -1, np.int64), np.zeros(column.size, np.int64)
    row, live = np.arange(strings), np.arange(strings)
    for size in range(1, longest + 1):
        going = sizes[live] >= size
        live, row = live[going], step[row[going]]
        if size >= width:
            string[row], offset[row] = live, sizes[live] - size
    long = np.flatnonzero(string >= 0)
    return string[long], offset[long], np.where(np.diff(long, prepend=-2) == 1, common[long], 0)


def repeated_windows(data: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Per string, a bit for each window that an earlier string, or an earlier place in it, also holds."""
    string, offset, common = suffix_order(data, sizes, width)
    masks = np.zeros(sizes.size, np.uint64)
    if string.size:
        order = string * 64 + offset
        starts = np.flatnonzero(common < width)
        least = np.repeat(np.minimum.reduceat(order, starts), np.diff(np.r_[starts, order.size]))
        late = order > least
        np.bitwise_or.at(masks, string[late], np.uint64(1) << offset[late].astype(np.uint64))
    return masks


class Fragments:
    """The fragments of several texts: runs of windows with one anchor.

    Per fragment: ``rows`` (text), ``starts`` and ``counts`` (first window and
    number of windows), ``lefts`` (bytes before the anchor), ``anchors`` and
    ``keys`` (hashes of the anchor and of the fragment's bytes).
    """

    def __init__(self, column: pa.ChunkedArray, width: int):
        self.width, self.size = width, width - REACH + 1
        self.data, self.offsets = utf8(column)
        parts = [
            self._piece(begin) for begin in range(0, self.data.size - width + 1, PIECE_BYTES)
        ]
        kinds = (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64)
        self.rows, self.starts, self.counts, self.lefts, self.anchors, self.keys = (
            np.concatenate([np.zeros(0, kind), *(p[k] for p in parts)]) for k, kind in enumerate(kinds)
        )

    def _piece(self, begin: int) -> tuple[np.ndarray, ...]:
        """Fragments whose windows start in one piece of the texts, which stand one after another."""
        text = self.data[begin : begin + PIECE_BYTES + self.width - 1]
        total, back = sums(text), powers(text.size + 1)[1]
        hashes = (total[self.size :] - total[: -self.size]) * back[: text.size - self.size + 1]
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(hashes.size, dtype=np.uint64)
        done = 1
        while done < REACH:  # the smallest of REACH places, by doubling
            step = min(done, REACH - done)
            least = np.minimum(least[:-step], least[step:])
            done += step
        cut = np.r_[True, least[1:] != least[:-1]]
        cut[(own := self.offsets - begin)[(own > 0) & (own < cut.size)]] = True
        starts = np.flatnonzero(cut)
        rows = np.searchsorted(self.offsets, starts + begin, "right") - 1
        counts = np.minimum(np.diff(np.r_[starts, cut.size]), self.offsets[rows + 1] - begin - self.width + 1 - starts)
        whole = counts > 0
        rows, starts, counts = rows[whole], starts[whole], counts[whole]
        anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        keys = (total[starts + counts + self.width - 1] - total[starts]) * back[starts] + counts.astype(np.uint64)
        return rows, starts + begin - self.offsets[rows], counts, anchor - starts, mix(hashes[anchor]), mix(keys)

    def contexts(self, which: np.ndarray) -> np.ndarray:
        """Bytes of some fragments without their anchors, one fragment after another."""
        start = self.offsets[self.rows[which]] + self.starts[which]
        return gather(self.data, start, self.counts[which] + REACH - 2, self.lefts[which], self.size)


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, lefts: np.ndarray, skip: int) -> np.ndarray:
    """``sizes`` bytes from each start on, without ``skip`` bytes after the first ``lefts``."""
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return data[np.repeat(starts, sizes) + place + skip * (place >= np.repeat(lefts, sizes))]


def coded(data: np.ndarray, sizes: np.ndarray, lefts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The strings with each anchor's code put in its place."""
    ends = np.cumsum(sizes + CODE)
    out, text = np.empty(int(ends[-1]), np.uint8), np.ones(int(ends[-1]), bool)
    for k in range(CODE):
        at = ends - sizes - CODE + lefts + k
        text[at] = False
        out[at] = DIGITS[codes // DIGITS.size**k % DIGITS.size]
    out[text] = data
    return out


def remove_repeated_bytes(
    docs: DataFrame, width: int = 100, id_col: str = "doc_id", text_col: str = "text", slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Each document without the bytes of ``width``-byte strings that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one;
    overlaps count, and strings are judged on the input.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``
    (binary, as a cut may split a character).  A null text counts as empty; rows
    without an id come last; rows that repeat an id count as one document, in
    the order in which they are read.  Other columns are left out.
    """
    if width < 2 * REACH:
        raise ValueError(f"width must be at least {2 * REACH}")
    rows, count = dealt(docs, id_col, text_col, slice_bytes)
    ranges = ranges_for(count)

    def cut(docs: pa.Table) -> tuple[pa.Table, Fragments, np.ndarray]:
        """A slice in corpus order, its fragments, and which of them are the slice's first with their bytes."""
        docs = docs.sort_by([("id", "ascending"), ("text", "ascending")])
        parts = Fragments(docs["text"], width)
        first = np.zeros(parts.keys.size, bool)
        first[np.unique(parts.keys, return_index=True)[1]] = True
        return docs, parts, first

    def send_anchors(table: pa.Table) -> pa.Table:
        anchors = Fragments(table["text"], width).anchors
        return claims(table["slice"][0].as_py(), np.unique(shortened(anchors, ranges)), ranges)

    def send_fragments(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs, parts, first = cut(docs)
        shared = member(shortened(parts.anchors, ranges), answered(answers)) | member(parts.anchors, repeated(parts.anchors[first]))
        use = np.flatnonzero(first & shared)
        part = (parts.anchors[use] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        use = use[np.argsort(part, kind="stable")]
        cuts = np.searchsorted(np.sort(part), np.arange(ranges + 1))
        doc, out = ids(docs), {name.split()[0]: [] for name in FRAGMENTS.split(", ")}
        for k in range(ranges):
            at = use[cuts[k] : cuts[k + 1]]
            if at.size:
                small = [x[at].astype(np.uint8) for x in (parts.counts, parts.lefts)]
                packed = (parts.keys[at], parts.anchors[at], *small, doc[parts.rows[at]], parts.starts[at], parts.contexts(at))
                for name, value in zip(out, (docs["slice"][0].as_py(), k, *(x.tobytes() for x in packed)), strict=True):
                    out[name].append(value)
        types = {"slice": pa.int64(), "range": pa.int64()}
        return pa.table({name: pa.array(values, types.get(name, pa.binary())) for name, values in out.items()})

    def sort_fragments(table: pa.Table) -> pa.Table:
        def read(name: str, kind: type) -> np.ndarray:
            return np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]])

        held = [len(x.as_py()) // 8 for x in table["keys"]]
        key, anchor, data = read("keys", np.uint64), read("anchors", np.uint64), read("bytes", np.uint8)
        lefts, sizes = read("lefts", np.uint8).astype(np.int64), read("counts", np.uint8).astype(np.int64) + REACH - 2
        offsets = np.cumsum(sizes) - sizes
        place = np.empty(key.size, np.int64)
        place[np.lexsort((read("starts", np.int64), read("docs", np.int64)))] = np.arange(key.size)
        by_key = np.lexsort((place, key))
        first = by_key[np.r_[True, np.diff(key[by_key]) != 0]]
        masks = np.full(key.size, ALL)  # right for all but the first fragment with its bytes
        masks[first] = 0
        first = first[np.lexsort((place[first], anchor[first]))]
        _, group, members = np.unique(anchor[first], return_inverse=True, return_counts=True)
        first, group = first[members[group] > 1], group[members[group] > 1]  # a fragment alone has no partner
        total, begin = np.cumsum(sizes[first] + CODE), 0
        while begin < first.size:  # whole anchors, a bounded number of symbols at a time
            last = np.searchsorted(total, (total[begin - 1] if begin else 0) + SORT_SYMBOLS)
            last = min(group[min(last, first.size - 1)], group[begin] + DIGITS.size**CODE - 1)
            end = int(np.searchsorted(group, last, "right"))
            own = np.arange(begin, end)[np.argsort(place[first[begin:end]])]
            at, code = first[own], group[own] - group[begin]
            text = coded(gather(data, offsets[at], sizes[at], sizes[at], 0), sizes[at], lefts[at], code)
            masks[at] = repeated_windows(text, sizes[at] + CODE, REACH - 1 + CODE)
            begin = end
        cuts = np.cumsum([0, *held])
        out = [(key[a:b][masks[a:b] > 0], masks[a:b][masks[a:b] > 0]) for a, b in zip(cuts, cuts[1:], strict=False)]
        return pa.table({"slice": table["slice"], **{n: pa.array([x[k].tobytes() for x in out], pa.binary()) for k, n in enumerate(("keys", "masks"))}})

    def keep(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs, parts, first = cut(docs)
        found, masks = (np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_py(), np.uint64) for x in answers[n])]) for n in ("keys", "masks"))
        by_key = np.argsort(found)
        mask = np.where(first, np.uint64(0), ALL)
        hit = np.flatnonzero(first & member(parts.keys, found[by_key]))
        mask[hit] = masks[by_key[np.searchsorted(found[by_key], parts.keys[hit])]]
        some = np.flatnonzero(mask)
        bits = np.unpackbits(mask[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little", count=REACH)
        which, offset = np.nonzero(bits.astype(bool) & (np.arange(REACH) < parts.counts[some][:, None]))
        at = parts.offsets[parts.rows[some[which]]] + parts.starts[some[which]] + offset
        edge = np.zeros(parts.data.size + 1, np.int8)
        edge[at] += 1
        edge[at + width] -= 1
        gone = np.cumsum(edge[:-1], dtype=np.int32) > 0
        out = {"n_removed": [], "n_spans": [], "kept": []}
        for a, b in zip(parts.offsets, parts.offsets[1:], strict=False):
            own, text = gone[a:b], parts.data[a:b]
            out["n_removed"].append(int(np.count_nonzero(own)))
            out["n_spans"].append(int(np.count_nonzero(own[1:] & ~own[:-1]) + own[:1].sum()))
            out["kept"].append((text[~own] if out["n_removed"][-1] else text).tobytes())
        longs = {name: pa.array(out[name], pa.int64()) for name in ("n_removed", "n_spans")}
        return pa.table({"doc_id": docs["id"], "n_bytes": pa.array(np.diff(parts.offsets)), **longs, "kept": pa.array(out["kept"], pa.binary())})

    by_slice = rows.groupBy("slice")
    shared = held_elsewhere(by_slice.applyInArrow(send_anchors, CLAIMS), ranges)
    fragments = by_slice.cogroup(shared.groupBy("slice")).applyInArrow(send_fragments, FRAGMENTS)
    masks = fragments.groupBy("range").applyInArrow(sort_fragments, MASKS)
    return by_slice.cogroup(masks.groupBy("slice")).applyInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
