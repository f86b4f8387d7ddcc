"""Byte-level BPE encoding and decoding with a public tokenizer file.

The merges of a word are found with a segment tree over the ranks of its adjacent
pairs: the root gives the leftmost pair of the lowest rank, and each merge changes
three leaves, so their paths to the root are updated in logarithmic time until no pair
can be merged.  The trees of all new words of a batch are stepped together as arrays.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm.textarrays import tidy

#: How byte-level BPE splits text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LOOSE = re.compile(r" \s|\s ")
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Encoded words and chunks that a task remembers before it starts afresh.
REMEMBERED = 200_000
_NONE = np.int64(1) << 60
_PIECE_CHARS = 1 << 19


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _chunks(text: str) -> list[str]:
    """Cut a text at single spaces between two characters that are no white space, where a word must begin.

    The space is left out: every chunk but the first stands for itself with a space before it.
    """
    if _LOOSE.search(text):
        first, *rest = _CUT.split(text)
        return [first, *(c[1:] for c in rest)]
    return text.split(" ")


class Bpe:
    """A tokenizer read from the JSON text of a byte-level BPE file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if model.get("type", "BPE") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        vocab, letters = model["vocab"], _byte_letters()
        self.alphabet = np.array([vocab[x] for x in letters], np.int64)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        pairs = np.array([(vocab[a] << 32) + vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.by_pair = np.argsort(pairs)
        self.pairs = pairs[self.by_pair]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.markers = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        byte = {x: bytes([b]) for b, x in enumerate(letters)}
        tokens = {**{i: t for t, i in vocab.items()}, **{i: t for t, i in self.added.items()}}
        self.pieces = [b"".join(byte.get(c, c.encode()) for c in tokens.get(i, "")) for i in range(max(tokens) + 1)]
        self.words: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, or _NONE; an id below 0 is in no pair."""
        pair = (left << 32) + right
        at = self.pairs.searchsorted(pair)
        return np.where(self.pairs.take(at, mode="clip") == pair, self.by_pair.take(at, mode="clip"), _NONE)

    def _merge(self, words: list[bytes], leaves: int) -> list[bytes]:
        """Ids of words with at most ``leaves`` adjacent pairs (a power of two), 4 bytes each.

        All arrays are flat: a word has ``width`` places for symbols, the last ones
        empty (-1), and ``2 * leaves`` nodes for its tree, with the root at 1.
        """
        sizes, width = np.array([len(w) for w in words]), leaves + 3
        place = np.arange(width)
        symbols = np.full((len(words), width), -1, np.int64)
        symbols[(place > 0) & (place <= sizes[:, None])] = self.alphabet[np.frombuffer(b"".join(words), np.uint8)]
        tree = np.full((len(words), 2 * leaves), _NONE)
        rank = self._ranks(symbols[:, 1 : leaves + 1], symbols[:, 2 : leaves + 2])
        tree[:, leaves:] = np.where(rank < _NONE, rank * leaves + np.arange(leaves), _NONE)
        level = leaves
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        symbols, tree = symbols.ravel(), tree.ravel()
        after, before = np.arange(symbols.size) + 1, np.arange(symbols.size) - 1
        root = np.arange(len(words)) * 2 * leaves
        base = np.arange(len(words)) * width + 1
        while True:
            best = tree.take(root + 1)
            going = np.flatnonzero(best < _NONE)
            if not going.size:
                break
            root, base, best = root[going], base[going], best[going]
            here = base + best % leaves
            gone, last = after.take(here), before.take(here)
            following, joined = after.take(gone), self.merged.take(best // leaves)
            symbols[here], symbols[gone] = joined, -1
            after[here], before[following] = following, here
            # three pairs change: the merged symbol's with each neighbour, and the emptied place's
            ranks = self._ranks(np.concatenate([joined, symbols.take(last)]), np.concatenate([symbols.take(following), joined]))
            at = np.concatenate([here, last]) - np.concatenate([base, base])
            value = np.where(ranks < _NONE, ranks * leaves + at, _NONE)
            first = root + leaves
            node = np.concatenate([first + np.minimum(gone - base, leaves - 1), first + at[: here.size], first + np.maximum(at[here.size :], 0)])
            tree[node[: here.size]] = np.where(gone - base < leaves, _NONE, tree.take(node[: here.size]))
            inner = at[here.size :] >= 0
            tree[node[2 * here.size :][inner]] = value[here.size :][inner]
            tree[node[here.size : 2 * here.size]] = value[: here.size]
            tops = np.concatenate([root, root, root])
            node -= tops
            for _ in range(leaves.bit_length() - 1):
                node >>= 1
                child = tops + 2 * node
                tree[tops + node] = np.minimum(tree.take(child), tree.take(child + 1))
        live = symbols.reshape(-1, width) >= 0
        ids, ends = symbols[live.ravel()].astype("<u4").tobytes(), (np.cumsum(live.sum(axis=1)) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _learn(self, chunks: list[str]) -> list[bytes]:
        """Encode chunks from their words; new words of similar length are merged together."""
        found = [WORDS.findall(c) for c in chunks]
        new = {w for words in found for w in words}.difference(self.words)
        by_leaves: dict[int, tuple[list[str], list[bytes]]] = {}
        for w in new:
            b = w.encode()
            texts, data = by_leaves.setdefault(1 << max(len(b) - 2, 0).bit_length(), ([], []))
            texts.append(w)
            data.append(b)
        for leaves, (texts, data) in by_leaves.items():
            step = max(1, (1 << 17) // leaves)
            for k in range(0, len(texts), step):
                self.words.update(zip(texts[k : k + step], self._merge(data[k : k + step], leaves), strict=True))
        ids = self.words
        return [ids[w[0]] if len(w) == 1 else b"".join([ids[x] for x in w]) for w in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; strings of added tokens get their ids."""
        if len(self.words) + len(self.spaced) > REMEMBERED:
            self.words.clear()
            self.spaced.clear()
        # parts alternate between plain text and added tokens
        split = [self.markers.split(t) if self.markers else [t] for t in texts]
        chunks = [[_chunks(p) for p in parts[::2]] for parts in split]
        seen: set[str] = set()
        for parts in chunks:
            for part in parts:
                seen.update(part[1:])
        new = list(seen.difference(self.spaced))
        self.spaced.update(zip(new, self._learn([" " + c for c in new]), strict=True))
        heads = iter(self._learn([part[0] for parts in chunks for part in parts]))
        marks = {t: i.to_bytes(4, "little") for t, i in self.added.items()}
        out = []
        for parts, own in zip(split, chunks, strict=True):
            ids = [next(heads) + b"".join(map(self.spaced.__getitem__, c[1:])) for c in own]
            out.append(ids[0] + b"".join(marks[m] + x for m, x in zip(parts[1::2], ids[1:], strict=True)))
        return out

    def decode(self, ids: bytes) -> str:
        """Text of ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _mapped(docs: DataFrame, source: str, target: str, kind: str, tokenizer: str, work: str, weight: int) -> DataFrame:
    """Replace or add column ``target``, made from ``source`` a bounded number of characters at a time."""
    docs = docs.drop(target) if target != source else docs
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    names = [c for c in docs.columns if c != target]
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Bpe(shared.value)
        for batch in batches:
            sizes = pc.binary_length(batch.column(source)).to_pylist()
            begin = size = 0
            for k, n in enumerate(sizes):
                size += (n or 0) // weight
                if size >= _PIECE_CHARS or k == len(sizes) - 1:
                    part = batch.column(source).slice(begin, k + 1 - begin).to_pylist()
                    made = bpe.encode([x or "" for x in part]) if work == "encode" else [bpe.decode(x or b"") for x in part]
                    kept = batch.slice(begin, k + 1 - begin).select(names)
                    yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(made, pa.binary() if kind == "binary" else pa.string())], [*names, target])
                    begin, size = k + 1, 0

    return docs.mapInArrow(tidy(run), f"{fields}, `{target}` {kind}")


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """The documents with the ids of their whole text in a binary column of 4-byte little-endian integers.

    ``tokenizer`` is the JSON text of a byte-level BPE file.  A null text counts
    as empty and gets no ids.  A column that already has the name is replaced.
    """
    return _mapped(docs, text_col, ids_col, "binary", tokenizer, "encode", 1)


def decode(docs: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """The documents with the text of their ids; null ids give an empty text."""
    return _mapped(docs, ids_col, text_col, "string", tokenizer, "decode", 4)
