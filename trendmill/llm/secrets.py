"""Find secrets in texts: known forms by pattern, and random strings by how badly they compress into tokens.

A tokenizer's vocabulary holds the pieces that people write again and again, so words and
names take few tokens for their length.  A random string takes nearly one per character.
Strings in the shape of a digest or of a usual identifier are random too, but no secrets.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, takewhile

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm.textarrays import row_parts

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED_CHARS = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Strings of this length or more are measured.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Digests in hexadecimal or behind their name, UUIDs, and numbers with any punctuation: dates, ISBNs, card or phone numbers.
KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|(?:md5|sha[0-9]+)[-=_][a-z0-9+/=]+|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?:is[bs]n)?[^a-z]*)",
    re.IGNORECASE | re.ASCII,
)
#: Random letters and digits have 1.1 to 1.6 characters a token, words of any language over 1.8.
CHARS_PER_TOKEN = 1.7
#: Strings are tokenised in pieces, as the time for one grows with the square of its length.
PIECE = 1000
#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, int]


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file: a base64 token and its rank per line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def known_forms(text: str) -> list[Span]:
    """Start, kind and end of assigned, access-key and hexadecimal strings, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    found += [(m.start(), kind, m.end()) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]
    return sorted(found)


def chars_per_token(text: str, tokens: tiktoken.Encoding) -> float:
    return len(text) / sum(len(tokens.encode_ordinary(text[k : k + PIECE])) for k in range(0, len(text), PIECE))


def random_strings(text: str, taken: list[Span], tokens: tiktoken.Encoding) -> list[Span]:
    """Strings with few characters per token that no span in ``taken``, which is in order, touches."""
    found, at = [], 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][2] <= m.start():
            at += 1
        near = takewhile(lambda span: span[0] < m.end(), islice(taken, at, None))
        if all(end <= m.start() for _, _, end in near) and not KNOWN.fullmatch(m[0]) and chars_per_token(m[0], tokens) < CHARS_PER_TOKEN:
            found.append((m.start(), 3, m.end()))
    return found


def find_secrets(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets``: kind, start and end (in code points, end exclusive) of each secret, by start.

    ``ranks`` is the content of a vocabulary's rank file.  Every row gives one row, also if
    its id is null or repeated; a null or empty text has no secrets.  Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary, under 1 MB
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(shared.value)
        for batch in row_parts(batches, "text"):
            out = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                spans = known_forms(text)
                spans = sorted(spans + random_strings(text, spans, tokens))
                out.append([{"kind": KINDS[k], "start": start, "end": end} for start, k, end in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.list_(kind))], ["doc_id", "secrets"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")
