"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in one pass over all labelled texts; only the
counts, bounded by buckets times languages, reach the driver.  The matrix of log
probabilities is broadcast, and each batch of texts is scored by summing the matrix
rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm.textarrays import tidy

#: An n-gram is three characters, lower-cased, with one space for whatever is no letter.
BUCKET_BITS = 16
#: More labels than this are no languages; it also bounds the broadcast matrix (256 MB).
MAX_LANGUAGES = 1000
UNKNOWN = "und"
_PIECE_CHARS = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by bucket and language, log priors, and the language codes.

    The probabilities are centred by bucket.  ``base`` has what that took away, over a
    background of equally likely buckets; ``fits`` and ``spreads`` have the mean and the
    standard deviation over each language's own texts.
    """

    weights: np.ndarray
    priors: np.ndarray
    languages: tuple[str, ...]
    base: np.ndarray
    fits: np.ndarray
    spreads: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, the first n-gram of each text, and whether each text has a letter."""
    padded = [f" {t.lower()} " for t in texts]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0, *map(len, padded)])[:-1]
    letter = _letters()[chars]
    chars = np.where(letter, chars, np.uint32(32))
    hashed = chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1] * np.uint32(0x85EBCA77) + chars[2:] * np.uint32(0xC2B2AE3D)
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x2C1B3C6D)
    return hashed >> np.uint32(32 - BUCKET_BITS), starts, np.logical_or.reduceat(letter, starts)


def _blank() -> int:
    """Bucket of the n-gram without any letter."""
    return int(_grams([" "])[0][0])


def _batches(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Row ranges with a bounded number of characters, one text at least."""
    for batch in batches:
        sizes = pc.utf8_length(batch.column(text).cast(pa.string())).to_pylist()
        begin = size = 0
        for k, n in enumerate(sizes):
            size += n or 0
            if size >= _PIECE_CHARS or k == len(sizes) - 1:
                part = batch.slice(begin, k + 1 - begin)
                yield part, [t or "" for t in part.column(text).to_pylist()]
                begin, size = k + 1, 0


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model on all rows whose text and language are not null."""
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for batch, texts in _batches(batches, "text"):
            langs = np.array(batch.column("lang").to_pylist(), object)
            buckets, starts, _ = _grams(texts)
            row = np.repeat(np.arange(len(texts)), np.diff(np.r_[starts, buckets.size + 2]))[: buckets.size]
            for lang in set(langs):
                own = buckets[(langs == lang)[row]]
                counts[lang] = counts.get(lang, 0) + np.bincount(own, minlength=1 << BUCKET_BITS)
                docs[lang] = docs.get(lang, 0) + int((langs == lang).sum())
            if len(counts) > MAX_LANGUAGES:
                raise ValueError(f"more than {MAX_LANGUAGES} languages")
        for lang, n in counts.items():
            used = np.flatnonzero(n)
            yield pa.record_batch({"lang": [lang] * (used.size + 1), "bucket": np.r_[-1, used], "n": np.r_[docs[lang], n[used]]})

    found = (
        rows.mapInArrow(tidy(count), "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    ).toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    column = found["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(int)
    bucket, n = found["bucket"].to_numpy(int), found["n"].to_numpy(float)
    totals, documents = np.full((1 << BUCKET_BITS, len(languages)), 0.5), np.ones(len(languages))
    totals[bucket[bucket >= 0], column[bucket >= 0]] += n[bucket >= 0]
    documents[column[bucket < 0]] = n[bucket < 0]
    weights = np.log(totals / totals.sum(axis=0)) if languages else totals
    centred = weights - weights.mean(axis=1, keepdims=True) if languages else totals
    over = weights + np.log(weights.shape[0])
    lettered = (totals - 0.5) * (np.arange(totals.shape[0]) != _blank())[:, None]
    fits = (lettered * over).sum(axis=0) / np.maximum(lettered.sum(axis=0), 1)
    spreads = np.sqrt((lettered * (over - fits) ** 2).sum(axis=0) / np.maximum(lettered.sum(axis=0), 1))
    base = over.mean(axis=1) if languages else np.zeros(over.shape[0])
    return LanguageModel(centred.astype(np.float32), np.log(documents / max(documents.sum(), 1)), languages, base, fits, spreads)


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text", least_fit: float | None = None) -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text if the model knows no language.  Columns of these two names are replaced.

    The score only compares the known languages.  With ``least_fit``, a text in none of them
    gets ``und`` too: its n-grams' mean log-likelihood over a background of equally likely ones
    is below that share of what the language's labelled texts have, by more than chance
    explains in a text of its length (three standard errors).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, blank = shared.value, _blank()
        for batch, texts in _batches(batches, text_col):
            langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.languages:
                buckets, starts, letters = _grams(texts)
                total = np.add.reduceat(known.weights[buckets], starts, axis=0).astype(float) + known.priors
                chance = np.exp(total - total.max(axis=1, keepdims=True))
                langs[letters] = np.array(known.languages, object)[total.argmax(axis=1)][letters]
                scores[letters] = (1 / chance.sum(axis=1))[letters]
                if least_fit is not None:
                    best, lettered = total.argmax(axis=1), buckets != blank
                    counts = np.add.reduceat(lettered, starts, dtype=int)
                    blanks = np.add.reduceat(~lettered, starts, dtype=int)
                    own = total.max(axis=1) - known.priors[best] - blanks * known.weights[blank, best]
                    fit = (np.add.reduceat(known.base[buckets] * lettered, starts) + own) / np.maximum(counts, 1)
                    strange = fit < least_fit * known.fits[best] - 3 * known.spreads[best] / np.sqrt(np.maximum(counts, 1))
                    langs[strange], scores[strange] = UNKNOWN, 0.0
            columns = [*batch.columns, pa.array(langs, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(tidy(score), f"{fields}, lang_pred string, score double")
