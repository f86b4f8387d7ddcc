"""Importance resampling against a plain-Python version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from trendmill.llm import resampling

ROWS = "doc_id long, text string, rank string"


def features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
    return words, [zlib.crc32(b" ".join(words[k : k + n])) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcXYZ1é日", k=rng.randint(1, 9))) for _ in range(300)]
    out = ["".join(w + rng.choice([" ", ", ", "\n\n", "_", "'"]) for w in rng.choices(words, k=rng.randint(0, 90))) for _ in range(400)]
    return [*out, None, "", " ", "x", "x y", "long" * 5000, "a" * 300 + " b " + "a" * 300, *out[:5], " ".join(words * 20)]


def test_buckets_are_those_of_each_run_of_words(texts, monkeypatch):
    monkeypatch.setattr(resampling, "CHUNK", 37)  # runs cross the parts of a text
    got = [Counter() for _ in texts]
    for _, rows, buckets in resampling.run_buckets(pa.array(texts)):
        for row, bucket in zip(rows.tolist(), buckets.tolist(), strict=True):
            got[row][bucket] += 1
    assert got == [Counter(features(t)[1]) for t in texts]


@pytest.mark.parametrize("parts", ["1", "7"])
def test_resample(spark, texts, parts):
    target = [texts[3], texts[5], None]
    corpus, wanted = (Counter(b for t in side for b in features(t)[1]) for side in (texts, target))
    every, share = sum(corpus.values()), sum(wanted.values())
    want, ranked = {}, []
    for k, text in enumerate(texts):
        words, own = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (every + 10_000) / ((corpus[b] + 1) * (share + 10_000)))) for b in own)
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        want[k] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
        if len(words) >= 20:
            ranked.append((-want[k][2], k))
    drawn = {k: n for n, (_, k) in enumerate(sorted(ranked)[: 5 * len(ranked) // 100], 1)}
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], ROWS)
    other = spark.createDataFrame([(t,) for t in target], "text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(parts == "1").lower())
    try:
        got = resampling.resample(rows, other).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(drawn) > 10
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == {k: (*v, drawn.get(k)) for k, v in want.items()}


def test_odd_tables(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = spark.createDataFrame([(None, text, "x"), *[(1, text, "x")] * 40], ROWS)
    empty = spark.createDataFrame([], ROWS)
    got = resampling.resample(rows, empty).collect()
    assert len(got) == 41 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert [r.score for r in got if r.doc_id is None] == [None]
    assert resampling.resample(empty, rows).count() == 0


def test_crc_of_no_span():
    assert resampling.crc32(np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)).size == 0
