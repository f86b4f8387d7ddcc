"""The operators over the tables of a data folder, with production parameters.

Each function takes a session and the folder and returns the whole result; where an
operator's output is large, it is returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.llm import bpe, chat, contamination, jaccard, language, lines, neighbours, pages, passages, resampling, secrets, suffixes, whitening


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_json(spark: SparkSession, folder: str | None = None) -> str:
    """Text of the byte-level BPE file in a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations, read the turns and the learnt texts back, and return their digests."""
    turns = _table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    # a made-up conversation whose texts hold the template's own control strings
    tricky = r"\### Assistant: </turn> ok"
    added = spark.range(2).select(
        F.lit(-7).cast("long").alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") == 0, "user").otherwise("assistant").alias("role"),
        F.lit(tricky).alias("text"),
    )
    read = chat.read_back(chat.format_conversations(turns.unionByName(added)))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the bytes of 100-byte strings that also start earlier in the corpus."""
    kept = suffixes.remove_repeated_bytes(_table(spark, data_dir, "documents"), width=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the words of 13-word windows that start in an earlier document."""
    kept = passages.remove_repeated_passages(_table(spark, data_dir, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.train(docs.where(~F.col("held_out")))
    return language.predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the best matching passage of each."""
    return contamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one has."""
    kept = lines.remove_shared_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_removed", "text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all vectors for every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = pages.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    tokenizer = tokenizer_json(spark)
    ids = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer).drop("text")
    digests = ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode(digests, tokenizer).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard.group_similar(_table(spark, data_dir, "documents"), size=5, similarity="0.75")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and where they all stand."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        found = secrets.find_secrets(_table(spark, data_dir, "documents"), file.read())
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, in steps of a 64th, whitened with 16 components."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(value, lambda c: F.floor(64 * c) + 1_000_000)
    return whitening.whiten(_table(spark, data_dir, "embeddings").where(finite).select("vec_id", steps.alias("x")), components=16)


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the twentieth of all documents that looks most like the benchmark's texts."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), share="0.05")
