"""Prepare a corpus for training a language model, stage by stage.

Each stage takes the session, the documents that the one before it kept, and the data
folder, and returns a DataFrame.  ``run`` writes every stage's result as a table, so a
later stage never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.config import new_work_dir
from trendmill.llm import bpe, contamination, jaccard, language, lines
from trendmill.llm.queries import tokenizer_json

#: Below this probability it isn't clear which of the known languages a text is in.
LEAST_LANGUAGE_SCORE = 0.5
#: Texts in a known language have nearly all of its labelled texts' mean likelihood; those in a related one about a third.
LEAST_LANGUAGE_FIT = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language; texts without letters or in no known language go."""
    found = language.predict(docs, language.train(docs), least_fit=LEAST_LANGUAGE_FIT)
    known = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut blocks of lines that an earlier document has; documents with nothing left go."""
    cut = lines.remove_shared_lines(docs).where(F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = jaccard.group_similar(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = contamination.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids and their number; the text is what the ids decode to."""
    tokenizer = tokenizer_json(spark)
    ids = bpe.encode(docs, tokenizer).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
    return bpe.decode(ids, tokenizer).select(*docs.columns, "ids", "n_tokens")


STAGES = [
    ("language ID", identify_language),
    ("line dedup", remove_shared_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
