"""Prepare the documents table for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  All but the last return
the columns of documents, so any of them can be left out or run alone.  Rows are judged by
their own text, also where a doc_id is repeated.  Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import bpe, decontaminate, exact, queries, simhash, toxicity
from emberlake.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity score rejects, whatever their doc_id."""
    labels = queries.read_table(spark, tables_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(~queries.held_out(queries.TOXICITY_FOLDS, queries.TOXICITY_HELD_OUT)))
    row = F.xxhash64("doc_id", "text")
    scores = toxicity.score_toxicity(docs.select(row.alias("doc_id"), "text"), model)
    rejected = scores.where("predicted = 1").select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, row == F.col("_rejected"), "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text; of all empty ones, too, only one stays."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; those without a doc_id all stay."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, queries.read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents that are left; returns doc_id, n_tokens, token_ids and decoded, a row for each."""
    return bpe.encode_texts(docs, queries.tokenizer_file("word_bpe_49k.json"), outputs="tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("benchmark_leaks", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to documents, writing each result before the next stage reads it."""
    docs = queries.read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
