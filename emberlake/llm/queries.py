"""The text operators applied to a folder of tables; each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import bpe, decontaminate, exact, language, pieces, sharding, simhash, substrings, toxicity

# The environment variable that names the folder of tokenizer files.
TOKENIZER_SETTING = "TOKENIZER_DIR"
# Shares of documents held out of learning, as remainders of a checksum of doc_id.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 0
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 4, 2


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ[TOKENIZER_SETTING], name)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    rest = held_out(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)
    model = language.learn_languages(docs.where(~rest).select("text", "lang"))
    return language.predict_languages(docs, model).select("doc_id", rest.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return simhash.find_near_duplicates(read_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    rest = held_out(TOXICITY_FOLDS, TOXICITY_HELD_OUT)
    model = toxicity.learn_toxicity(docs, labels.where(~rest))
    return toxicity.score_toxicity(docs, model).select("doc_id", rest.alias("held_out"), "score", "predicted")


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts and the one that stays."""
    return exact.find_exact_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents and digests of their tokens and decoded texts."""
    return bpe.encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that started earlier."""
    cleaned = substrings.remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece counts of all documents and digests of their pieces and decoded texts."""
    return pieces.encode_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
