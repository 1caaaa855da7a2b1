"""Every stage of the corpus pipeline on a small made-up table with odd rows."""

import os

import pytest

import corpus_pipeline
from emberlake.llm import simhash

SCHEMA = "doc_id long, text string, lang string, predicted string"
PLAIN = " ".join(f"word{i}" for i in range(200))
NEAR = PLAIN.replace("word100 ", "other ")
ITEM = "which of these made up rivers runs north past the old copper town"
# Made-up insults in a fifth of the texts that the toxicity model learns from.
INSULT = "you are a blorkish fool and all you blorks know it"
CLEAN = [(i, f"the {i} boats of harbour {i * 7} sail past island {i % 13}", "en", None) for i in range(100, 500)]
TOXIC = [(i, f"{INSULT} {i}", "en", None) for i in range(500, 600)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(CLEAN + TOXIC, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i >= 500)) for i, *_ in CLEAN + TOXIC]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _run(spark, tables, stage, rows):
    docs = spark.createDataFrame([(i, text, "en", None) for i, text in rows], SCHEMA)
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    assert stage(spark, docs.limit(0), tables).count() == 0
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_toxic_rows_go_and_their_namesakes_stay(spark, tables):
    docs = spark.createDataFrame(CLEAN + TOXIC + [(500, PLAIN, "en", None), (None, f"{INSULT} 1", "en", None), (1, None, "en", None), (1, "", "en", None)], SCHEMA)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_toxic(spark, docs, tables).collect()]
    assert sorted(kept, key=str) == sorted([r[:2] for r in CLEAN] + [(500, PLAIN), (1, None), (1, "")], key=str)


def test_one_row_of_each_text_stays(spark, tables):
    rows = [(1, PLAIN), (2, PLAIN), (2, "other"), (2, "other"), (3, None), (4, ""), (None, "alone")]
    assert _run(spark, tables, corpus_pipeline.drop_exact_copies, rows) == sorted([(2, PLAIN), (2, "other"), (4, ""), (None, "alone")], key=str)


def test_near_copies_go_and_their_namesakes_stay(spark, tables):
    rows = [(1, PLAIN), (2, NEAR), (2, "a text of its own about ships"), (1, "another text about mountain goats"), (3, None), (4, " "), (None, PLAIN)]
    expected = [rows[i] for i in (0, 2, 3, 4, 6)]
    assert _run(spark, tables, corpus_pipeline.drop_near_copies, rows) == sorted(expected, key=str)
    found = simhash.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found) == [("1", 1), ("1", 1), ("2", 1), ("2", 2), ("3", 3), ("4", 3), ("None", 1)]


def test_contaminated_rows_go_and_their_namesakes_stay(spark, tables):
    rows = [(1, f"before {ITEM} after"), (1, PLAIN), (None, ITEM.upper()), (None, "clean"), (2, None), (3, "")]
    expected = [rows[i] for i in (1, 3, 4, 5)]
    assert _run(spark, tables, corpus_pipeline.drop_contaminated, rows) == sorted(expected, key=str)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_the_whole_pipeline_encodes_what_is_left(spark, tables):
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert tokens and tokens.keys() <= {i for i, *_ in CLEAN}
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in tokens.values())
