"""What the language and toxicity models learn from, on small made-up tables."""

from pyspark.sql import functions as F

from emberlake.llm import language, queries


def test_every_word_of_the_sampled_texts_is_learned(spark):
    # Made-up texts of many different words, one of them copied often.
    rows = [(" ".join(f"{lang}{chr(97 + i)}{chr(97 + j)}" for j in range(20)), lang) for lang in ("de", "en") for i in range(20)]
    labelled = spark.createDataFrame(rows + rows[:1] * 30 + [(None, "en"), ("text", None)], "text string, lang string")
    model = language.learn_languages(labelled)
    assert set(model["words"]) == {word for text, _ in rows for word in text.split()}
    assert {g for w in model["words"] for g in language.grams_of(w, 3)} <= set(model["grams"])
    assert len(language.learn_languages(labelled, sample_texts=5)["words"]) == 5 * 20


def test_held_out_labels_change_no_score(spark, tmp_dir, sf0001):
    held_out = queries.held_out(queries.TOXICITY_FOLDS, queries.TOXICITY_HELD_OUT)
    labels = queries.read_table(spark, sf0001, "labels")
    scores = []
    for name, toxic in (("given", F.col("toxic")), ("changed", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic")))):
        queries.read_table(spark, sf0001, "documents").write.parquet(f"{tmp_dir}/{name}/documents.parquet")
        labels.withColumn("toxic", toxic).write.parquet(f"{tmp_dir}/{name}/labels.parquet")
        scores.append(sorted(map(tuple, queries.toxic_documents(spark, f"{tmp_dir}/{name}").collect())))
    assert scores[0] == scores[1]
