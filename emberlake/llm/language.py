"""Language identification by known words, backing off to character n-grams.

A word of the model adds its log frequency in each language.  A word the model lacks is
scored by its longest character n-grams that the model knows, from four characters down to
one, so new words and spellings still count.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.session import checkpointed

LONGEST_GRAM = 4
# Different labelled texts to learn from.  They bound the model, which every executor holds;
# all their words and n-grams are kept.
SAMPLE_TEXTS = 10_000
SMOOTHING = 0.5
# Distinct words counted in a task before it passes its counts on.
COUNTED_WORDS = 300_000
# Scored words that a task keeps, and the words it scores at a time.
KEPT_WORDS = 200_000
BLOCK_WORDS = 50_000
UNDETERMINED = "und"

WORDS = re.compile(r"[^\W\d_]+")


def grams_of(word: str, size: int) -> list[str]:
    """The character n-grams of a word with its borders marked."""
    marked = f"<{word}>"
    return [marked[i:i + size] for i in range(len(marked) - size + 1)] if size > 1 else list(word)


def _counting(names: tuple[str, str], counted):
    """A task that adds up what ``counted`` yields and passes on partial counts."""
    def flush(counts: Counter):
        keys = list(counts)
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([k[0] for k in keys], pa.string()), names[1]: pa.array([k[1] for k in keys], pa.string()),
            "n": pa.array([counts[k] for k in keys], pa.int64())})

    def run(batches):
        by_lang: dict[str, Counter] = {}
        for batch in batches:
            counted(batch, by_lang)
            if sum(map(len, by_lang.values())) >= COUNTED_WORDS:
                yield flush(Counter({(lang, w): n for lang, c in by_lang.items() for w, n in c.items()}))
                by_lang = {}
        yield flush(Counter({(lang, w): n for lang, c in by_lang.items() for w, n in c.items()}))
    return run


def _count_words(batch, by_lang):
    for text, lang in zip(batch["text"], batch["lang"]):
        by_lang.setdefault(lang.as_py(), Counter()).update(WORDS.findall(text.as_py().lower()))


def _count_grams(batch, by_lang):
    for word, lang, n in zip(batch["word"].to_pylist(), batch["lang"].to_pylist(), batch["n"].to_pylist()):
        counts = by_lang.setdefault(lang, Counter())
        for size in range(1, LONGEST_GRAM + 1):
            for gram in grams_of(word, size):
                counts[gram] += n


def learn_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> dict:
    """Learn a model from ``labelled`` (text, lang); rows without a text or a lang are left out.

    Learns from at most ``sample_texts`` different texts, those with the lowest hashes, so
    copies count once and the same rows always give the same model.  Every word and n-gram of
    these texts is kept.
    """
    marked = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang", F.xxhash64("text", "lang").alias("mark"))
    chosen = marked.select("mark").distinct().orderBy("mark").limit(sample_texts)
    # At most sample_texts numbers are broadcast.
    texts = marked.join(F.broadcast(chosen), "mark", "left_semi").groupBy("mark").agg(F.min(F.struct("lang", "text")).alias("row")).select("row.text", "row.lang")
    words = checkpointed(texts.mapInArrow(_counting(("lang", "word"), _count_words), "lang string, word string, n long")
                         .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    grams = words.mapInArrow(_counting(("lang", "gram"), _count_grams), "lang string, gram string, n long")
    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    at = {lang: i for i, lang in enumerate(languages)}

    def table(rows, key: str, total_of) -> tuple[list[str], np.ndarray]:
        place: dict[str, int] = {}
        rows = [(place.setdefault(r[key], len(place)), at[r["lang"]], r["n"]) for r in rows]
        counts = np.full((len(place), len(languages)), SMOOTHING)
        for i, j, n in rows:
            counts[i, j] += n
        keys = list(place)
        return keys, np.log(counts / total_of(keys)).astype(np.float32)

    every = np.array([totals[lang] + 1.0 for lang in languages])
    known, scores = table(words.collect(), "word", lambda keys: every)
    top = grams.collect()
    sums = np.ones((LONGEST_GRAM + 1, len(languages)))
    for r in top:
        sums[len(r["gram"]), at[r["lang"]]] += r["n"]
    gram_keys, gram_scores = table(top, "gram", lambda keys: sums[[len(k) for k in keys]] if keys else every)
    return {"languages": languages, "words": known, "scores": scores, "grams": gram_keys, "gram_scores": gram_scores}


class LanguageScorer(dict):
    """Scores texts by a learned model; as a mapping, gives each word a row of ``table``."""

    def __init__(self, model: dict):
        super().__init__(zip(model["words"], range(len(model["words"]))))
        self.languages, self.base = model["languages"], len(model["words"])
        self.table = np.zeros((self.base + KEPT_WORDS + BLOCK_WORDS, len(self.languages)), np.float32)
        self.table[:self.base] = model["scores"]
        self.grams = dict(zip(model["grams"], range(len(model["grams"]))))
        self.gram_scores = model["gram_scores"]
        self.used, self.new_words = self.base, []

    def __missing__(self, word: str) -> int:
        """Score an unknown word by its longest known n-grams, as their mean."""
        row, self.used = self.used, self.used + 1
        self.table[row] = 0
        for size in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            found = [self.grams[g] for g in grams_of(word, size) if g in self.grams]
            if found:
                self.table[row] = self.gram_scores[found].mean(axis=0)
                break
        self.new_words.append(word)
        self[word] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its share of the likelihood."""
        words = WORDS.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for start in range(0, len(words), BLOCK_WORDS):
            if self.used > self.base + KEPT_WORDS:
                for word in self.new_words:
                    del self[word]
                self.used, self.new_words = self.base, []
            block = words[start:start + BLOCK_WORDS]
            total += self.table[np.fromiter(map(self.__getitem__, block), np.int64, len(block))].sum(axis=0, dtype=np.float64)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def predict_languages(docs: DataFrame, model: dict) -> DataFrame:
    """Predict the language of every text of ``docs`` (doc_id long, text string).

    Returns doc_id, lang_pred and score (0 to 1).  A text that is null or has no letter gets
    ``und`` and 0.  Equally likely languages are settled by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        scorer = LanguageScorer(shared.value)
        for batch in batches:
            found = [scorer.predict(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
