"""Toxicity scores from gradient-boosted trees over dense text features.

The features are rates, so long and short texts compare: insults from a fixed word list,
words with a learned beginning (insults inflect), insults close to a second person, capitals, punctuation and disguised spellings.
The trees' output is mapped to a probability by isotonic regression on rows they did not see.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.session import checkpointed, parallelism

# Labelled rows used for learning: the lexicon, the trees and the calibration take a third each.
SAMPLE_ROWS = 24_000
# The learned list of word beginnings: their letters, the toxic documents that one needs, and
# the log odds among which the learning rows choose.
SHORTEST_STEM, LONGEST_STEM = 4, 7
LEAST_DOCUMENTS = 5
LOG_ODDS = [1.0, 1.5, 2.0, 2.5, 3.0, 4.0, 5.0]
# Words whose look-up a task remembers.
REMEMBERED_WORDS = 200_000
THRESHOLD = 0.3
NEAR_WORDS = 5

# Common insults and the second-person words of the languages handled.
INSULTS = """asshole bastard bitch clown coward cretin crap creep damn disgusting dumb dumbass fool fuck fucking garbage
hate idiot idiotic imbecile jerk kill liar loser moron nazi pathetic pig scum shit shut stupid trash ugly vermin worthless
abschaum arschloch dumm idioten scheisse connard imbécile merde salaud basura estúpido idiota imbécil mierda""".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine euch tu te toi ton ta tes vous votre ti tus usted ustedes".split()
# Characters put in place of letters to disguise a word.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

WORDS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+[0134579@$!*#]+[^\W\d_]+[\w@$!*#]*|[01345@$!]+[^\W\d_]{2,}[\w@$!*#]*")

FEATURES = ["insults", "learned", "insult_count", "learned_count", "addressed", "second_person", "capitals", "exclamations", "punctuation",
            "digits", "disguised", "disguised_insults", "words"]


def stem_matcher(stems: list[str]) -> Callable[[str], bool]:
    """A function that tells whether a word begins with one of ``stems``."""
    listed = frozenset(stems)
    sizes = sorted({len(s) for s in stems})
    return lru_cache(REMEMBERED_WORDS)(lambda word: any(word[:n] in listed for n in sizes))


def features_of(text: str, learned: Callable[[str], bool]) -> list[float]:
    """The features of one text, in the order of FEATURES; ``learned`` marks learned words."""
    words = WORDS.findall(text.lower())
    total = len(words) or 1
    insults = [i for i, w in enumerate(words) if w in _INSULTS]
    known = sum(map(learned, words))
    persons = np.array([i for i, w in enumerate(words) if w in _PERSONS])
    addressed = 0
    if len(persons) and insults:
        near = np.searchsorted(persons, np.array(insults) - NEAR_WORDS)
        addressed = int((persons[np.minimum(near, len(persons) - 1)] <= np.array(insults) + NEAR_WORDS)[near < len(persons)].sum())
    counts = np.bincount(np.frombuffer(text.encode("utf-8"), np.uint8), minlength=256)
    letters = counts[65:91].sum() + counts[97:123].sum() or 1
    length = len(text) or 1
    disguised = DISGUISED.findall(text)
    revealed = sum(w in _INSULTS or learned(w) for w in map(_reveal, disguised))
    return [len(insults) / total, known / total, len(insults), known, addressed / total, len(persons) / total, counts[65:91].sum() / letters,
            counts[33] / length, (counts[33:48].sum() + counts[58:65].sum()) / length, counts[48:58].sum() / length,
            len(disguised) / total, revealed / total, float(np.log1p(total))]


_INSULTS, _PERSONS, _TABLE = frozenset(INSULTS), frozenset(SECOND_PERSON), str.maketrans(DISGUISES)


def _reveal(word: str) -> str:
    return word.lower().rstrip("!").translate(_TABLE)


def with_features(docs: DataFrame, learned: list[str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` (longs) and the features of each row's text; a null text is empty."""
    def run(batches):
        matches = stem_matcher(learned)
        for batch in batches:
            rows = [features_of(text.as_py() or "", matches) for text in batch["text"]]
            columns = np.array(rows, np.float64).reshape(-1, len(FEATURES)).T
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *map(pa.array, columns)], [*keep, *FEATURES])

    schema = ", ".join([*(f"{c} long" for c in keep), *(f"{f} double" for f in FEATURES)])
    return docs.select(*(F.col(c).cast("long") for c in keep), "text").mapInArrow(run, schema)


def learn_stems(sample: DataFrame, judged: DataFrame) -> list[str]:
    """Word beginnings of toxic documents that hardly occur in others, from all rows of ``sample``.

    How rare they must be in others is settled on the rows of ``judged``: by the log odds at which
    holding such a word tells toxic documents best.  Finding them weighs twice as much as false
    alarms do (F2 measure), since the trees can still correct those.  Each beginning is the
    shortest that sets toxic documents apart, so it covers all forms of a word.
    """
    stems = f"flatten(transform(split(lower(text), '[^\\\\p{{L}}]+'), w -> transform(sequence({SHORTEST_STEM}, {LONGEST_STEM}), n -> left(w, n))))"
    each = F.explode(F.array_distinct(F.expr(stems))).alias("stem")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = (sample.select("toxic", each).where("stem != ''").groupBy("stem")
              .agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c")))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    strong = checkpointed(counts.where(F.col("t") >= LEAST_DOCUMENTS).select("stem", odds.alias("odds")).where(F.col("odds") >= min(LOG_ODDS)))
    best = judged.select("doc_id", "toxic", each).join(strong, "stem").groupBy("doc_id", "toxic").agg(F.max("odds").alias("odds"))
    found = best.agg(*(F.count_if((F.col("odds") >= bar) & (F.col("toxic") == kind)) for bar in LOG_ODDS for kind in (1, 0))).first()
    every = judged.where("toxic = 1").count()
    measure = [5 * right / max(1, right + wrong + 4 * every) for right, wrong in zip(found[::2], found[1::2])]
    # Of equally good bars the highest.
    bar = max(zip(measure, LOG_ODDS))[1]
    strong = strong.where(F.col("odds") >= bar)
    shorter = F.explode(F.expr("transform(sequence(0, length(stem) - 1), n -> left(stem, n))")).alias("shorter")
    longer = strong.select(F.col("stem").alias("longer"), shorter).join(strong.select(F.col("stem").alias("shorter")), "shorter").select("longer")
    return sorted(r["stem"] for r in strong.join(longer, F.col("stem") == F.col("longer"), "left_anti").collect())


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict:
    """Fit the scorer on ``docs`` (doc_id long, text) and ``labels`` (doc_id, toxic 0 or 1).

    Learns from at most ``sample_rows`` labelled rows, spread evenly by a hash of doc_id.
    Returns the learned word beginnings, the trees and the calibration; without two classes of labels
    to learn from, a constant score.
    """
    mark = F.xxhash64(F.col("doc_id"), F.lit("toxicity sample"))
    chosen = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic", mark.alias("mark"))
    chosen = chosen.orderBy("mark").limit(sample_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # At most sample_rows ids and labels are broadcast.
    sample = checkpointed(texts.join(F.broadcast(chosen), "doc_id").withColumn("fold", F.pmod("mark", F.lit(3))))
    learned = learn_stems(sample.where("fold = 0"), sample.where("fold = 1"))
    table = checkpointed(with_features(sample.where("fold > 0"), learned, ["doc_id", "toxic", "fold"]).repartition(parallelism(docs.sparkSession), "doc_id"))
    classes = {(r["fold"], r["toxic"]) for r in table.select("fold", "toxic").distinct().collect()}
    if len(classes) < 4:
        share = sample.agg(F.avg("toxic")).first()[0]
        return {"stems": learned, "constant": float(share or 0.0)}
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=7)
    fitted = trees.fit(assembler.transform(table.where("fold = 1")))
    model = PipelineModel(stages=[assembler, fitted])
    raw = model.transform(table.where("fold = 2")).select(vector_to_array("probability")[1].alias("raw"), F.col("toxic").cast("double"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(raw)
    return {"stems": learned, "trees": model, "calibration": calibration}


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """Score every text of ``docs`` (doc_id long, text string).

    Returns doc_id, score (the calibrated probability of being toxic) and predicted (1 from a
    score of 0.3 on).  Null and empty texts are scored by their features, all zero.
    """
    table = with_features(docs, model["stems"], ["doc_id"])
    if "constant" in model:
        scored = table.select("doc_id", F.lit(model["constant"]).alias("score"))
    else:
        raw = model["trees"].transform(table).select("doc_id", vector_to_array("probability")[1].alias("raw"))
        scored = model["calibration"].transform(raw).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
