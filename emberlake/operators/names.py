"""The most similar known name for each name that matches none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.operators.bounded import broadcast_if_small
from emberlake.session import checkpointed

# Known names compared at once with a name that is far from all of them.
BLOCK_NAMES = 1000


def folded(name: Column | str) -> Column:
    """A name as it is compared: lower case, spaces for underscores, no outer white space."""
    return F.regexp_replace(F.lower(F.replace(F.col(name) if isinstance(name, str) else name, F.lit("_"), F.lit(" "))), r"^\s+|\s+$", "")


def _with_shortened(names: DataFrame) -> DataFrame:
    """Every name (column ``form``) once for each string left by deleting up to two characters, as ``short``."""
    shorten = "if({0} = '', array(), transform(sequence(1, length({0})), i{1} -> concat(substring({0}, 1, i{1} - 1), substring({0}, i{1} + 1))))"
    once, twice = shorten.format("form", 1), f"flatten(transform(once, s -> {shorten.format('s', 2)}))"
    named = names.withColumn("once", F.expr(once))
    return named.withColumn("short", F.explode(F.array_distinct(F.concat(F.array("form"), "once", F.expr(twice))))).drop("once")


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """The known name with the least edit distance for every name.

    ``names`` has a string column ``name`` of distinct values and ``known`` a string column
    ``known``; both are compared as ``folded`` gives them.  Returns name, suggestion and
    distance, the characters to insert, delete or replace.  Of equally near names the first
    in code-point order is suggested.  A null name, or an empty ``known``, gives nulls.

    Two names at most two edits apart share a string that deletions leave, so an equality join
    finds them.  Only names without so near a match are compared with all known names, which
    come in blocks and give one row per block.
    """
    names = names.select("name", folded("name").alias("form"))
    known = checkpointed(known.where(F.col("known").isNotNull()).groupBy(folded("known").alias("form")).agg(F.min("known").alias("known")))
    longest = known.agg(F.max(F.length("form")).alias("longest"))
    short = names.join(F.broadcast(longest), F.length("form") <= F.col("longest") + 2).drop("longest")
    met = _with_shortened(short).join(broadcast_if_small(_with_shortened(known.select(F.col("form"), "known")).withColumnRenamed("form", "known_form")), "short")
    distance = F.levenshtein("form", "known_form")
    best = lambda c: F.min(c).alias("best")
    near = checkpointed(met.where(distance <= 2).groupBy("name").agg(best(F.struct(distance.alias("distance"), "known"))))
    blocks = known.groupBy((F.xxhash64("form") % max(1, known.count() // BLOCK_NAMES)).alias("block")).agg(F.collect_list(F.struct("form", "known")).alias("block_names"))
    nearest = F.array_min(F.transform("block_names", lambda k: F.struct(F.levenshtein(F.col("form"), k["form"]).alias("distance"), k["known"].alias("known"))))
    far = names.where(F.col("name").isNotNull()).join(near, "name", "left_anti").crossJoin(broadcast_if_small(blocks)).groupBy("name").agg(best(nearest))
    return names.join(near.unionByName(far), "name", "left").select("name", F.col("best.known").alias("suggestion"), F.col("best.distance").alias("distance"))
