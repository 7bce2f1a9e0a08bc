"""Mix sources to target weights by capped water-filling.

Each source has a weight. The mix shares a budget of words by weight; a source
whose share exceeds ``max_epochs`` times its size is clamped there, and the
excess goes to the others by weight, until none is above its clamp. A source's
target then becomes whole repetitions of all its documents plus one more copy
of a seeded part of them, chosen so that the source's words meet the target.

The seeded part takes the same share of every size class, large documents
first; what a class misses or exceeds is made up in the next. Within a class it
is a prefix of hash buckets: words are summed per source, class and bucket, so
no task ever holds a whole source, however large.

All steps are DataFrame expressions. Odd input: a null text has size 0 and is
taken as often as its source's other documents; a null source is a source of
its own; repeated rows are each taken; an empty table gives an empty mix. Other
columns pass through; columns named as the ones added here are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.common import WORD, global_rank, stage

BUCKETS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(key: str, text: str, seed: int) -> Column:
    """What decides about a document's seeded copy: its size class (by powers
    of two) and a hash bucket; rows alike in both columns agree."""
    size = F.coalesce(F.octet_length(text), F.lit(0))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(BUCKETS))
    return F.struct(F.floor(F.log2(size + 1)).cast("int").alias("class"), bucket.cast("int").alias("bucket"))


def cyclic_weights(sources: DataFrame, weights: list[float], source: str = "source") -> DataFrame:
    """Weights repeating over the sources in code-point order, null last."""
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = global_rank(sources.select(source).distinct(), source)
    return ranked.select(source, F.get(turn, (F.col("rank") % len(weights)).cast("int")).alias("weight"))


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources(source_size, weight, ...)``, a stored table
    with one row per source. Every round sums the clamped sizes and the free
    weights; only those two sums reach the driver."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        above = cap <= F.lit(level) * F.col("weight")
        row = sources.agg(
            F.count_if(above).alias("n"),
            F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)).alias("used"),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)).alias("free"),
        ).first()
        if row["n"] == clamped or row["free"] == 0:
            break
        clamped, level = row["n"], (budget - row["used"]) / row["free"]
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))


def class_cuts(classes: Column, share: Column) -> Column:
    """For ``classes(class, words, cells(bucket, middle, words))`` in order, the
    bucket below which documents are taken once more to reach ``share`` of all
    words; ``middle`` counts the words up to the middle of a bucket."""

    def step(acc, c):
        wanted = acc["carry"] + share * c["words"]
        taken = F.filter(c["cells"], lambda x: x["middle"] <= wanted)
        cut = F.struct(c["class"].alias("class"), F.coalesce(F.array_max(taken["bucket"]) + 1, F.lit(0)).alias("cut"))
        left = wanted - F.aggregate(taken["words"], F.lit(0.0), lambda a, x: a + x)
        return F.struct(left.alias("carry"), F.concat(acc["cuts"], F.array(cut)).alias("cuts"))

    start = F.struct(F.lit(0.0).alias("carry"), F.array().cast("array<struct<class:int,cut:int>>").alias("cuts"))
    return F.aggregate(classes, start, step, lambda acc: acc["cuts"])


def plan_mix(
    sized: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 3.0, source: str = "source"
) -> DataFrame:
    """The mix of ``sized(source, size, draw)``: per source and size class the
    ``source_size``, ``target``, ``whole`` (repetitions of every document) and
    ``cut`` (documents in lower buckets are taken once more)."""
    cells = sized.groupBy(source, F.col("draw.class").alias("class"), F.col("draw.bucket").alias("bucket"))
    cells = stage(cells.agg(F.sum("size").alias("words")), "mix")
    w = weights.select(F.col(source).alias("__source"), "weight")
    sizes = cells.groupBy(source).agg(F.sum("words").alias("source_size"))
    sources = stage(sizes.join(w, F.col(source).eqNullSafe(F.col("__source"))).drop("__source"), "mix")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    filled = water_fill(sources, share * total, max_epochs).withColumn("epochs", epochs)
    # At most BUCKETS rows per source and class.
    upto = Window.partitionBy(source, "class").orderBy("bucket")
    classes = (
        cells.withColumn("middle", F.sum("words").over(upto) - F.col("words") / 2)
        .groupBy(source, "class")
        .agg(
            F.sum("words").alias("words"),
            F.sort_array(F.collect_list(F.struct("bucket", "middle", F.col("words").cast("double").alias("words")))).alias("cells"),
        )
        .groupBy(F.col(source).alias("__source"))
        .agg(F.sort_array(F.collect_list(F.struct("class", "words", "cells")), asc=False).alias("classes"))
    )
    planned = filled.join(classes, F.col(source).eqNullSafe(F.col("__source"))).select(
        source,
        "source_size",
        "target",
        F.floor("epochs").alias("whole"),
        F.inline(class_cuts(F.col("classes"), F.col("epochs") - F.floor("epochs"))),
    )
    return stage(planned, "mix")


def apply_mix(docs: DataFrame, plan: DataFrame, source: str = "source", drawn: str = "draw") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with their draw."""
    p = plan.select(F.col(source).alias("__source"), "source_size", "target", "whole", "class", "cut")
    docs = docs.drop("source_size", "target", "copies")
    same = F.col(source).eqNullSafe(F.col("__source")) & (F.col(f"{drawn}.class") == F.col("class"))
    copies = F.col("whole") + (F.col(f"{drawn}.bucket") < F.col("cut")).cast("long")
    return docs.join(p, same, "left").withColumn("copies", copies).drop("__source", "whole", "class", "cut")
