"""Prepare a training corpus from raw documents.

The stages run in the order of :data:`STAGES`. Each takes the session, the
documents that the stage before kept, and the folder with the other tables, and
returns documents; :func:`run` stores the documents after each stage, so a lost
executor or a failed stage costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm import decontamination, line_templates, quality_rules, simhash, source_mix
from brewlake.llm.common import stage, table

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MIX_SEED = 20240


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base check and the cutoffs learned from labels."""
    measured = stage(quality_rules.text_statistics(docs), "pipeline")
    cutoffs = stage(quality_rules.risk_cutoffs(measured, table(spark, folder, "labels")), "pipeline")
    return quality_rules.apply_cutoffs(measured, cutoffs).where("kept").select(docs.columns)


def drop_template_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that recur across documents."""
    cleaned = line_templates.drop_recurring_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every near-duplicate group: the one with the smallest id, and
    of several texts with that id, one text; rows without an id stay."""
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("content")))
    marked = docs.withColumn("__row", row)
    groups = simhash.near_duplicates(marked, shingle=4, max_bits=4, key="__row")
    dropped = stage(groups.where("__row != component_id").select("__row").distinct(), "pipeline")
    # Rows without an id get a number of their own, so that they are not taken for equal.
    own = F.when(F.col("__row").isNull(), F.monotonically_increasing_id())
    kept = marked.join(dropped, "__row", "left_anti").withColumn("__own", own)
    return kept.dropDuplicates(["__row", "__own"]).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    found = decontamination.find_benchmark(docs, table(spark, folder, "benchmark"))
    return found.where(~decontamination.contaminated()).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The final mix: every document as often as its source's target asks, with
    the number of the ``copy``."""
    drawn = docs.withColumn("draw", source_mix.draw("doc_id", "text", MIX_SEED))
    sized = drawn.select("source", "draw", source_mix.word_count(F.col("text")).alias("size"))
    plan = source_mix.plan_mix(sized, source_mix.cyclic_weights(docs, SOURCE_WEIGHTS))
    mixed = source_mix.apply_mix(drawn, plan).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_template_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, folder), "pipeline")
    return docs
