"""The corpus operators applied to the tables of a folder. Every function takes
``(spark, folder)``, reads whole tables and returns one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm import (
    backoff_lm,
    decontamination,
    language_id,
    license_scan,
    line_templates,
    quality_rules,
    secret_ledger,
    simhash,
    source_mix,
    suffix_dedup,
    url_aliases,
)
from brewlake.llm.common import stage, table
from brewlake.llm.url_aliases import Rule
from brewlake.session import work_dir

# Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MIX_SEED = 20240

URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by a first scan into a new ledger."""
    ledger = secret_ledger.SecretLedger(spark, work_dir(spark, "secrets"))
    rows = ledger.scan(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base = ["assign", "access", "hex"]
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in base]
    spans = F.col("spans")
    return rows.select(
        "doc_id",
        *counts,
        F.sha2(secret_ledger.span_list(spans, base), 256).alias("base_sha256"),
        secret_ledger.span_list(spans).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = quality_rules.text_statistics(table(spark, folder, "documents"))
    stats = stage(docs.select("doc_id", "lang", *quality_rules.STATS), "quality")
    cutoffs = stage(quality_rules.risk_cutoffs(stats, table(spark, folder, "labels")), "quality")
    return quality_rules.apply_cutoffs(stats, cutoffs).drop("lang")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = table(spark, folder, "documents")
    sized = stage(
        docs.select(
            "doc_id",
            "source",
            source_mix.word_count(F.col("text")).alias("size"),
            source_mix.draw("doc_id", "text", MIX_SEED).alias("draw"),
        ),
        "mix",
    )
    plan = source_mix.plan_mix(sized, source_mix.cyclic_weights(sized, SOURCE_WEIGHTS))
    mixed = source_mix.apply_mix(sized, plan)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules and its aliases."""
    judged = url_aliases.judge_urls(table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and web page. Documents serve as labelled
    texts, and their source takes the place of a host."""
    docs, pages = table(spark, folder, "documents"), table(spark, folder, "pages")
    columns = ["doc_id", "page_id", "text", "declared", "host", "suffix"]
    pages = language_id.page_evidence(pages).withColumn("doc_id", F.lit(None).cast("long")).select(columns)
    rows = docs.select(
        "doc_id",
        F.lit(None).cast("long").alias("page_id"),
        "text",
        F.lit(None).cast("string").alias("declared"),
        F.col("source").alias("host"),
        F.lit(None).cast("string").alias("suffix"),
    ).unionByName(pages)
    return language_id.identify_languages(rows, docs, ["doc_id", "page_id"])


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document under a unigram and a backoff model."""
    return backoff_lm.score_texts(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, max_bits=4)


def lines_without_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    docs = line_templates.drop_recurring_lines(table(spark, folder, "documents"))
    return docs.select("doc_id", "n_lines", "n_dropped", "text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur
    again."""
    docs = suffix_dedup.remove_repeated(table(spark, folder, "documents").select("doc_id", "text"), size=200)
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return docs.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document. The score is the best
    match with a notice; a phrase that stands word for word counts as 1."""
    docs = license_scan.find_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    base, starts = F.col("phrases.label"), F.col("phrases.start")
    return docs.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("licenses.label"))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max("licenses.containment"), F.lit(0.0)))
        .alias("score"),
    )
