"""Quality rules with risk-controlled cutoffs.

Every document gets text statistics, a fixed base check, and one junk score, its
worst ratio among the :data:`RULES`. The score's cutoff is chosen from human
labels per stratum (by default the language). Cutoffs are tried from lenient to
strict on the labelled good documents; a cutoff is accepted while an exact
binomial test rejects "this cutoff loses more than ``max_loss`` of the good
documents". They are tested in a fixed order and testing stops at the first
failure, which keeps the error level; the level is divided by the number of
strata (Bonferroni). With probability ``1 - error`` no stratum then loses more
than ``max_loss`` of its good documents. A stratum with too few labels (about
220 good ones for four strata) gets no cutoff, and its documents only meet the
base check.

All steps are DataFrame expressions. Odd input: a null text has no words; null
strata form their own stratum; labels that repeat a document count once (the
best label counts); labels without a document are ignored; empty tables give
empty results. Other columns pass through, whatever their names, except that
the columns added here replace columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.common import let, words_of

WINDOW = 8
# Each ratio over the level at which a text is usually given up as junk: symbols
# per character, repeated words per word, repeated lines per word.
RULES = {
    "symbols": lambda: F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)) / 0.1,
    "repeats": lambda: F.col("n_repeat_words") / F.greatest(F.col("n_words"), F.lit(1)) / 0.3,
    "lines": lambda: F.col("n_dup_lines") / F.greatest(F.col("n_words"), F.lit(1)) / 0.05,
}
# Candidate cutoffs from lenient to strict; a document above a cutoff fails.
CUTOFFS = [round(5 * 0.8**i, 4) for i in range(18)]
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or
    more in the same text, the first occurrence included."""

    def covered(windows: Column) -> Column:
        in_order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            def same(x, j):
                return F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))

            return F.sort_array(
                F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])
            )

        return let(
            let(in_order, starts),
            lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        )

    def of_hashes(h: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]),
        )
        return let(
            windows,
            lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)),
        )

    return F.when(F.size(words) < WINDOW + 1, F.lit(0).cast("long")).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)
    )


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics the rules use (:data:`STATS`) to every row."""
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stats = let(
        words_of(t),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    n_symbols = F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).cast("long")
    n_dup_lines = let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    out = docs.withColumn("__stats", stats)
    out = out.withColumns(
        {
            "n_words": F.col("__stats.n_words"),
            "word_chars": F.col("__stats.word_chars"),
            "n_symbols": n_symbols,
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": F.col("__stats.n_repeat_words"),
        }
    ).drop("__stats")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return out.withColumn("base_failed", failed)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Exact P(X <= k) for X ~ Binomial(n, p), summed in log space; 1 where k
    is at least the mean, which no test accepts."""
    import math

    odds = p / (1 - p)
    first = n * F.lit(math.log1p(-p))

    def step(acc, i):
        term = acc["term"] + F.log((n - i + 1) / i * F.lit(odds))
        top = F.greatest(term, acc["total"])
        total = top + F.log1p(F.exp(F.least(term, acc["total"]) - top))
        return F.struct(term.alias("term"), total.alias("total"))

    summed = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("term"), first.alias("total")),
        step,
        lambda acc: F.exp(acc["total"]),
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(summed)


def junk_score() -> Column:
    return F.greatest(*[ratio() for ratio in RULES.values()])


def risk_cutoffs(
    stats: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    label: str = "quality",
    stratum: str = "lang",
    max_loss: float = 0.02,
    error: float = 0.05,
    min_lift: float = 5.0,
) -> DataFrame:
    """One row per stratum with an accepted cutoff: ``(stratum, cutoff, good,
    lost, bad, caught)``. Among the accepted cutoffs, the one is taken whose share
    of bad documents rejected exceeds that of good ones most, the most lenient of
    equals. A stratum where no cutoff rejects bad documents ``min_lift`` times as
    often as good ones gets none."""
    judged = labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("__good")).where("__good >= 0")
    held = (
        stats.where(~F.col("base_failed"))
        .select(key, F.col(stratum).alias("stratum"), junk_score().alias("score"))
        .join(judged, key)
    )
    good = F.col("__good") == 1
    lost = [F.count_if(good & (F.col("score") > c)).alias(f"lost{i}") for i, c in enumerate(CUTOFFS)]
    caught = [F.count_if(~good & (F.col("score") > c)).alias(f"caught{i}") for i, c in enumerate(CUTOFFS)]
    counts = held.groupBy("stratum").agg(F.count_if(good).alias("good"), F.count_if(~good).alias("bad"), *lost, *caught)
    each = [
        F.struct(F.lit(c).alias("cutoff"), F.col(f"lost{i}").alias("lost"), F.col(f"caught{i}").alias("caught"))
        for i, c in enumerate(CUTOFFS)
    ]
    tried = counts.select("stratum", "good", "bad", F.explode(F.array(*each)).alias("t")).select("stratum", "good", "bad", "t.*")
    strata = counts.agg(F.greatest(F.count("*"), F.lit(1)).alias("strata"))
    # One row per stratum and cutoff, and a single number of strata.
    tests = tried.join(F.broadcast(strata)).withColumn(
        "ok", binomial_tail(F.col("lost"), F.col("good"), max_loss) <= error / F.col("strata")
    )
    so_far = Window.partitionBy("stratum").orderBy(F.desc("cutoff"))
    separates = F.col("caught") * F.col("good") > min_lift * F.col("lost") * F.col("bad")
    gain = F.col("caught") / F.col("bad") - F.col("lost") / F.col("good")
    return (
        tests.withColumn("ok", F.min("ok").over(so_far))
        .where(F.col("ok") & separates)
        .groupBy("stratum")
        .agg(F.max_by(F.struct("cutoff", "good", "lost", "bad", "caught"), F.struct(gain, "cutoff")).alias("b"))
        .select("stratum", "b.*")
    )


def apply_cutoffs(stats: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``kept``: false where the base check fails or the junk score exceeds
    the cutoff of the row's stratum. ``cutoffs`` should be a stored table: it has
    one row per stratum, and Spark broadcasts it if it is small."""
    named = cutoffs.select(F.col("stratum").alias("__stratum"), F.col("cutoff").alias("__cutoff"))
    joined = stats.join(named, F.col(stratum).eqNullSafe(F.col("__stratum")), "left")
    failed = F.col("base_failed") | F.coalesce(junk_score() > F.col("__cutoff"), F.lit(False))
    return joined.withColumn("kept", ~failed).drop("__stratum", "__cutoff")
