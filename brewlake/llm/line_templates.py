"""Drop recurring lines by a log-template tree.

Lines are sorted into a tree of fixed depth: first by their number of tokens,
then by their first ``DEPTH`` tokens, where a token with a digit counts as
variable. A leaf can hold many templates. The first tokens are the same
throughout a leaf and say nothing about its lines, so each line is described by
the tokens after them: of these, the half that most lines of the leaf hold at
the same positions (two at least) are constant and make up the line's template,
and the others vary. Tokens are taken by their number of lines because the
words of a template are more frequent than the values put into it. A template
must say something of its own: among all its lines, the words that stay the same
after the first tokens must include as many of ``TELLING`` characters or more as
there are stretches that vary, so that function words which unrelated sentences
share ("This is a map of the town") don't make a template. Lines without
enough frequent tokens have their own text (digits generalised) as template, and
lines in which most tokens hold digits have none. Besides, every line counts by
its exact words, however short or numeric it is.

A template or wording found in ``min_docs`` documents with different texts is
recurring; for a line of more than ``passage`` words, two different texts that
hold it word for word are enough. Recurring lines are dropped from every
document except the one with the smallest key, so no passage disappears from
the corpus altogether.

All steps are DataFrame expressions; only leaves with enough lines are broken
up into tokens. Odd input: null texts stay null; blank lines and documents
without a key are left as they are; repeated rows are treated alike; other
columns pass through, ``n_lines`` and ``n_dropped`` are replaced; an empty
table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.common import WORD, let, stage, words_of

DEPTH = 3
TELLING = 4
VARIABLE = "<*>"
NO_LEAF = 0


def parsed_lines(docs: DataFrame, key: str, text: str, min_tokens: int) -> DataFrame:
    """One row per line with words: the document, the line's number and text,
    how many words it has, a hash of them, and its leaf of the tree
    (:data:`NO_LEAF` below ``min_tokens``)."""
    lines = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("doc"), F.xxhash64(text).alias("content"), F.posexplode(F.split(text, "\n")).alias("no", "line")
    )

    def parts(tokens):
        start = F.xxhash64(F.size(tokens), *[masked(F.get(tokens, F.lit(i))) for i in range(DEPTH)])
        return F.struct(
            F.size(tokens).alias("size"),
            F.xxhash64(tokens).alias("wording"),
            F.when(F.size(tokens) >= min_tokens, start).otherwise(NO_LEAF).alias("leaf"),
        )

    parsed = lines.where(F.col("line").rlike(WORD)).withColumn("parts", let(words_of(F.col("line")), parts))
    # A leaf that cannot be null keeps joins from parsing every line twice to test for nulls.
    leaf = F.coalesce("parts.leaf", F.lit(NO_LEAF))
    return parsed.select("doc", "content", "no", "line", "parts.size", "parts.wording", leaf.alias("leaf"))


def masked(token):
    return F.when(token.rlike("[0-9]"), VARIABLE).otherwise(token)


def shared_templates(lines: DataFrame, min_docs: int) -> DataFrame:
    """``(variant, shared)`` for ``lines(variant, leaf, tokens)``: the template
    of every variant that has enough frequent tokens after the first ones."""
    variants = stage(lines.groupBy("variant", "leaf", "tokens").agg(F.count("*").alias("n")), "templates")
    after = F.size("tokens") - DEPTH
    fixed = F.least(after, F.greatest(F.lit(2), F.ceil(after / 2))).cast("int")
    tokens = (
        variants.select("variant", "leaf", "n", fixed.alias("fixed"), F.posexplode("tokens").alias("at", "token"))
        .where((F.col("at") >= DEPTH) & (F.col("token") != VARIABLE))
        .select("variant", "leaf", "n", "fixed", F.xxhash64("leaf", "at", "token").alias("held"))
    )
    frequent = stage(tokens.groupBy("held").agg(F.sum("n").alias("all")).where(F.col("all") >= min_docs), "templates")
    by_count = F.sort_array(F.collect_list(F.struct("all", "held")), asc=False)
    named = (
        tokens.join(frequent, "held")
        .groupBy("variant", "leaf", "fixed")
        .agg(by_count.alias("held"))
        .where(F.size("held") >= F.col("fixed"))
        .select("variant", F.xxhash64("leaf", F.sort_array(F.slice("held.held", F.lit(1), F.col("fixed")))).alias("shared"))
    )
    named = stage(named, "templates")
    return named.join(telling_templates(variants.join(named, "variant").select("shared", "tokens")), "shared", "left_semi")


def telling_templates(lines: DataFrame) -> DataFrame:
    """The ``shared`` templates of ``lines(shared, tokens)`` with at least as many
    telling words as stretches that vary."""
    places = lines.select("shared", F.posexplode("tokens").alias("at", "token")).where(F.col("at") >= DEPTH)
    same = (F.min("token") == F.max("token")) & (F.min("token") != VARIABLE)
    places = places.groupBy("shared", "at").agg(same.alias("same"), (same & (F.length(F.min("token")) >= TELLING)).alias("telling"))
    templates = places.groupBy("shared").agg(
        F.sort_array(F.collect_list(F.struct("at", "same"))).alias("places"), F.count_if("telling").alias("telling")
    )

    def begins(place, i):
        return ~place["same"] & F.coalesce(F.get("places", i - 1)["same"], F.lit(True))

    return templates.where(F.col("telling") >= F.size(F.filter("places", begins))).select("shared")


def recurring_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_docs: int = 10,
    min_tokens: int = 4,
    passage: int = 50,
) -> DataFrame:
    """``(doc, content, dropped)``: numbers of the lines to drop per document."""
    parsed = parsed_lines(docs, key, text, min_tokens)
    hashed = stage(parsed.drop("line"), "lines")
    leaves = hashed.where(F.col("leaf") != NO_LEAF).groupBy("leaf").agg(F.count("*").alias("all"))
    leaves = stage(leaves.where(F.col("all") >= min_docs), "leaves")
    tokens = F.transform(words_of(F.col("line")), masked)
    lines = parsed.join(leaves.select("leaf"), "leaf", "left_semi").select("doc", "content", "no", "leaf", tokens.alias("tokens"))
    # Lines of mostly variable tokens, such as rows of numbers, have no template.
    worded = 2 * F.size(F.filter("tokens", lambda t: t != VARIABLE)) >= F.size("tokens")
    lines = stage(lines.withColumn("variant", F.when(worded, F.xxhash64("leaf", "tokens"))), "lines").where("variant is not null")
    templates = stage(shared_templates(lines, min_docs), "templates")
    named = lines.join(templates, "variant", "left").select("doc", "content", "no", F.coalesce("shared", "variant").alias("template"))
    needed = F.when(F.col("size") > passage, 2).otherwise(min_docs)
    exact = hashed.select("doc", "content", "no", F.col("wording").alias("template"), needed.alias("needed"))
    named = stage(named.withColumn("needed", F.lit(min_docs)).unionByName(exact), "lines")
    recurring = (
        named.groupBy("template", "needed", "content")
        .agg(F.min("doc").alias("first"))
        .groupBy("template", "needed")
        .agg(F.count("*").alias("docs"), F.min("first").alias("first"))
        .where(F.col("docs") >= F.col("needed"))
        .select("template", "first")
    )
    return (
        named.join(recurring, "template")
        .where(F.col("doc") != F.col("first"))
        .groupBy("doc", "content")
        .agg(F.collect_set("no").alias("dropped"))
    )


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with the recurring lines taken out of ``text``, and with
    ``n_lines`` and ``n_dropped``."""
    dropped = stage(recurring_lines(docs, key, text, **options), "lines").select(
        F.col("doc").alias("__doc"), F.col("content").alias("__content"), F.col("dropped").alias("__dropped")
    )
    out = docs.drop("n_lines", "n_dropped").join(
        dropped, (F.col(key) == F.col("__doc")) & (F.xxhash64(text) == F.col("__content")), "left"
    )

    def kept(lines):
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__dropped"))
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    lines = F.split(text, "\n")
    return out.withColumns(
        {
            "n_lines": F.coalesce(F.when(F.col(text).isNotNull(), F.size(lines)), F.lit(0)),
            "n_dropped": F.when(F.col("__dropped").isNull(), F.lit(0)).otherwise(F.size("__dropped")),
            text: F.when(F.col("__dropped").isNull(), F.col(text)).otherwise(let(lines, kept)),
        }
    ).drop("__doc", "__content", "__dropped")
