"""Identify languages by Bayesian fusion of text and its surroundings.

The posterior of a language multiplies four kinds of evidence:

* the text: byte trigrams under a smoothed model per language, learned from
  labelled texts; a long text counts as at most ``TEXT_WEIGHT`` trigrams, since
  its trigrams are not independent;
* the language a page declares in its markup, and the suffix of its address,
  each by how often pages of a language (judged by text alone) carry it;
* the host's prior: the languages of its texts, smoothed towards its domain's,
  which are smoothed towards those of all texts.

Declarations, suffixes, domains and hosts are counted with grouped sums, one
row per group. A text without trigrams counts for no language. Odd input: without
text, markup or address, the other evidence decides; rows with null or repeated ids are each judged; without any labelled
text no language is known and the result is null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.llm.common import let, stage
from brewlake.llm.url_aliases import host_of

CELLS = 1 << 15
TEXT_WEIGHT = 40.0
PRIOR_WEIGHT = 20.0


def trigram_cells(text: str | None) -> np.ndarray:
    """The hash cells of a text's byte trigrams, digits and punctuation read as
    spaces; three spaces say nothing."""
    data = np.frombuffer(b" " + text.encode().lower() + b" ", np.uint8) if text else np.zeros(0, np.uint8)
    data = np.where((data >= 128) | ((data >= 97) & (data <= 122)), data, 32).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64)
    code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    code = code[code != 0x202020]
    return ((code * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)


def count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for lang, texts in b.groupby("lang")["text"]:
            n = np.zeros(CELLS, np.int64)
            for t in texts:
                n += np.bincount(trigram_cells(t), minlength=CELLS)
            cells = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "cell": cells, "n": n[cells]})


def train_text_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each cell per language, from all
    rows of ``labelled(text, lang)``. At most ``CELLS`` numbers per language
    reach the driver."""
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = rows.mapInPandas(count_trigrams, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    n = np.full((len(languages), CELLS), 0.5)
    for i, lang in enumerate(languages):
        own = table[table["lang"] == lang]
        n[i, own["cell"].to_numpy()] += own["n"].to_numpy()
    return languages, np.log(n / n.sum(axis=1, keepdims=True)).T.astype(np.float32)


def text_evidence(text: Column, model: np.ndarray) -> Column:
    """Tempered log-likelihood of a text per language; zeros without text."""
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            cells = trigram_cells(t)
            total = np.zeros(model.shape[1])
            for i in range(0, len(cells), 1 << 20):
                total += model[cells[i : i + (1 << 20)]].sum(axis=0, dtype=np.float64)
            out.append(total * min(1.0, TEXT_WEIGHT / max(1, len(cells))))
        return pd.Series(out)

    return of(text)


def page_evidence(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text``, ``declared``, ``host`` and ``suffix`` to raw web pages."""
    text = F.regexp_replace(F.col(html), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    declared = F.lower(F.regexp_extract(html, r"""(?is)<html\b[^>]*\blang\s*=\s*["']?([a-z]{2,3})""", 1))
    host = F.regexp_replace(host_of(F.col(url)), r":\d*$", "")
    return pages.withColumns(
        {
            "text": text,
            "declared": F.when(declared != "", declared),
            "host": F.when(host != "", host),
            "suffix": F.when(host != "", F.substring_index(host, ".", -1)),
        }
    )


def identify_languages(rows: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``rows(text, declared, host, suffix)`` with ``lang``
    and its posterior ``probability``."""
    languages, model = train_text_model(labelled)
    if not languages:
        none = [F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability")]
        return rows.select(*keep, *none)
    k = len(languages)
    read = rows.select(*keep, "declared", "host", "suffix", text_evidence(F.col("text"), model).alias("evidence"))
    # Every trigram makes all languages less likely than 1.
    best = F.when(F.array_max("evidence") < 0, F.array_position("evidence", F.array_max("evidence")) - 1)
    domain = F.substring_index("host", ".", -2)
    read = stage(read.withColumns({"best": best.cast("int"), "domain": domain}), "languages")

    def counts(by: str) -> DataFrame:
        n = F.array(*[F.count_if(F.col("best") == i).cast("double") for i in range(k)])
        return read.where(F.col(by).isNotNull()).groupBy(F.col(by).alias(f"__{by}")).agg(n.alias(f"{by}_n"))

    overall = read.agg(*[F.count_if(F.col("best") == i) for i in range(k)]).first()
    share = [(n + 1) / (sum(overall) + k) for n in overall]
    size = [float(n + 1) for n in overall]

    def smoothed(n: Column, parent: Column) -> Column:
        """Counts smoothed towards the parent's shares; the parent's without."""
        own = let(
            F.aggregate(n, F.lit(0.0), lambda a, x: a + x),
            lambda s: F.zip_with(n, parent, lambda x, p: (x + PRIOR_WEIGHT * p) / (s + PRIOR_WEIGHT)),
        )
        return F.when(n.isNull(), parent).otherwise(own)

    def given(n: Column) -> Column:
        """How much likelier the value is in each language than overall."""
        rate = F.zip_with(n, F.array(*[F.lit(s) for s in size]), lambda x, s: F.log((x + 1) / (s + 2)))
        return F.coalesce(rate, F.array(*[F.lit(0.0)] * k))

    # Domains first, so that the table of hosts carries finished priors.
    hosts = read.where("host is not null").select("host", "domain").distinct()
    domains = counts("domain").withColumn(
        "domain_p", smoothed(F.col("domain_n"), F.array(*[F.lit(s) for s in share]))
    )
    priors = (
        hosts.join(domains, F.col("domain") == F.col("__domain"))
        .join(counts("host"), F.col("host") == F.col("__host"))
        .select("__host", smoothed(F.col("host_n"), F.col("domain_p")).alias("prior"))
    )
    out = read.join(stage(priors, "languages"), F.col("host") == F.col("__host"), "left")
    for by in ("declared", "suffix"):
        out = out.join(stage(counts(by), "languages"), F.col(by) == F.col(f"__{by}"), "left")
    prior = F.transform(F.coalesce("prior", F.array(*[F.lit(s) for s in share])), lambda p: F.log(p))
    score = prior
    for part in (F.col("evidence"), given(F.col("declared_n")), given(F.col("suffix_n"))):
        score = F.zip_with(score, part, lambda a, b: a + b)
    out = out.withColumn("__score", score).withColumn("__top", F.array_max("__score"))
    total = F.aggregate("__score", F.lit(0.0), lambda a, s: a + F.exp(s - F.col("__top")))
    names = F.array(*[F.lit(x) for x in languages])
    return out.select(
        *keep,
        F.get(names, (F.array_position("__score", F.col("__top")) - 1).cast("int")).alias("lang"),
        (1 / total).alias("probability"),
    )
