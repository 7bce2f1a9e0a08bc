"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

Texts are compared as sequences of lower-cased words. Every run of ``WINDOW``
consecutive words of a benchmark item is a pattern (a shorter item is one
pattern). The search looks at the two words that end the current position: a
shift table says how far it may jump because no pattern holds these words
nearer to its end, patterns that end with them are listed in a bucket, and a
direct comparison confirms an occurrence.

Documents are scanned where they lie, without a shuffle. Patterns are
broadcast for at most ``max_words`` benchmark words at a time; a larger
benchmark is searched in several passes over the documents. Odd input: null
texts have no words; items without words match nothing; repeated items count
once, and a null item id is listed as ``null``; other columns pass through
except those named ``n_words``, ``spans`` and ``items``, which are replaced.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.llm.common import stage

WINDOW = 13
# Digits, letters (lower-cased) and all non-ASCII characters make words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType(), False),
        T.StructField(
            "spans",
            T.ArrayType(
                T.StructType([T.StructField("start", T.LongType(), False), T.StructField("end", T.LongType(), False)])
            ),
            False,
        ),
        T.StructField("items", T.ArrayType(T.StringType()), False),
    ]
)


def folded_words(text: str | None) -> list[bytes]:
    return text.encode().translate(_FOLD).split() if text else []


class PatternTable:
    """Patterns of one length with their shift table and suffix buckets."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.patterns: dict[tuple[bytes, ...], set[str]] = defaultdict(set)

    def build(self) -> PatternTable:
        """Fill the tables: the distance of every block from the pattern's end."""
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.bucket: dict[tuple[bytes, ...], dict] = defaultdict(dict)
        for words, items in self.patterns.items():
            for end in range(self.block, self.length + 1):
                block = words[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
            self.bucket[words[-self.block :]][words] = sorted(items)
        del self.patterns
        return self

    def search(self, words: list[bytes]):
        """Yield ``(start, items)`` of every occurrence, left to right."""
        at, size, jump, shift = self.length, self.block, self.length - self.block + 1, self.shift
        while at <= len(words):
            block = tuple(words[at - size : at])
            step = shift.get(block, jump)
            if step:
                at += step
                continue
            # The bucket's hash finds the only pattern that can be equal.
            items = self.bucket[block].get(tuple(words[at - self.length : at]))
            if items:
                yield at - self.length, items
            at += 1


def pattern_tables(items: list[tuple[str, str | None]]) -> list[PatternTable]:
    tables: dict[int, PatternTable] = {}
    for item, text in items:
        words = folded_words(text)
        length = min(WINDOW, len(words))
        if length:
            table = tables.setdefault(length, PatternTable(length))
            for i in range(len(words) - length + 1):
                table.patterns[tuple(words[i : i + length])].add(item)
    return [t.build() for t in tables.values()]


def scan_words(text: str | None, tables: list[PatternTable]) -> dict:
    """Word count, merged word spans inside occurrences, and items found."""
    words = folded_words(text)
    hits, items = [], set()
    for t in tables:
        for start, found in t.search(words):
            hits.append((start, start + t.length))
            items.update(found)
    spans: list[dict] = []
    for start, end in sorted(hits):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"start": start, "end": end})
    return {"n_words": len(words), "spans": spans, "items": sorted(items)}


def _scanner(tables):
    """A column function that scans texts for broadcast pattern tables."""

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan_words(t, tables.value) for t in texts], columns=FOUND.names)

    return scan


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", max_words: int = 2_000_000
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside an occurrence) and ``items``
    (ids of the items with an occurring window) to every row."""
    spark = docs.sparkSession
    bench = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("null")).alias("item"), F.col("text").alias("text")
    ).distinct()
    words = bench.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-words // (2 * max_words)))
    out = docs.drop("n_words", "n_hit", "items")
    for k in range(passes):
        part = bench.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        scan = _scanner(spark.sparkContext.broadcast(pattern_tables([tuple(r) for r in part.collect()])))
        if k == 0:
            out = out.withColumn("__found", scan(text))
        else:
            # Stored between passes, so that a task holds one set of patterns.
            more = stage(out.withColumn("__more", scan(text)), "decontamination")
            both = F.struct(
                F.col("__found.n_words").alias("n_words"),
                F.sort_array(F.concat("__found.spans", "__more.spans")).alias("spans"),
                F.array_sort(F.array_union("__found.items", "__more.items")).alias("items"),
            )
            out = more.withColumn("__found", both).drop("__more")
    n_hit = F.aggregate(
        F.col("__found.spans"),
        F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["upto"], s["end"]).alias("upto"),
            (a["n"] + F.greatest(s["end"] - F.greatest(a["upto"], s["start"]), F.lit(0))).alias("n"),
        ),
        lambda a: a["n"],
    )
    return out.withColumns(
        {"n_words": F.col("__found.n_words"), "n_hit": n_hit, "items": F.col("__found.items")}
    ).drop("__found")


def contaminated(min_share_of: int = 20):
    """At least one word in ``min_share_of`` lies inside a benchmark passage."""
    return (F.col("n_hit") > 0) & (min_share_of * F.col("n_hit") >= F.col("n_words"))
