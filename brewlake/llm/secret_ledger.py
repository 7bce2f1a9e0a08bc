"""Find secrets in every version of every file, scanning each content once.

Texts are content-addressed: a blob is the SHA-256 of a text. A ledger table
records which blobs were scanned with which version of the rules and what was
found. A scan takes the distinct blobs the ledger lacks for the current rules
version, scans only those, appends them to the ledger, and joins the findings
back to every path (row) that has the blob.

Copies of a blob are collapsed before the shuffle, so a text held by a large
share of all rows costs one scan. Odd input: null texts count as empty; rows
with null or repeated keys each get their findings; other columns pass through
except one named ``spans``, which is replaced; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.llm.common import stage

# Kinds in their order of report. Change the version with any pattern.
RULES_VERSION = "3"
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
    "private_key": re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    "web_token": re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    "url_login": re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/:@]{1,100}@", re.ASCII),
}
KINDS = ["assign", *PATTERNS]
SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType(), False),
            T.StructField("start", T.LongType(), False),
            T.StructField("end", T.LongType(), False),
        ]
    )
)


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    for k, pattern in enumerate(PATTERNS.values(), 1):
        found += [(m.start(), k, m.end()) for m in pattern.finditer(text)]
    return [(KINDS[k], start, end) for start, k, end in sorted(found)]


@F.pandas_udf(SPANS)
def _scan(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [{"kind": k, "start": s, "end": e} for k, s, e in secrets_in(t)])


class SecretLedger:
    """The ledger stored at ``path``, a folder on the shared file system."""

    def __init__(self, spark: SparkSession, path: str, version: str = RULES_VERSION):
        self.spark, self.path, self.version = spark, path, version

    def entries(self) -> DataFrame | None:
        """Scanned blobs of this rules version: ``(blob, spans)``; None before
        the first scan."""
        try:
            ledger = self.spark.read.parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return ledger.where(F.col("version") == self.version).select("blob", "spans")

    def scan(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """Scan what is new in ``rows`` and return them with their ``spans``."""
        content = F.coalesce(F.col(text), F.lit(""))
        blob = F.unhex(F.sha2(content, 256))
        blobs = rows.select(blob.alias("blob"), content.alias("text"))
        before = self.entries()
        if before is not None:
            # Hashes decide what is new, so that the texts of known blobs aren't shuffled.
            new = blobs.select("blob").distinct().join(before, "blob", "left_anti")
            blobs = blobs.join(stage(new, "blobs"), "blob", "left_semi")
        unseen = blobs.groupBy("blob").agg(F.first("text").alias("text"))
        unseen.select("blob", F.lit(self.version).alias("version"), _scan("text").alias("spans")).write.mode(
            "append"
        ).parquet(self.path)
        found = self.entries().where(F.size("spans") > 0).groupBy("blob").agg(F.first("spans").alias("spans"))
        none = F.array().cast(SPANS)
        return (
            rows.drop("spans")
            .withColumn("__blob", blob)
            .join(found.withColumnRenamed("blob", "__found"), F.col("__blob") == F.col("__found"), "left")
            .withColumn("spans", F.coalesce("spans", none))
            .drop("__blob", "__found")
        )


def span_list(spans, kinds: Iterable[str] | None = None):
    """Spans (of some kinds) as ``kind:start:end`` joined by commas."""
    if kinds is not None:
        wanted = list(kinds)
        spans = F.filter(spans, lambda s: s["kind"].isin(wanted))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
