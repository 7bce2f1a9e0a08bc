"""The clean directory, kept current while responses of fetch runs arrive.

Responses are kept by run. A micro-batch judges the runs that it touches anew, over
all their responses so far, and stores their records in one commit: all of a
complete run's, none of an incomplete one's. Only a run's last verdict counts, so a
later response can also withdraw a run. Responses logged or delivered twice change
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake import schema as S
from brewlake.plans import layers as L
from brewlake.session import checkpoint_root
from brewlake.sources import pages as P
from brewlake.sources.tables import TableSpec, committed_versions, read_versions, version_tag, write_replace_schema

PLACE_IN_RUN = ["page", "position"]
DIRECTORY_SCHEMA = ", ".join(f"{c} string" for c in S.SILVER_COLUMNS) + ", fetch_id long"


class RunSink:
    """``foreachBatch`` target that keeps the runs' records under ``root``. Earlier
    commits are folded into one every ``fold_every`` micro-batches."""

    def __init__(self, root: str, fold_every: int = 20):
        self.responses = f"{root.rstrip('/')}/responses"
        self.runs = TableSpec("RUN_RECORDS", f"{root.rstrip('/')}/runs")
        self.fold_every = fold_every

    def _commits(self, spark: SparkSession, before: int | None = None) -> list[str]:
        """The commits to read: the last fold and what came after it. A micro-batch
        delivered again replaces its first commit."""
        by_batch: dict[int, str] = {}
        for version in committed_versions(spark, self.runs):
            kind, number = version_tag(version).split("-")
            if kind == "fold":
                by_batch = {b: v for b, v in by_batch.items() if b > int(number)}
            by_batch[int(number)] = version
        return [v for b, v in sorted(by_batch.items()) if before is None or b < before]

    def records(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """Every run's last verdict: its records, or one row without any."""
        commits = self._commits(spark, before)
        if not commits:
            return None
        rows = read_versions(spark, self.runs, commits)
        last = rows.groupBy("fetch_id").agg(F.max("batch").alias("batch"))
        return rows.join(last, ["fetch_id", "batch"], "left_semi")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        if len(self._commits(spark, batch_id)) >= self.fold_every:
            write_replace_schema(self.records(spark, batch_id), self.runs, tag=f"fold-{batch_id - 1}")
        batch.write.mode("append").partitionBy("fetch_id").parquet(self.responses)
        touched = batch.select("fetch_id").distinct()
        low, high = touched.agg(F.min("fetch_id"), F.max("fetch_id")).first()
        if low is None:
            return
        # The range keeps the scan to the folders of nearby runs.
        arrived = spark.read.schema(S.PAGES_SCHEMA).parquet(self.responses).where(F.col("fetch_id").between(low, high))
        arrived = arrived.join(touched, "fetch_id", "left_semi")
        began = arrived.groupBy("fetch_id").agg(F.min("fetched_at").alias("began"))
        found = P.accepted_records(P.decoded_outcomes(arrived)).select("fetch_id", *PLACE_IN_RUN, *S.SOURCE_COLUMNS)
        judged = began.join(found, "fetch_id", "left").withColumn("batch", F.lit(batch_id).cast("long"))
        write_replace_schema(judged, self.runs, tag=f"batch-{batch_id}")

    def directory(self, spark: SparkSession) -> DataFrame:
        """One clean row per listing, from the last complete run that has it and the
        last place in that run."""
        records = self.records(spark)
        if records is None:
            return spark.createDataFrame([], DIRECTORY_SCHEMA)
        order = F.struct("began", "fetch_id", *PLACE_IN_RUN)
        fields = F.struct("fetch_id", *[c for c in S.SOURCE_COLUMNS if c != "id"])
        last = records.where("id != ''").groupBy("id").agg(F.max_by(fields, order).alias("last"))
        return L.clean_rows(last.select("id", "last.*"), keep=["fetch_id"]).drop(*S.AUDIT_COLUMNS)


def run_directory_stream(responses: DataFrame, sink: RunSink, checkpoint: str) -> None:
    """Take over all responses that are there, then stop."""
    writer = responses.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
