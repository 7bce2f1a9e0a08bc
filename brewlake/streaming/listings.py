"""Structured Streaming jobs over raw listing rows as they arrive.

* :func:`newest_versions` - a streaming aggregate keeping, per listing id,
  the row that wins the clean layer's newest-row rule. It is one ``min``
  over a struct whose field order encodes the rule (latest stamp first,
  NULL stamps last, then the other columns ascending with NULL last), so it
  is order- and batch-independent, and each micro-batch is partially
  aggregated before its shuffle: a listing with many rows sends one row per
  map task. Late rows with older stamps can never displace a newer row, and
  nothing is dropped for lateness.
* Report tables kept current from those winners by adding, per micro-batch,
  the changed listings' new groups and subtracting their old ones.
* :func:`arrivals_by_day` - event-time day windows without a watermark, so
  late rows still count in their own day.

Output goes through ``foreachBatch`` into stored tables. The newest rows
are a :class:`brewlake.sources.keyed.KeyedSnapshots` table, to which a
micro-batch adds only the listings it changed; report totals are small
snapshots tagged with the micro-batch id. Every delta is computed against
the state committed before that batch, so a micro-batch replayed after a
failure is neither lost nor counted twice. Streaming state and progress live in the checkpoint
folder, which must be on shared storage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brewlake import schema as S
from brewlake.functions.metrics import percentage
from brewlake.operators.cleaning import drop_columns_containing, empty_to_null
from brewlake.plans import layers as L
from brewlake.session import checkpoint_root
from brewlake.sources.keyed import KeyedSnapshots
from brewlake.sources.tables import (
    TableSpec,
    committed_versions,
    read_layer,
    version_tag,
    write_replace_schema,
)

BATCH_TAG = "batch-{:012d}"
LOCATION_KEYS = ["TYPE_OF_BREWERY", "CITY_NAME", "STATE_PROVINCE", "COUNTRY_NAME"]


def raw_stream(spark: SparkSession, path: str, file_glob: str | None = None, max_files_per_trigger: int | None = None):
    """Raw listing rows arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(S.RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def newest_versions(stream: DataFrame, keys: Sequence[str] = ("id",), order_by: str = "DT_CREATED") -> DataFrame:
    """Per key, the whole row that is newest by ``order_by`` (NULL last),
    ties going to the row smallest in the other columns (NULL last)."""
    keys = list(keys)
    others = [c for c in stream.columns if c not in keys]
    tie = [c for c in others if c != order_by]
    fields = [
        F.col(order_by).isNull().alias("__k0"),
        (-F.unix_micros(F.col(order_by))).alias("__k1"),
    ]
    slot = {}
    for i, c in enumerate(tie):
        fields.append(F.col(c).isNull().alias(f"__n{i}"))
        fields.append(F.col(c).alias(f"__v{i}"))
        slot[c] = f"__v{i}"
    fields.append(F.col(order_by).alias("__stamp"))
    slot[order_by] = "__stamp"
    winner = stream.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__w"))
    return winner.select(*keys, *[F.col("__w").getField(slot[c]).alias(c) for c in others])


# ---------------------------------------------------------------------------
# Exactly-once maintenance of stored tables from micro-batches
# ---------------------------------------------------------------------------


def _batch_of(version: str) -> int | None:
    tag = version_tag(version)
    if tag and tag.startswith("batch-"):
        return int(tag[len("batch-"):])
    return None


def _has_batch(spark: SparkSession, spec: TableSpec, batch_id: int) -> bool:
    return any(_batch_of(v) == batch_id for v in committed_versions(spark, spec))


def _version_before(spark: SparkSession, spec: TableSpec, batch_id: int) -> str | None:
    older = [v for v in committed_versions(spark, spec) if (_batch_of(v) is None or _batch_of(v) < batch_id)]
    return older[-1] if older else None


def _null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    return left.join(r, cond, how)


def apply_deltas(
    spark: SparkSession,
    delta: DataFrame,
    spec: TableSpec,
    keys: Sequence[str],
    measures: Sequence[str],
    batch_id: int,
    keep: Column,
) -> None:
    """Add per-group deltas to the stored group totals; groups failing
    ``keep`` (e.g. no rows left) are removed."""
    if _has_batch(spark, spec, batch_id):
        return
    prev = _version_before(spark, spec, batch_id)
    combined = delta if prev is None else read_layer(spark, spec, prev).unionByName(delta)
    totals = combined.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures]).where(keep)
    write_replace_schema(totals, spec, tag=BATCH_TAG.format(batch_id))


def _signed(groups: Callable[[DataFrame], DataFrame], new: DataFrame, old: DataFrame | None) -> DataFrame:
    plus = groups(new)
    if old is None:
        return plus
    minus = groups(old)
    return plus.unionByName(minus.select(*[(-F.col(c)).alias(c) if c.startswith("n_") else F.col(c) for c in minus.columns]))


def location_groups(raw_rows: DataFrame) -> DataFrame:
    """Per type-and-location group: rows and rows with an id."""
    s = L.clean_rows(raw_rows)
    return s.groupBy(*LOCATION_KEYS).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.count("BREWERY_ID").cast("long").alias("n_ids")
    )


def country_groups(raw_rows: DataFrame) -> DataFrame:
    """Per country: rows, rows with an id, closed rows with an id."""
    s = L.clean_rows(raw_rows)
    closed = (F.col("TYPE_OF_BREWERY") == F.lit(S.CLOSED_TYPE)) & F.col("COUNTRY_NAME").isNotNull()
    return s.groupBy("COUNTRY_NAME").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count("BREWERY_ID").cast("long").alias("n_ids"),
        F.count(F.when(closed, F.col("BREWERY_ID"))).cast("long").alias("n_closed"),
    )


class ListingSink:
    """``foreachBatch`` target keeping the newest row per listing and,
    optionally, group totals derived from it.

    The newest rows live in a :class:`KeyedSnapshots` table: a micro-batch
    commits only the listings it changed, and earlier micro-batches are
    folded into a base every ``compact_every`` batches."""

    def __init__(
        self,
        latest: KeyedSnapshots,
        reports: Sequence[tuple[TableSpec, Callable[[DataFrame], DataFrame], list[str]]] = (),
        compact_every: int = 20,
    ):
        self.latest = latest
        self.reports = list(reports)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = BATCH_TAG.format(batch_id)
        checkpoint_root(spark)
        # Every earlier micro-batch is fully committed, so it can be folded.
        if len(self.latest.open_deltas(spark, before=tag)) >= self.compact_every:
            self.latest.compact(spark, before=tag)
        # Materialised once on shared storage: the micro-batch feeds several
        # writes, and recomputing it would re-run the stateful aggregate.
        updates = batch.checkpoint(eager=True)
        if self.reports:
            before = self.latest.current(spark, before=tag)
            old = None if before is None else _null_safe_match(before, updates, ["id"], "left_semi")
            for spec, groups, keys in self.reports:
                measures = [c for c in groups(updates).columns if c.startswith("n_")]
                delta = _signed(groups, updates, old)
                apply_deltas(spark, delta, spec, keys, measures, batch_id, F.col("n_rows") > 0)
        if not self.latest.has(spark, tag):
            self.latest.commit(updates, tag)


def run_listing_stream(
    stream: DataFrame, sink: ListingSink, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the newest-version stream into ``sink``; with the default
    trigger it processes everything available and stops."""
    trigger = trigger or {"availableNow": True}
    q = (
        newest_versions(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**trigger)
        .start()
    )
    if trigger.get("availableNow") or trigger.get("once"):
        q.awaitTermination()
    return q


def latest_listing_table(spark: SparkSession, latest: KeyedSnapshots) -> DataFrame:
    """The stored newest rows as the sanitised raw table: file columns
    dropped, '' to NULL."""
    return latest.current(spark).transform(drop_columns_containing, text="_file_").transform(empty_to_null)


def location_counts_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Stored type-and-location totals as the report."""
    return read_layer(spark, spec).select(*LOCATION_KEYS, F.col("n_ids").alias("QUANTITY_OF_BREWERIES"))


def closed_share_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Stored per-country totals as the closed-share report."""
    return read_layer(spark, spec).select(
        "COUNTRY_NAME",
        F.col("n_closed").alias("CLOSED_BREWERIES"),
        F.col("n_ids").alias("TOTAL_BREWERIES"),
        percentage("n_closed", "n_ids").alias("PERCENTAGE_CLOSED"),
    )


# ---------------------------------------------------------------------------
# Event-time arrivals
# ---------------------------------------------------------------------------


def arrivals_by_day(stream: DataFrame) -> DataFrame:
    """Streaming per-(UTC day, id) row counts; rows without a stamp belong to
    no day. No watermark: a late row still lands in its own day."""
    return (
        stream.where(F.col("DT_CREATED").isNotNull())
        .groupBy(F.window("DT_CREATED", "1 day").getField("start").alias("window_start"), "id")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    )


class ArrivalSink:
    """``foreachBatch`` target keeping per-(day, id) row counts: each
    micro-batch commits the counts it changed, tagged and ordered by its id,
    so the newest count per (day, id) wins."""

    def __init__(self, counts: KeyedSnapshots, compact_every: int = 20):
        self.counts = counts
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = BATCH_TAG.format(batch_id)
        if len(self.counts.open_deltas(spark, before=tag)) >= self.compact_every:
            self.counts.compact(spark, before=tag)
        if not self.counts.has(spark, tag):
            self.counts.commit(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), tag)


def arrival_counts_table(root: str) -> KeyedSnapshots:
    """Per-(day, id) counts, newest micro-batch first."""
    return KeyedSnapshots(root, keys=("window_start", "id"), order_by="batch_id", name="ARRIVALS")


def run_arrivals_stream(stream: DataFrame, counts: KeyedSnapshots, checkpoint: str, trigger: dict | None = None):
    trigger = trigger or {"availableNow": True}
    q = (
        arrivals_by_day(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(ArrivalSink(counts))
        .trigger(**trigger)
        .start()
    )
    if trigger.get("availableNow") or trigger.get("once"):
        q.awaitTermination()
    return q


def arrivals_table(spark: SparkSession, counts: KeyedSnapshots) -> DataFrame:
    """Per day: rows (copies included) and distinct non-NULL ids."""
    return (
        counts.current(spark)
        .groupBy("window_start")
        .agg(F.sum("n_rows").cast("long").alias("row_count"), F.count("id").alias("distinct_ids"))
    )
