"""Incremental clean layer: upsert each daily raw load by listing id instead
of rebuilding silver from all raw rows.

The merge state is the raw winning row per raw id (the values the
newest-row rule compares, including the tie-break columns), kept with
:class:`brewlake.sources.keyed.KeyedSnapshots`: applying a load commits only
that load's newest row per id as a delta, without reading the state, so a
load costs in proportion to its own size. The deltas of several loads are written
at once and committed one by one, in order. They are folded into a base when there
are as many as the base holds, so folding costs in proportion to the loads. A late row with an older stamp never replaces
a newer one, and a load applied twice changes nothing. The landing files of
applied loads are recorded, so a later run takes exactly the files that are new,
also those of earlier days.
Silver is the cleaned state, published partitioned by country and state or
province.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake import schema as S
from brewlake.functions.text import load_date
from brewlake.plans import layers as L
from brewlake.plans.reports import RUN_AT
from brewlake.plans.sql_common import SILVER_SQL
from brewlake.session import work_dir
from brewlake.sources.folder import raw_listings
from brewlake.sources.keyed import KeyedSnapshots
from brewlake.sources.tables import TableSpec, read_layer, write_partitioned

LOAD_TAG = "load-"
UNDATED = "undated"
NUMBER_WIDTH = 12
LOADS_AT_ONCE = 8


def merge_state(root: str) -> KeyedSnapshots:
    """The merge state under ``root``: newest raw row per raw id."""
    return KeyedSnapshots(root, S.RAW_SCHEMA, keys=("id",), name="SILVER_MERGE")


def applied_loads(spark: SparkSession, state: KeyedSnapshots) -> list[str]:
    """Days of the loads committed into the merge state, in order (loads
    folded into the base are summarised by the base's last day)."""
    return [t[len(LOAD_TAG) + NUMBER_WIDTH + 1 :] for t in state.tags(spark) if t.startswith(LOAD_TAG)]


def not_applied(spark: SparkSession, raw: DataFrame, state: KeyedSnapshots) -> DataFrame:
    """The rows of ``raw`` from landing files that no recorded load held,
    whatever their day."""
    try:
        applied = spark.read.parquet(f"{state.root}/applied_files")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return raw
    return raw.join(applied.distinct(), "ingest_file_name", "left_anti").select(raw.columns)


def pending_loads(raw: DataFrame) -> list[str]:
    """Arrival days present in ``raw``, in order (rows without a readable day
    come last as one load). Only the distinct days reach the driver: one value
    per daily load."""
    if "load_day" in raw.columns:
        found = [r[0] for r in raw.select("load_day").distinct().collect()]
    else:
        found = [r[0] for r in raw.select(load_date("ingest_file_name").cast("string")).distinct().collect()]
        found = [UNDATED if d is None else d for d in found]
    return sorted(found, key=lambda d: (d == UNDATED, d))


def next_tag(last: str | None, day: str) -> str:
    """A tag for ``day`` with the next running number, so that it sorts after the
    last committed one whatever their days."""
    return f"{LOAD_TAG}{load_number(last) + 1:0{NUMBER_WIDTH}d}-{day}"


def load_number(tag: str | None) -> int:
    """The running number in a load's tag, 0 without a tag."""
    return int(tag[len(LOAD_TAG) :][:NUMBER_WIDTH]) if tag else 0


def stage_by_load(raw: DataFrame, path: str) -> DataFrame:
    """Write ``raw`` once partitioned by arrival day (``load_day``) and read
    it back, so each load is a partition-pruned read rather than a scan of
    all raw rows."""
    day = F.coalesce(load_date("ingest_file_name").cast("string"), F.lit(UNDATED))
    raw.withColumn("load_day", day).write.partitionBy("load_day").parquet(path)
    schema = T.StructType(raw.schema.fields + [T.StructField("load_day", T.StringType(), True)])
    return raw.sparkSession.read.schema(schema).parquet(path)


def _rows_of(raw: DataFrame, day: str) -> DataFrame:
    if "load_day" in raw.columns:
        return raw.where(F.col("load_day") == F.lit(day)).drop("load_day")
    if day == UNDATED:
        return raw.where(load_date("ingest_file_name").isNull())
    return raw.where(load_date("ingest_file_name") == F.lit(day).cast("date"))


def apply_loads(
    spark: SparkSession,
    raw: DataFrame,
    state: KeyedSnapshots,
    max_loads: int | None = None,
    compact_every: int = 30,
) -> list[str]:
    """Merge the not yet applied loads of ``raw`` one at a time, committing
    each as a delta. Deltas are folded into the base when there are ``compact_every``
    and as many as the base holds, at the latest at eight times ``compact_every``.
    Returns the days applied in this call. The landing files of applied loads are
    recorded every ``compact_every`` loads and at the end; a run that stops in
    between applies the loads since then again, which changes nothing."""
    raw = not_applied(spark, raw, state)
    applied, recorded = [], 0
    open_count = len(state.open_deltas(spark))
    last = max(state.tags(spark), default=None)
    folded = load_number(state.base_version(spark)[1])

    def record(days: list[str]) -> None:
        if days:
            files = reduce(DataFrame.unionAll, [_rows_of(raw, d).select("ingest_file_name") for d in days])
            files.distinct().write.mode("append").parquet(f"{state.root}/applied_files")

    days = pending_loads(raw)[:max_loads]
    tags = []
    for day in days:
        tags.append(last := next_tag(last, day))
    pool = ThreadPoolExecutor(LOADS_AT_ONCE)
    try:
        written = pool.map(lambda day, tag: state.prepare(_rows_of(raw, day), tag), days, tags)
        for day, tag, commit in zip(days, tags, written):
            commit()
            applied.append(day)
            open_count += 1
            if open_count >= max(compact_every, min(folded, 8 * compact_every)):
                state.compact(spark)
                open_count, folded = 0, load_number(tag)
            if len(applied) - recorded >= compact_every:
                record(applied[recorded:])
                recorded = len(applied)
    finally:
        pool.shutdown(cancel_futures=True)
    record(applied[recorded:])
    return applied


def publish_silver(spark: SparkSession, state: KeyedSnapshots, silver: TableSpec, at: _dt.datetime | None) -> DataFrame:
    """Clean the merge state and store it as the partitioned silver table."""
    write_partitioned(L.clean_rows(state.current(spark), at), silver)
    return read_layer(spark, silver)


def incremental_silver_merge(
    spark: SparkSession, folder: str, root: str | None = None, at: _dt.datetime | None = RUN_AT
) -> DataFrame:
    """Apply every daily load of the folder's raw listings into the clean
    layer under ``root`` (default: a fresh folder under the shared
    checkpoint folder) and return the stored silver."""
    root = root or work_dir(spark, "incremental-silver")
    state = merge_state(f"{root}/merge_state")
    silver = TableSpec(
        "SILVER_BREWERY", f"{root}/silver", S.SILVER_SCHEMA, tuple(S.SILVER_PARTITION_COLUMNS)
    )
    pending = not_applied(spark, raw_listings(spark, folder), state)
    staged = stage_by_load(pending, f"{root}/raw_by_load/{uuid.uuid4().hex}")
    apply_loads(spark, staged, state)
    return publish_silver(spark, state, silver, at)


INCREMENTAL_SILVER_MERGE_SQL = SILVER_SQL
