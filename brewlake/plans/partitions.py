"""A clean table that each merge of new loads changes only where it must.

The table is kept by partition, a pair of country and state or province. A merge
works out which rows its loads change, writes the partitions of those rows anew and
leaves the files of all others alone. The list of partitions, with the merge that
wrote each of them, is replaced last; until then a merge has no effect, so one that
stops on its way is simply done again. Several waiting loads are merged together,
with the changes told apart by load.

Under the root lie ``silver/<merge>/part=<hash>`` (rows), ``partitions`` (the list),
``changes/<merge>`` (what each load changed), ``files/<merge>`` (landing files
merged) and ``newest`` (the newest raw row of every listing).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake import schema as S
from brewlake.operators.cleaning import latest_per_key, newest_first
from brewlake.plans import layers as L
from brewlake.plans.incremental import UNDATED, pending_loads, stage_by_load
from brewlake.plans.reports import RUN_AT
from brewlake.plans.sql_common import RAW_COLUMNS, newest_order_sql, silver_select_sql
from brewlake.session import stored_once, work_dir
from brewlake.sources.folder import raw_listings
from brewlake.sources.keyed import KeyedSnapshots
from brewlake.sources.tables import TableSpec, committed_versions, read_layer, version_tag, write_replace_schema

PLACE = S.SILVER_PARTITION_COLUMNS
CHANGES = ["inserted", "updated", "moved_in", "moved_out"]
CHANGES_SCHEMA = "load_date date, " + ", ".join([f"{c} string" for c in PLACE] + [f"{c} long" for c in CHANGES])
# Stored rows also carry the raw id, which tells a missing id from an empty one.
ROWS_SCHEMA = T.StructType(S.SILVER_SCHEMA.fields + [T.StructField("key", T.StructType([S.RAW_SCHEMA["id"]]))])
TIE_BREAK = [c for c in RAW_COLUMNS if c not in ("id", "DT_CREATED")]


def _partitions(root: str) -> TableSpec:
    return TableSpec("SILVER_PARTITIONS", f"{root}/partitions")


def merges(spark: SparkSession, root: str) -> list[str]:
    """The finished merges, in order."""
    return [version_tag(v) for v in committed_versions(spark, _partitions(root))]


def _of_merges(spark: SparkSession, root: str, kind: str, schema: str) -> DataFrame:
    paths = [f"{root}/{kind}/{m}" for m in merges(spark, root)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def changes_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each load inserted, updated or moved, per partition."""
    return _of_merges(spark, root, "changes", CHANGES_SCHEMA)


def _rows(spark: SparkSession, root: str, partitions: DataFrame) -> DataFrame:
    # One path per partition, as a catalog would hold them.
    paths = [f"{root}/silver/{r.merge}/part={r.part}" for r in partitions.select("merge", "part").collect()]
    return spark.read.schema(ROWS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], ROWS_SCHEMA)


def read_silver(spark: SparkSession, root: str, where: str = "true") -> DataFrame:
    """The clean table, or its partitions whose country and state or province meet
    a condition; no other files are read."""
    return _rows(spark, root, read_layer(spark, _partitions(root)).where(where)).select(*S.SILVER_SCHEMA.fieldNames())


def winning_rows(rows: DataFrame) -> DataFrame:
    """Of each listing's rows, those that were its newest when their load came in;
    rows without ``load_day`` were there before."""
    newest = latest_per_key(rows, ["id", "load_day"], tie_break=TIE_BREAK)
    rank = F.row_number().over(Window.partitionBy("id").orderBy(*newest_first("DT_CREATED", TIE_BREAK)))
    so_far = Window.partitionBy("id").orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    return newest.withColumn("rank", rank).withColumn("least", F.min("rank").over(so_far)).where("rank = least").drop("rank", "least")


def _steps(rows: DataFrame, at: _dt.datetime | None) -> DataFrame:
    """Each listing's clean row ``now`` and the one ``before`` it, per load that
    brought a new one; ``at_first`` is the row from before all loads."""
    clean = L.clean_rows(winning_rows(rows).withColumn("key", F.struct("id")), at, keep=["key", "load_day"])
    clean = clean.select("key", "load_day", F.struct(*S.SILVER_COLUMNS).alias("now"), *S.AUDIT_COLUMNS)
    order = Window.partitionBy("key").orderBy("load_day")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        clean.withColumn("before", F.lag("now").over(order))
        .withColumn("last", F.lead("load_day").over(order).isNull())
        .withColumn("at_first", F.first(F.when(F.col("load_day").isNull(), F.col("now"))).over(whole))
        .where("load_day is not null")
    )


def _count_changes(steps: DataFrame) -> DataFrame:
    def place(row: str):
        return F.struct(*[F.col(f"{row}.{c}").alias(c) for c in PLACE])

    def event(row: str, kind: str):
        return F.struct(place(row).alias("place"), F.lit(kind).alias("kind"))

    events = (
        F.when(F.col("before").isNull(), F.array(event("now", "inserted")))
        .when(F.col("before").eqNullSafe(F.col("now")), F.array())
        .when(place("before").eqNullSafe(place("now")), F.array(event("now", "updated")))
        .otherwise(F.array(event("now", "moved_in"), event("before", "moved_out")))
    )
    day = F.nullif("load_day", F.lit(UNDATED)).cast("date").alias("load_date")
    found = steps.select(day, F.explode(events).alias("e")).select("load_date", "e.place.*", "e.kind")
    return found.groupBy("load_date", *PLACE).agg(*[F.count_if(F.col("kind") == c).alias(c) for c in CHANGES])


def _part(row: str = ""):
    return F.md5(F.to_json(F.struct(*[F.col(f"{row}{c}").alias(c) for c in PLACE])))


def merge_loads(spark: SparkSession, loads: DataFrame, root: str, at: _dt.datetime | None = None) -> None:
    """Merge raw rows with their ``load_day`` into the table under ``root``."""
    done = merges(spark, root)
    number = f"{len(done) + 1:012d}"
    merge = f"{number}-{uuid.uuid4().hex[:8]}"
    newest = KeyedSnapshots(f"{root}/newest", S.RAW_SCHEMA, name="SILVER_NEWEST")
    if len(newest.open_deltas(spark, before=number)) >= 30:
        newest.compact(spark, before=number)
    rows, known = loads, newest.current(spark, before=number)
    if known is not None:
        ids = loads.select(F.col("id").alias("new_id")).distinct()
        met = known.join(ids, F.col("id").eqNullSafe(F.col("new_id")), "left_semi")
        rows = loads.unionByName(met.withColumn("load_day", F.lit(None).cast("string")))
    steps = stored_once(_steps(rows, at), "merge-steps")
    _count_changes(steps).write.parquet(f"{root}/changes/{merge}")
    loads.select("ingest_file_name").distinct().write.parquet(f"{root}/files/{merge}")
    newest.commit(loads.drop("load_day"), number)

    changed = steps.where(F.col("last") & ~F.col("now").eqNullSafe(F.col("at_first")))
    touched = changed.select(F.explode(F.array(_part("now."), F.when(F.col("at_first").isNotNull(), _part("at_first.")))).alias("part"))
    touched = stored_once(touched.where("part is not null").distinct(), "touched")
    held = read_layer(spark, _partitions(root)) if done else None
    fresh = changed.select("now.*", *S.AUDIT_COLUMNS, "key")
    if held is not None:
        old = _rows(spark, root, held.join(touched, "part", "left_semi"))
        fresh = fresh.unionByName(old.join(changed.select("key"), "key", "left_anti"))
    path = f"{root}/silver/{merge}"
    fresh.withColumn("part", _part()).hint("rebalance", "part").write.partitionBy("part").parquet(path)
    written = spark.read.schema(T.StructType([*ROWS_SCHEMA.fields, T.StructField("part", T.StringType())])).parquet(path)
    listed = written.groupBy("part", *PLACE).agg(F.count(F.lit(1)).alias("row_count")).withColumn("merge", F.lit(merge))
    if held is not None:
        listed = listed.unionByName(held.join(touched, "part", "left_anti"))
    write_replace_schema(listed, _partitions(root), tag=merge)


def waiting_rows(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Raw rows from landing files that no merge held. The names of those files are
    few, so they go to the rows and not the other way round."""
    merged = F.broadcast(_of_merges(spark, root, "files", "ingest_file_name string"))
    return raw_listings(spark, folder).join(merged, "ingest_file_name", "left_anti").select(RAW_COLUMNS)


def merge_touched_partitions(
    spark: SparkSession, folder: str, root: str | None = None, at: _dt.datetime | None = RUN_AT, loads_per_merge: int = 100
) -> DataFrame:
    """Merge the folder's daily loads that the table under ``root`` (default: a
    fresh folder under the shared checkpoint folder) doesn't hold yet, and return
    what each load changed in which partition."""
    root = (root or work_dir(spark, "touched-partitions")).rstrip("/")
    staged = stage_by_load(waiting_rows(spark, folder, root), f"{root}/loads/{uuid.uuid4().hex}")
    days = pending_loads(staged)
    for i in range(0, len(days), loads_per_merge):
        merge_loads(spark, staged.where(F.col("load_day").isin(days[i : i + loads_per_merge])), root, at)
    return changes_by_load(spark, root)


_LOAD_DAY_SQL = "TRY_CAST(regexp_extract(ingest_file_name, 'load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)"
_STORED_SQL = ", ".join(S.SILVER_COLUMNS)

MERGE_TOUCHED_PARTITIONS_SQL = f"""WITH ranked AS (
  SELECT *, {_LOAD_DAY_SQL} AS load_date,
    row_number() OVER (PARTITION BY id ORDER BY {newest_order_sql(["id"], RAW_COLUMNS)}) AS place FROM brewery_raw
),
held AS (
  SELECT id, load_date, min(min(place)) OVER (PARTITION BY id ORDER BY load_date NULLS LAST) AS place
  FROM ranked GROUP BY id, load_date
),
clean AS ({silver_select_sql("ranked").replace("SELECT", "SELECT id, place,", 1)}),
steps AS (
  SELECT load_date, row({_STORED_SQL}) AS now, COUNTRY_NAME, STATE_PROVINCE, lag(true) OVER w AS known, lag(now) OVER w AS before,
    lag(COUNTRY_NAME) OVER w AS old_country, lag(STATE_PROVINCE) OVER w AS old_state
  FROM held h JOIN clean c ON c.id IS NOT DISTINCT FROM h.id AND c.place = h.place
  WINDOW w AS (PARTITION BY h.id ORDER BY load_date NULLS LAST)
),
moves AS (
  SELECT *, COUNTRY_NAME IS DISTINCT FROM old_country OR STATE_PROVINCE IS DISTINCT FROM old_state AS moved
  FROM steps WHERE known IS NULL OR now IS DISTINCT FROM before
),
events AS (
  SELECT load_date, COUNTRY_NAME, STATE_PROVINCE,
    CASE WHEN known IS NULL THEN 'inserted' WHEN moved THEN 'moved_in' ELSE 'updated' END AS kind FROM moves
  UNION ALL SELECT load_date, old_country, old_state, 'moved_out' FROM moves WHERE known AND moved
)
SELECT load_date, COUNTRY_NAME, STATE_PROVINCE, {", ".join(f"count(*) FILTER (WHERE kind = '{c}') AS {c}" for c in CHANGES)}
FROM events GROUP BY ALL"""
