"""Streaming jobs over the raw listings of a folder of input tables.

Each job reads ``brewery_raw`` as a file stream, runs it to the end of the
available input (``availableNow``) with its progress and state checkpointed
under ``root`` (default: a fresh folder under the shared checkpoint folder),
and returns the stored result. Run again with the same ``root`` and new
files, a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake import schema as S
from brewlake.plans.clean import SANITIZE_TABLE_SQL
from brewlake.plans.ingest import BRONZE_FROM_PAGES_SQL
from brewlake.plans.reports import CLOSED_SHARE_BY_COUNTRY_SQL, COUNT_BY_TYPE_AND_LOCATION_SQL
from brewlake.plans.sql_common import silver_select_sql
from brewlake.session import work_dir
from brewlake.sources.keyed import KeyedSnapshots
from brewlake.sources.tables import TableSpec
from brewlake.streaming import listings as St
from brewlake.streaming.directory import RunSink, run_directory_stream


def _raw(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None):
    # As a pattern, the path may name one file or a folder of part files.
    path = f"{folder.rstrip('/')}/brewery_raw.parque[t]"
    return St.raw_stream(spark, path, max_files_per_trigger=max_files_per_trigger)


def _latest_spec(root: str) -> KeyedSnapshots:
    return KeyedSnapshots(f"{root}/latest_listing", S.RAW_SCHEMA, keys=("id",), name="LATEST_LISTING")


def stream_latest_listing(
    spark: SparkSession, folder: str, root: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Streaming dedup: the newest raw row per listing id as rows arrive."""
    root = root or work_dir(spark, "stream-latest")
    latest = _latest_spec(root)
    St.run_listing_stream(source or _raw(spark, folder), St.ListingSink(latest), f"{root}/_checkpoint")
    return St.latest_listing_table(spark, latest)


STREAM_LATEST_LISTING_SQL = SANITIZE_TABLE_SQL


def stream_counts_by_type_and_location(
    spark: SparkSession, folder: str, root: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Streaming type-and-location counts, each listing in the group of its
    current newest version."""
    root = root or work_dir(spark, "stream-location-counts")
    counts = TableSpec("LOCATION_COUNTS", f"{root}/location_counts")
    sink = St.ListingSink(_latest_spec(root), [(counts, St.location_groups, St.LOCATION_KEYS)])
    St.run_listing_stream(source or _raw(spark, folder), sink, f"{root}/_checkpoint")
    return St.location_counts_table(spark, counts)


STREAM_COUNTS_BY_TYPE_AND_LOCATION_SQL = COUNT_BY_TYPE_AND_LOCATION_SQL


def stream_closed_share_by_country(
    spark: SparkSession, folder: str, root: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Streaming closed share per country from each listing's newest version."""
    root = root or work_dir(spark, "stream-closed-share")
    totals = TableSpec("COUNTRY_TOTALS", f"{root}/country_totals")
    sink = St.ListingSink(_latest_spec(root), [(totals, St.country_groups, ["COUNTRY_NAME"])])
    St.run_listing_stream(source or _raw(spark, folder), sink, f"{root}/_checkpoint")
    return St.closed_share_table(spark, totals)


STREAM_CLOSED_SHARE_BY_COUNTRY_SQL = CLOSED_SHARE_BY_COUNTRY_SQL


def stream_arrivals_by_day(
    spark: SparkSession, folder: str, root: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Raw rows and distinct listings per UTC day of their stamp."""
    root = root or work_dir(spark, "stream-arrivals")
    counts = St.arrival_counts_table(f"{root}/arrivals")
    St.run_arrivals_stream(source or _raw(spark, folder), counts, f"{root}/_checkpoint")
    return St.arrivals_table(spark, counts)


STREAM_ARRIVALS_BY_DAY_SQL = """SELECT date_trunc('day', timezone('UTC', DT_CREATED)) AS window_start,
  count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM brewery_raw WHERE DT_CREATED IS NOT NULL GROUP BY 1"""


def stream_directory_from_pages(
    spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The clean directory from the responses of fetch runs as they arrive, each run
    taken over once it is complete."""
    root = root or work_dir(spark, "stream-directory")
    reader = spark.readStream.schema(S.PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    sink = RunSink(root)
    run_directory_stream(reader.parquet(f"{folder.rstrip('/')}/brewery_pages.parque[t]"), sink, f"{root}/_checkpoint")
    return sink.directory(spark)


STREAM_DIRECTORY_FROM_PAGES_SQL = f"""WITH records AS ({BRONZE_FROM_PAGES_SQL}),
began AS (SELECT fetch_id, min(fetched_at) AS began FROM brewery_pages GROUP BY fetch_id),
newest AS (
  SELECT * FROM records JOIN began USING (fetch_id) WHERE id <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY began DESC, fetch_id DESC, page DESC, position DESC) = 1
)
SELECT {", ".join(S.SILVER_COLUMNS)}, fetch_id FROM ({silver_select_sql("newest").replace("SELECT", "SELECT fetch_id,", 1)})"""


BENCH_JOBS = ["stream_latest_listing", "stream_closed_share_by_country"]
