"""History over the raw loads: content periods per listing, first and last
sightings, day-over-day changes, name changes, closures, the clean layer as
of a past moment, change feeds and month-end closure trends.

Every job first keeps one row per (id, stamp) (or per (id, day), (id,
month)) with the same newest-row rule as the clean layer. That step runs as
a partial top-1 before its shuffle, so a listing with many copies per load
is reduced on the map side. Each daily load stamps all its rows with one
time, so afterwards a listing has at most one row per load, and the per-id
windows that follow (``lag``/``lead`` over a listing's versions) are bounded
by the number of loads, however large a single listing's raw history is.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake import schema as S
from brewlake.functions.text import blank_to_null, clean_country, clean_label, load_date, title_case
from brewlake.functions.time import utc_date, utc_month_start
from brewlake.operators.aggregates import rate_by
from brewlake.operators.cleaning import default_tie_break, latest_per_key
from brewlake.plans import layers as L
from brewlake.plans.reports import RUN_AT
from brewlake.plans.sql_common import (
    RAW_COLUMNS,
    newest_order_sql,
    newest_rows_sql,
    silver_sql,
    title_case_sql,
)
from brewlake.sources.folder import raw_listings

CONTENT_COLUMNS = [c for c in S.SOURCE_COLUMNS if c != "id"]

AS_OF = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)
CHANGES_FROM = _dt.datetime(2024, 6, 30, tzinfo=_dt.timezone.utc)
CHANGES_TO = _dt.datetime(2024, 9, 30, tzinfo=_dt.timezone.utc)


def _dated(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("id").isNotNull() & F.col("DT_CREATED").isNotNull())


def versions(raw: DataFrame) -> DataFrame:
    """One raw row per (id, stamp) among rows with an id and a stamp: the
    row smallest in the other columns, as in the clean layer's tie rule."""
    df = _dated(raw)
    tie = default_tie_break(df, ["id"], "DT_CREATED")
    return latest_per_key(df, keys=["id", "DT_CREATED"], tie_break=tie)


def _same_content(prev: dict[str, Column], cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(prev[c])
    return cond


def content_periods(raw: DataFrame) -> DataFrame:
    """Per listing, the periods during which its raw content stayed the
    same: consecutive versions with equal content (NULL equal to NULL) are
    merged into one period.

    All steps are windows over the listing's versions in stamp order, so
    after the per-(id, stamp) dedup the data is partitioned by id once."""
    v = versions(raw)
    w = Window.partitionBy("id").orderBy("DT_CREATED")
    prev = {c: F.lag(c).over(w) for c in CONTENT_COLUMNS}
    first = F.lag("DT_CREATED").over(w).isNull()
    marked = v.select(
        "id",
        "DT_CREATED",
        "name",
        "brewery_type",
        "city",
        "country",
        "phone",
        "website_url",
        F.row_number().over(w).alias("__rn"),
        F.count(F.lit(1)).over(Window.partitionBy("id")).alias("__total"),
        (first | ~_same_content(prev, CONTENT_COLUMNS)).alias("__start"),
    )
    starts = marked.where("__start")
    next_rn = F.lead("__rn").over(w)
    return starts.select(
        "id",
        F.col("DT_CREATED").alias("valid_from"),
        F.lead("DT_CREATED").over(w).alias("valid_to"),
        (F.coalesce(next_rn, F.col("__total") + 1) - F.col("__rn")).cast("long").alias("versions"),
        "name",
        "brewery_type",
        "city",
        "country",
        "phone",
        "website_url",
    )


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Slowly changing history: periods of unchanged raw content per id."""
    return content_periods(raw_listings(spark, folder))


_VERSIONS_SQL = newest_rows_sql(
    "(SELECT * FROM brewery_raw WHERE id IS NOT NULL AND DT_CREATED IS NOT NULL)", keys=("id", "DT_CREATED")
)

_SAME_SQL = " AND ".join(f'"{c}" IS NOT DISTINCT FROM "__p_{c}"' for c in CONTENT_COLUMNS)
_LAGS_SQL = ", ".join(f'lag("{c}") OVER (PARTITION BY id ORDER BY DT_CREATED) AS "__p_{c}"' for c in CONTENT_COLUMNS)

LISTING_HISTORY_SQL = f"""WITH v AS ({_VERSIONS_SQL}),
l AS (SELECT *, {_LAGS_SQL}, lag(DT_CREATED) OVER (PARTITION BY id ORDER BY DT_CREATED) AS __prev FROM v),
s AS (SELECT *, sum(CASE WHEN __prev IS NULL OR NOT ({_SAME_SQL}) THEN 1 ELSE 0 END)
                 OVER (PARTITION BY id ORDER BY DT_CREATED) AS period FROM l),
p AS (SELECT id, period, min(DT_CREATED) AS valid_from, count(*) AS versions,
             arg_min(name, DT_CREATED) AS name, arg_min(brewery_type, DT_CREATED) AS brewery_type,
             arg_min(city, DT_CREATED) AS city, arg_min(country, DT_CREATED) AS country,
             arg_min(phone, DT_CREATED) AS phone, arg_min(website_url, DT_CREATED) AS website_url
      FROM s GROUP BY id, period)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, versions,
  name, brewery_type, city, country, phone, website_url FROM p"""


def sightings(raw: DataFrame) -> DataFrame:
    """Per non-NULL id: first and last stamp, loads, rows, arrival days.

    Rows are first reduced per (id, stamp) with their arrival days, which
    a partial aggregate does on the map side; a listing then has at most one
    row per load, so its arrival days can be merged without expanding the
    raw rows once per distinct count."""
    per_stamp = (
        raw.where(F.col("id").isNotNull())
        .groupBy("id", "DT_CREATED")
        .agg(F.count(F.lit(1)).alias("__n"), F.collect_set(load_date("ingest_file_name")).alias("__days"))
    )
    return per_stamp.groupBy("id").agg(
        F.min("DT_CREATED").alias("first_seen"),
        F.max("DT_CREATED").alias("last_seen"),
        F.count("DT_CREATED").alias("loads"),
        F.sum("__n").alias("row_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list("__days")))).cast("long").alias("arrival_days"),
    )


def first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing id: first and last load, number of loads and rows."""
    return sightings(raw_listings(spark, folder))


FIRST_LAST_SEEN_SQL = """SELECT id, min(DT_CREATED) AS first_seen, max(DT_CREATED) AS last_seen,
  count(DISTINCT DT_CREATED) AS loads, count(*) AS row_count,
  count(DISTINCT regexp_extract(ingest_file_name, 'load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1)) AS arrival_days
FROM brewery_raw WHERE id IS NOT NULL GROUP BY id"""


def daily_changes(raw: DataFrame) -> DataFrame:
    """Per UTC day: listings seen for the first time, changed since their
    previous day's version, or unchanged."""
    df = _dated(raw).withColumn("__day", utc_date("DT_CREATED"))
    tie = default_tie_break(df.drop("__day"), ["id"], "DT_CREATED")
    day_versions = latest_per_key(df, keys=["id", "__day"], tie_break=tie)
    w = Window.partitionBy("id").orderBy("__day")
    prev = {c: F.lag(c).over(w) for c in CONTENT_COLUMNS}
    first = F.lag("__day").over(w).isNull()
    kind = F.when(first, "new").when(_same_content(prev, CONTENT_COLUMNS), "unchanged").otherwise("changed")
    return (
        day_versions.select(F.col("__day").alias("day"), kind.alias("__kind"))
        .groupBy("day")
        .agg(
            F.count(F.when(F.col("__kind") == "new", 1)).alias("new_ids"),
            F.count(F.when(F.col("__kind") == "changed", 1)).alias("changed_ids"),
            F.count(F.when(F.col("__kind") == "unchanged", 1)).alias("unchanged_ids"),
        )
    )


def changes_by_load_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per load day: new, changed and unchanged listings."""
    return daily_changes(raw_listings(spark, folder))


_DAY_VERSIONS_SQL = (
    "SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY id, day "
    f"ORDER BY {newest_order_sql(['id'], RAW_COLUMNS)}) AS __rn FROM "
    "(SELECT *, CAST(timezone('UTC', DT_CREATED) AS DATE) AS day FROM brewery_raw "
    "WHERE id IS NOT NULL AND DT_CREATED IS NOT NULL)) WHERE __rn = 1"
)
_LAGS_DAY_SQL = ", ".join(f'lag("{c}") OVER (PARTITION BY id ORDER BY day) AS "__p_{c}"' for c in CONTENT_COLUMNS)

CHANGES_BY_LOAD_DAY_SQL = f"""WITH v AS ({_DAY_VERSIONS_SQL}),
l AS (SELECT *, {_LAGS_DAY_SQL}, lag(day) OVER (PARTITION BY id ORDER BY day) AS __prev FROM v)
SELECT day,
  count(*) FILTER (WHERE __prev IS NULL) AS new_ids,
  count(*) FILTER (WHERE __prev IS NOT NULL AND NOT ({_SAME_SQL})) AS changed_ids,
  count(*) FILTER (WHERE __prev IS NOT NULL AND ({_SAME_SQL})) AS unchanged_ids
FROM l GROUP BY day"""


def cleaned_name_changes(raw: DataFrame) -> DataFrame:
    """Every stamp at which a listing's cleaned name differs from the
    previous stamp's."""
    v = versions(raw).select("id", "DT_CREATED", clean_label("name", "Unknown Brewery").alias("__name"))
    w = Window.partitionBy("id").orderBy("DT_CREATED")
    return (
        v.withColumn("old_name", F.lag("__name").over(w))
        .where(F.col("old_name").isNotNull() & (F.col("old_name") != F.col("__name")))
        .select("id", F.col("DT_CREATED").alias("changed_at"), "old_name", F.col("__name").alias("new_name"))
    )


def name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a listing's cleaned name between loads."""
    return cleaned_name_changes(raw_listings(spark, folder))


_CLEAN_NAME_SQL = title_case_sql("coalesce(nullif(name, ''), 'Unknown Brewery')")

NAME_CHANGES_SQL = f"""WITH v AS (SELECT id, DT_CREATED, {_CLEAN_NAME_SQL} AS n FROM ({_VERSIONS_SQL})),
l AS (SELECT *, lag(n) OVER (PARTITION BY id ORDER BY DT_CREATED) AS old_name FROM v)
SELECT id, DT_CREATED AS changed_at, old_name, n AS new_name FROM l
WHERE old_name IS NOT NULL AND old_name <> n"""


def closures(raw: DataFrame) -> DataFrame:
    """Listings switching to closed, per month of the switch and cleaned
    country. Versions whose cleaned type is missing are skipped."""
    v = versions(raw).select(
        "id",
        "DT_CREATED",
        F.nullif(title_case(blank_to_null("brewery_type")), F.lit("")).alias("__type"),
        clean_country("country").alias("COUNTRY_NAME"),
    )
    typed = v.where(F.col("__type").isNotNull())
    w = Window.partitionBy("id").orderBy("DT_CREATED")
    prev = F.lag("__type").over(w)
    flagged = typed.withColumn(
        "__closure", (F.col("__type") == S.CLOSED_TYPE) & prev.isNotNull() & (prev != S.CLOSED_TYPE)
    )
    return (
        flagged.where("__closure")
        .groupBy(utc_month_start("DT_CREATED").alias("month"), "COUNTRY_NAME")
        .agg(F.count(F.lit(1)).alias("closures"))
    )


def closure_events_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that switched to closed, per month and country."""
    return closures(raw_listings(spark, folder))


def _type_sql() -> str:
    inner = title_case_sql("nullif(brewery_type, '')")
    return f"nullif({inner}, '')"


def _country_sql() -> str:
    inner = title_case_sql("coalesce(nullif(country, ''), 'Unknown Country')")
    return f"nullif({inner}, '')"


CLOSURE_EVENTS_BY_MONTH_SQL = f"""WITH v AS (SELECT id, DT_CREATED, {_type_sql()} AS t, {_country_sql()} AS COUNTRY_NAME
                FROM ({_VERSIONS_SQL})),
l AS (SELECT *, lag(t) OVER (PARTITION BY id ORDER BY DT_CREATED) AS prev FROM v WHERE t IS NOT NULL)
SELECT CAST(date_trunc('month', timezone('UTC', DT_CREATED)) AS DATE) AS month, COUNTRY_NAME, count(*) AS closures
FROM l WHERE t = 'Closed' AND prev IS NOT NULL AND prev <> 'Closed' GROUP BY ALL"""


def silver_at(raw: DataFrame, as_of: _dt.datetime, at: _dt.datetime | None = None) -> DataFrame:
    """The clean layer rebuilt from raw rows stamped at or before ``as_of``."""
    return L.silver(raw.where(F.col("DT_CREATED") <= F.lit(as_of)), at=at)


def silver_as_of(
    spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF, at: _dt.datetime | None = RUN_AT
) -> DataFrame:
    """The clean layer as it stood at ``as_of`` (default 2024-07-01 UTC)."""
    return silver_at(raw_listings(spark, folder), as_of, at)


def _ts_sql(t: _dt.datetime) -> str:
    return f"TIMESTAMPTZ '{t.strftime('%Y-%m-%d %H:%M:%S.%f')}+00'"


SILVER_AS_OF_SQL = silver_sql(f"(SELECT * FROM brewery_raw WHERE DT_CREATED <= {_ts_sql(AS_OF)})")

_COMPARED = [c for c in S.SILVER_COLUMNS if c != "BREWERY_ID"]


def clean_changes(raw: DataFrame, t1: _dt.datetime, t2: _dt.datetime) -> DataFrame:
    """Listings inserted or updated in the clean layer between ``t1`` and
    ``t2`` (audit stamps ignored, NULL equal to NULL)."""
    before = silver_at(raw, t1).where(F.col("BREWERY_ID").isNotNull())
    after = silver_at(raw, t2).where(F.col("BREWERY_ID").isNotNull())
    b = before.select("BREWERY_ID", *[F.col(c).alias(f"__b_{c}") for c in _COMPARED], F.lit(True).alias("__b"))
    joined = after.join(b, "BREWERY_ID", "left")
    same = F.lit(True)
    for c in _COMPARED:
        same = same & F.col(c).eqNullSafe(F.col(f"__b_{c}"))
    change = F.when(F.col("__b").isNull(), "insert").when(~same, "update")
    return joined.select("BREWERY_ID", change.alias("change")).where(F.col("change").isNotNull())


def silver_changes_between(
    spark: SparkSession, folder: str, t1: _dt.datetime = CHANGES_FROM, t2: _dt.datetime = CHANGES_TO
) -> DataFrame:
    """Change feed of the clean layer between two moments."""
    return clean_changes(raw_listings(spark, folder), t1, t2)


def _silver_at_sql(t: _dt.datetime) -> str:
    return silver_sql(f"(SELECT * FROM brewery_raw WHERE DT_CREATED <= {_ts_sql(t)})")


SILVER_CHANGES_BETWEEN_SQL = f"""WITH a AS ({_silver_at_sql(CHANGES_TO)}), b AS ({_silver_at_sql(CHANGES_FROM)})
SELECT a.BREWERY_ID, CASE WHEN b.BREWERY_ID IS NULL THEN 'insert' ELSE 'update' END AS change
FROM a LEFT JOIN b ON a.BREWERY_ID = b.BREWERY_ID
WHERE a.BREWERY_ID IS NOT NULL AND (b.BREWERY_ID IS NULL OR NOT ({" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _COMPARED)}))"""


def month_end_snapshots(raw: DataFrame, year: int = 2024) -> DataFrame:
    """Raw rows as the clean layer would keep them at each month end of
    ``year``: one row per (month, id).

    Instead of deduplicating once per month, each listing's newest row of
    each month is found in one pass (a later month always wins over an
    earlier one), then carried forward to the following months until the
    listing's next month with rows. A listing has at most twelve such rows."""
    start = _dt.datetime(year, 1, 1, tzinfo=_dt.timezone.utc)
    end = _dt.datetime(year + 1, 1, 1, tzinfo=_dt.timezone.utc)
    month = F.when(F.col("DT_CREATED") < F.lit(start), F.lit(0)).otherwise(F.month(utc_date("DT_CREATED")))
    df = raw.where(F.col("DT_CREATED") < F.lit(end)).withColumn("__m", month)
    tie = default_tie_break(df.drop("__m"), ["id"], "DT_CREATED")
    monthly = latest_per_key(df, keys=["id", "__m"], tie_break=tie)
    w = Window.partitionBy("id").orderBy("__m")
    upto = F.coalesce(F.col("__next") - 1, F.lit(12))
    return (
        monthly.withColumn("__next", F.lead("__m").over(w))
        .where(upto >= F.greatest(F.col("__m"), F.lit(1)))
        .withColumn("__month", F.explode(F.sequence(F.greatest(F.col("__m"), F.lit(1)), upto)))
        .where(F.col("__month").between(1, 12))
        .withColumn("month", F.make_date(F.lit(year), F.col("__month"), F.lit(1)))
        .drop("__m", "__next", "__month")
    )


def closure_trend(raw: DataFrame, year: int = 2024) -> DataFrame:
    """Closed share per country at each month end of ``year``, each from
    the clean layer as it stood then. Only the three columns the share needs
    are cleaned, with the clean layer's rules."""
    snaps = month_end_snapshots(raw, year).select(
        "month",
        blank_to_null("id").alias("BREWERY_ID"),
        clean_label("brewery_type").alias("TYPE_OF_BREWERY"),
        clean_country("country").alias("COUNTRY_NAME"),
    )
    return rate_by(
        snaps,
        ["month", "COUNTRY_NAME"],
        F.col("TYPE_OF_BREWERY") == F.lit(S.CLOSED_TYPE),
        "BREWERY_ID",
        "CLOSED_BREWERIES",
        "TOTAL_BREWERIES",
        "PERCENTAGE_CLOSED",
    ).select("month", "COUNTRY_NAME", "CLOSED_BREWERIES", "TOTAL_BREWERIES", "PERCENTAGE_CLOSED")


def closure_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Closed share per country at each month end of 2024."""
    return closure_trend(raw_listings(spark, folder), 2024)


def _month_end_sql(m: int) -> str:
    nxt = _dt.datetime(2025, 1, 1) if m == 12 else _dt.datetime(2024, m + 1, 1)
    last = nxt - _dt.timedelta(microseconds=1)
    s = silver_sql(f"(SELECT * FROM brewery_raw WHERE DT_CREATED <= {_ts_sql(last)})")
    return f"""SELECT DATE '2024-{m:02d}-01' AS month, COUNTRY_NAME,
  count(BREWERY_ID) FILTER (WHERE TYPE_OF_BREWERY = 'Closed' AND COUNTRY_NAME IS NOT NULL) AS CLOSED_BREWERIES,
  count(BREWERY_ID) AS TOTAL_BREWERIES,
  round(CAST(CLOSED_BREWERIES AS DOUBLE) / nullif(TOTAL_BREWERIES, 0) * 100, 2) AS PERCENTAGE_CLOSED
FROM ({s}) GROUP BY COUNTRY_NAME"""


CLOSURE_TREND_BY_MONTH_SQL = "\nUNION ALL\n".join(_month_end_sql(m) for m in range(1, 13))

BENCH_JOBS = ["listing_history", "changes_by_load_day", "closure_trend_by_month", "silver_changes_between"]


def stale(raw: DataFrame, days: int = 30) -> DataFrame:
    """Listings whose newest stamp is more than ``days`` UTC days before the
    newest stamp of the whole table: the directory no longer lists them,
    although the clean layer still keeps their last version."""
    per_id = raw.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("DT_CREATED").alias("last_seen"))
    newest = raw.agg(F.max("DT_CREATED")).scalar()
    absent = F.datediff(utc_date(newest), utc_date("last_seen"))
    return per_id.select("id", "last_seen", absent.alias("days_absent")).where(F.col("days_absent") > days)


def stale_listings(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Listings absent from the loads of the last 30 days."""
    return stale(raw_listings(spark, folder), days)


STALE_LISTINGS_SQL = """WITH per AS (SELECT id, max(DT_CREATED) AS last_seen FROM brewery_raw WHERE id IS NOT NULL GROUP BY id),
newest AS (SELECT max(DT_CREATED) AS m FROM brewery_raw)
SELECT id, last_seen, CAST(date_diff('day', CAST(timezone('UTC', last_seen) AS DATE),
                                     CAST(timezone('UTC', m) AS DATE)) AS INTEGER) AS days_absent
FROM per, newest
WHERE date_diff('day', CAST(timezone('UTC', last_seen) AS DATE), CAST(timezone('UTC', m) AS DATE)) > 30"""
