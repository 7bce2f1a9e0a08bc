"""Ingest jobs over recorded fetch runs (``brewery_pages`` in a folder of
input tables): bronze rows under the complete-run and stop-on-error rules,
run outcomes, every decoded record, quarantined responses and retry counts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.plans import layers as L
from brewlake.plans.reports import RUN_AT
from brewlake.plans.sql_common import RUN_AT_SQL
from brewlake.schema import SOURCE_COLUMNS
from brewlake.session import stored_once, work_dir
from brewlake.sources import pages as P
from brewlake.sources.folder import recorded_pages
from brewlake.sources.tables import TableSpec, read_layer, write_replace_schema


def bronze_from_pages(
    spark: SparkSession, folder: str, at: _dt.datetime | None = RUN_AT, root: str | None = None
) -> DataFrame:
    """Bronze rows from recorded responses, accepting complete runs only. They
    replace the bronze table under ``root`` (default: a fresh folder under the
    shared checkpoint folder), unless no run is complete; the returned rows also
    name their run, page and position."""
    outcomes = P.decoded_outcomes(recorded_pages(spark, folder))
    records = stored_once(P.accepted_records(outcomes, at), "records")
    if not P.run_outcomes(outcomes).where("accepted").isEmpty():
        L.store_bronze(records, L.layer_tables(root or work_dir(spark, "layers")).bronze, at)
    return records


def bronze_from_pages_truncating(spark: SparkSession, folder: str, at: _dt.datetime | None = RUN_AT) -> DataFrame:
    """Bronze rows under the stop-on-error rule (no run is rejected)."""
    return P.bronze_records_truncating(recorded_pages(spark, folder), at)


def fetch_run_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch run: complete or not, end page, failed page, records."""
    return P.fetch_run_report(recorded_pages(spark, folder))


def parse_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every good response, whatever the run's outcome."""
    return P.page_records(recorded_pages(spark, folder))


def quarantine_bad_pages(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write status-200 responses with unusable bodies (body included) to a
    quarantine table under ``quarantine`` (default: a fresh folder under the
    shared checkpoint folder) and return their keys and body lengths."""
    spec = TableSpec("QUARANTINED_PAGES", quarantine or work_dir(spark, "quarantined-pages"))
    write_replace_schema(P.bad_responses(recorded_pages(spark, folder)), spec)
    return read_layer(spark, spec).select("fetch_id", "page", "attempt", "body_chars")


def page_retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and runs per HTTP status and attempt number."""
    return P.retry_stats(recorded_pages(spark, folder))


def field_changes(pages: DataFrame) -> DataFrame:
    """Per fetch run and field of its records or of the run's before: how many
    records have it, its JSON types, and whether it is new, lost or retyped
    against the run before (NULL in the first run). Runs follow each other by
    their first response; those without records are skipped.

    Records are reduced to one row per run and field before runs are compared."""
    good = P.distinct_responses(pages.select("fetch_id", "page", "attempt", "status", "body"))
    good = P.with_decoded(good).where("good")
    typed = F.from_json("body", "array<map<string,variant>>")
    entries = good.select("fetch_id", F.explode(typed).alias("record")).select("fetch_id", F.explode("record").alias("field", "value"))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    named = (
        F.when(F.col("value").isNull() | (kind == "VOID"), None)
        .when(kind == "ARRAY", "array")
        .when(kind == "OBJECT", "object")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "STRING", "string")
        .otherwise("number")
    )
    fields = stored_once(
        entries.groupBy("fetch_id", "field").agg(F.count("*").alias("records"), F.sort_array(F.collect_set(named)).alias("json_types")),
        "fields",
    )
    began = pages.groupBy("fetch_id").agg(F.min("fetched_at").alias("at")).join(fields.select("fetch_id").distinct(), "fetch_id")
    # One row per fetch run.
    runs = began.select("fetch_id", F.row_number().over(Window.orderBy("at", "fetch_id")).alias("run"))
    found = fields.join(runs, "fetch_id").select("run", "field", F.struct("records", "json_types").alias("found"))
    after = found.select((F.col("run") + 1).alias("run"), "field", F.col("found").alias("before"))
    both = found.unionByName(after, allowMissingColumns=True).groupBy("run", "field")
    both = both.agg(F.max("found").alias("found"), F.max("before").alias("before")).join(runs, "run")
    now, before = F.coalesce("found.json_types", F.array()), F.col("before.json_types")
    retyped = (F.size(now) > 0) & (F.size(before) > 0) & (now != before)
    change = F.when(F.col("before").isNull(), "new").when(F.col("found").isNull(), "lost").when(retyped, "retyped").otherwise("same")
    return both.select(
        "fetch_id",
        "field",
        F.coalesce("found.records", F.lit(0)).cast("long").alias("records"),
        now.alias("json_types"),
        F.when(F.col("run") > 1, change).alias("change"),
        F.col("field").isin(SOURCE_COLUMNS).alias("declared"),
    )


def page_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that the API added, dropped or retyped from run to run."""
    return field_changes(recorded_pages(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_RESPONSES_SQL = """responses AS (
  SELECT DISTINCT ON (fetch_id, page, attempt) * FROM brewery_pages
),
decoded AS (
  SELECT *,
    coalesce(CASE WHEN status = 200 AND json_valid(body) THEN
               CASE WHEN json_type(body) = 'ARRAY'
                    THEN len(list_filter(json_type(body, '$[*]'), lambda t: t <> 'OBJECT')) = 0 END END,
             false) AS good,
    CASE WHEN status = 200 AND json_valid(body) THEN
      CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END END AS n_records
  FROM responses
),
outcomes AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id, page ORDER BY attempt DESC) AS rk FROM decoded)
  WHERE rk = 1
)"""


def _java_double_text(d: str) -> str:
    """A double as Spark prints it: DuckDB's shortest form, except that
    scientific notation is written ``1.0E-5`` instead of ``1e-05``."""
    s = f"CAST({d} AS VARCHAR)"
    m = f"split_part({s}, 'e', 1)"
    e = f"split_part({s}, 'e', 2)"
    return (
        f"(CASE WHEN NOT contains({s}, 'e') THEN {s} "
        f"ELSE (CASE WHEN contains({m}, '.') THEN {m} ELSE {m} || '.0' END) || 'E' || "
        f"CAST(CAST({e} AS INTEGER) AS VARCHAR) END)"
    )


def _field_sql(rec: str, key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (
        f"CASE json_type({rec}, {path}) WHEN 'VARCHAR' THEN json_extract_string({rec}, {path}) "
        f"WHEN 'NULL' THEN NULL "
        f"WHEN 'DOUBLE' THEN {_java_double_text(f'CAST(json_extract_string({rec}, {path}) AS DOUBLE)')} "
        f"ELSE json_extract_string({rec}, {path}) END AS \"{key}\""
    )


_KNOWN_KEYS_SQL = "[" + ", ".join(f"'{c}'" for c in SOURCE_COLUMNS) + "]"

_RECORDS_SQL = (
    "SELECT fetch_id, page, attempt, CAST(i + 1 AS INTEGER) AS position, "
    + ", ".join(_field_sql("rec", c) for c in SOURCE_COLUMNS)
    + f", CAST(len(list_filter(json_keys(rec), lambda k: NOT list_contains({_KNOWN_KEYS_SQL}, k))) AS INTEGER) AS unknown_keys"
    + " FROM (SELECT fetch_id, page, attempt, i, json_extract(body, '$[' || i || ']') AS rec"
    + " FROM (SELECT *, unnest(range(CAST(n_records AS BIGINT))) AS i FROM {source} WHERE good))"
)

_RUNS_SQL = """runs AS (
  SELECT o.fetch_id,
    min(page) FILTER (WHERE good AND n_records = 0) AS end_page,
    max(page) AS max_page
  FROM outcomes o GROUP BY o.fetch_id
),
limits AS (SELECT *, coalesce(end_page - 1, max_page) AS lim FROM runs),
expected AS (
  SELECT l.fetch_id, unnest(range(1, l.lim + 1)) AS page FROM limits l WHERE l.lim >= 1
),
failures AS (
  SELECT e.fetch_id, min(e.page) AS failed_page
  FROM expected e LEFT JOIN outcomes o ON o.fetch_id = e.fetch_id AND o.page = e.page
  WHERE o.page IS NULL OR NOT o.good GROUP BY e.fetch_id
),
run_status AS (
  SELECT l.fetch_id, CAST(l.end_page AS INTEGER) AS end_page, CAST(f.failed_page AS INTEGER) AS failed_page,
         l.end_page IS NOT NULL AND f.failed_page IS NULL AS accepted
  FROM limits l LEFT JOIN failures f USING (fetch_id)
)"""

BRONZE_FROM_PAGES_SQL = f"""WITH {_RESPONSES_SQL}, {_RUNS_SQL},
kept AS (SELECT o.* FROM outcomes o JOIN run_status v USING (fetch_id)
         WHERE v.accepted AND o.page >= 1 AND o.page < v.end_page)
SELECT fetch_id, page, position, {", ".join(SOURCE_COLUMNS)},
  {RUN_AT_SQL} AS DT_CREATED, {RUN_AT_SQL} AS DT_UPDATED
FROM ({_RECORDS_SQL.format(source="kept")})"""

BRONZE_FROM_PAGES_TRUNCATING_SQL = f"""WITH {_RESPONSES_SQL},
maxp AS (SELECT fetch_id, max(page) AS max_page FROM outcomes GROUP BY fetch_id),
expected AS (SELECT fetch_id, unnest(range(1, max_page + 2)) AS page FROM maxp),
stops AS (
  SELECT e.fetch_id, min(e.page) AS stop_page
  FROM expected e LEFT JOIN outcomes o ON o.fetch_id = e.fetch_id AND o.page = e.page
  WHERE o.page IS NULL OR NOT o.good OR o.n_records = 0 GROUP BY e.fetch_id
),
kept AS (SELECT o.* FROM outcomes o JOIN stops s USING (fetch_id) WHERE o.page >= 1 AND o.page < s.stop_page)
SELECT fetch_id, page, position, {", ".join(SOURCE_COLUMNS)},
  {RUN_AT_SQL} AS DT_CREATED, {RUN_AT_SQL} AS DT_UPDATED
FROM ({_RECORDS_SQL.format(source="kept")})"""

FETCH_RUN_OUTCOME_SQL = f"""WITH {_RESPONSES_SQL}, {_RUNS_SQL},
recs AS (SELECT o.fetch_id, sum(o.n_records) AS n FROM outcomes o JOIN run_status v USING (fetch_id)
         WHERE v.accepted AND o.page >= 1 AND o.page < v.end_page GROUP BY o.fetch_id),
tries AS (SELECT fetch_id, count(*) AS responses,
                 count(DISTINCT page) FILTER (WHERE attempts > 1) AS retried_pages
          FROM (SELECT fetch_id, page, attempt, count(*) OVER (PARTITION BY fetch_id, page) AS attempts
                FROM responses) GROUP BY fetch_id)
SELECT v.fetch_id, v.accepted, v.end_page, v.failed_page,
  CAST(CASE WHEN v.accepted THEN coalesce(r.n, 0) ELSE 0 END AS BIGINT) AS records,
  t.responses, t.retried_pages
FROM run_status v JOIN tries t USING (fetch_id) LEFT JOIN recs r USING (fetch_id)"""

PARSE_PAGE_RECORDS_SQL = f"""WITH {_RESPONSES_SQL}
{_RECORDS_SQL.format(source="(SELECT * FROM decoded WHERE good)")}"""

QUARANTINE_BAD_PAGES_SQL = f"""WITH {_RESPONSES_SQL}
SELECT fetch_id, page, attempt, CAST(length(body) AS INTEGER) AS body_chars
FROM decoded WHERE status = 200 AND NOT good"""

PAGE_RETRY_STATS_SQL = """SELECT status, attempt, count(*) AS responses, count(DISTINCT fetch_id) AS runs
FROM (SELECT DISTINCT fetch_id, page, attempt, status FROM brewery_pages) GROUP BY status, attempt"""


PAGE_SCHEMA_DRIFT_SQL = f"""WITH {_RESPONSES_SQL},
records AS (SELECT fetch_id, json_extract(body, '$[' || i || ']') AS rec
            FROM (SELECT *, unnest(range(CAST(n_records AS BIGINT))) AS i FROM decoded WHERE good)),
entries AS (SELECT fetch_id, field, json_type(json_extract(rec, '$."' || field || '"')) AS kind
            FROM (SELECT *, unnest(json_keys(rec)) AS field FROM records)),
fields AS (SELECT fetch_id, field, count(*) AS records, coalesce(list_sort(list(DISTINCT CASE
    WHEN kind IN ('ARRAY', 'OBJECT', 'BOOLEAN') THEN lower(kind) WHEN kind = 'VARCHAR' THEN 'string' ELSE 'number' END)
    FILTER (WHERE kind <> 'NULL')), []) AS json_types FROM entries GROUP BY ALL),
runs AS (SELECT fetch_id, row_number() OVER (ORDER BY min(fetched_at), fetch_id) AS run
         FROM brewery_pages WHERE fetch_id IN (SELECT fetch_id FROM fields) GROUP BY fetch_id),
numbered AS (SELECT * FROM fields JOIN runs USING (fetch_id)),
pairs AS (SELECT run, field FROM numbered UNION SELECT run + 1, field FROM numbered)
SELECT r.fetch_id, p.field, coalesce(n.records, 0) AS records, coalesce(n.json_types, []) AS json_types,
  CASE WHEN p.run = 1 THEN NULL WHEN b.field IS NULL THEN 'new' WHEN n.field IS NULL THEN 'lost'
       WHEN len(n.json_types) > 0 AND len(b.json_types) > 0 AND n.json_types <> b.json_types THEN 'retyped' ELSE 'same' END AS change,
  p.field IN ({", ".join(f"'{c}'" for c in SOURCE_COLUMNS)}) AS declared
FROM pairs p JOIN runs r ON r.run = p.run
LEFT JOIN numbered n ON n.run = p.run AND n.field = p.field
LEFT JOIN numbered b ON b.run = p.run - 1 AND b.field = p.field"""
