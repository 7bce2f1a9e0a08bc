"""A directory with one complete row per real brewery, and the reports from it.

Listings that are probably the same brewery become one row. Each field holds the
last value that any of them had, country spellings are unified, and breweries
without usable coordinates get those of their surroundings. Silver and the plain
reports stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake import schema as S
from brewlake.functions.geo import parse_decimal, valid_coordinates
from brewlake.plans import layers as L
from brewlake.plans.completion import (
    ESTIMATE_MISSING_COORDINATES_SQL,
    RESTORE_LOST_VALUES_SQL,
    VALUE_COLUMNS,
    estimated_coordinates,
    last_value,
)
from brewlake.plans.entities import entity_groups
from brewlake.plans.monitoring import INFER_COUNTRY_ALIASES_SQL, country_aliases
from brewlake.plans.sql_common import SILVER_SQL, title_case_sql
from brewlake.session import stored_once, work_dir
from brewlake.sources.folder import raw_listings
from brewlake.sources.tables import TableSpec, read_layer, register_table, write_snapshot

TEXT_COLUMNS = [c for c in S.SILVER_COLUMNS if c not in ("GEO_LATITUDE", "GEO_LONGITUDE")]


def merged_listings(raw: DataFrame, groups: DataFrame) -> DataFrame:
    """One clean row per group of listings (``BREWERY_ID``, ``group_id``), with the
    last known value of every field and ``listings``, the size of the group.

    Raw rows are reduced to one per listing before they meet the groups, so a
    listing with very many versions weighs on no task, nor does a large group."""
    last = raw.where("id != ''").groupBy("id").agg(*[last_value(c).alias(c) for c in VALUE_COLUMNS])
    members = groups.select(F.col("BREWERY_ID").alias("id"), "group_id")
    merged = (
        last.join(members, "id")
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("listings"), *[F.min(c).alias(c) for c in VALUE_COLUMNS])
    )
    values = merged.select(F.col("group_id").alias("id"), *[F.col(f"{c}.value").alias(c) for c in VALUE_COLUMNS], "listings")
    return L.clean_rows(values, keep=["listings"]).drop(*S.AUDIT_COLUMNS)


def trusted_directory(raw: DataFrame) -> DataFrame:
    """The directory from raw listing rows. ``location_basis`` is ``own`` for a
    brewery's own coordinates, else the surroundings they were taken from."""
    aliases = country_aliases(raw).select(F.col("country_spelling").alias("COUNTRY_NAME"), F.col("country").alias("meant"))
    rows = merged_listings(raw, entity_groups(L.silver(raw)))
    rows = rows.join(aliases, "COUNTRY_NAME", "left").withColumn("COUNTRY_NAME", F.coalesce("meant", "COUNTRY_NAME"))
    rows = stored_once(rows.drop("meant"), "trusted")
    around = estimated_coordinates(rows).select("BREWERY_ID", "basis", F.struct("latitude", "longitude").alias("around"))
    lat, lon = parse_decimal("GEO_LATITUDE"), parse_decimal("GEO_LONGITUDE")
    own = F.when(valid_coordinates(lat, lon), F.struct(lat.alias("latitude"), lon.alias("longitude")))
    placed = rows.join(around, "BREWERY_ID", "left").withColumn("own", own)
    return placed.select(
        *TEXT_COLUMNS,
        F.coalesce("own.latitude", "around.latitude").alias("latitude"),
        F.coalesce("own.longitude", "around.longitude").alias("longitude"),
        F.when(F.col("own").isNotNull(), "own").otherwise(F.col("basis")).alias("location_basis"),
        "listings",
    )


def trusted_tables(root: str) -> dict[str, TableSpec]:
    """The stored directory and its reports, under names of their own."""
    r = f"{root.rstrip('/')}/TRUSTED"
    return {
        "directory": TableSpec("TRUSTED_DIRECTORY", f"{r}/directory"),
        "by_type_and_location": TableSpec(
            "TRUSTED_BREWERIES_BY_TYPE_AND_LOCATION", f"{r}/breweries_by_type_and_location", S.GOLD_BY_TYPE_AND_LOCATION_SCHEMA
        ),
        "closed_by_country": TableSpec(
            "TRUSTED_CLOSED_BREWERIES_BY_COUNTRY", f"{r}/closed_breweries_by_country", S.GOLD_CLOSED_BY_COUNTRY_SCHEMA
        ),
        "internet_presence": TableSpec("TRUSTED_INTERNET_PRESENCE", f"{r}/internet_presence", S.GOLD_INTERNET_PRESENCE_SCHEMA),
    }


def build_trusted_directory(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store and register the directory of the folder's raw listings and the three
    reports from it under ``root`` (default: a fresh folder under the shared
    checkpoint folder); returns the directory."""
    tables = trusted_tables(root or work_dir(spark, "trusted-directory"))
    directory = tables["directory"]
    write_snapshot(trusted_directory(raw_listings(spark, folder)), directory)
    register_table(spark, directory)
    L.run_report(spark, directory, tables["by_type_and_location"], L.count_by_type_and_location)
    L.run_report(spark, directory, tables["closed_by_country"], L.closed_share_by_country)
    L.run_report(spark, directory, tables["internet_presence"], L.online_presence_by_type)
    return read_layer(spark, directory)


# The same rows, given the groups of listings as a view ``listing_groups``: the
# restored and renamed values of each group pass through the clean layer as if
# they were its only raw row.
TRUSTED_ROWS_SQL = f"""WITH restored AS (
  WITH brewery_raw AS (
    SELECT r.* REPLACE (g.group_id AS id) FROM main.brewery_raw r JOIN listing_groups g ON g.BREWERY_ID = r.id)
  {RESTORE_LOST_VALUES_SQL.replace("WITH kept AS", ", kept AS", 1)}
),
aliases AS ({INFER_COUNTRY_ALIASES_SQL}),
unified AS (
  SELECT r.* EXCLUDE (restored_fields) REPLACE (coalesce(a.country, r.country) AS country),
    CAST(NULL AS TIMESTAMPTZ) AS DT_CREATED, CAST(NULL AS TIMESTAMPTZ) AS DT_UPDATED, '' AS ingest_file_name
  FROM restored r LEFT JOIN aliases a ON a.country_spelling = {title_case_sql("coalesce(r.country, 'Unknown Country')")}
),
clean AS ({SILVER_SQL.replace("brewery_raw", "unified")}),
around AS ({ESTIMATE_MISSING_COORDINATES_SQL.replace("brewery_raw", "unified")}),
sizes AS (SELECT group_id, count(*) AS listings FROM listing_groups GROUP BY group_id)
SELECT {", ".join(f"c.{c}" for c in TEXT_COLUMNS)},
  CASE WHEN a.BREWERY_ID IS NULL THEN CAST(c.GEO_LATITUDE AS DOUBLE) ELSE a.latitude END AS latitude,
  CASE WHEN a.BREWERY_ID IS NULL THEN CAST(c.GEO_LONGITUDE AS DOUBLE) ELSE a.longitude END AS longitude,
  CASE WHEN a.BREWERY_ID IS NULL THEN 'own' ELSE a.basis END AS location_basis, s.listings
FROM clean c LEFT JOIN around a USING (BREWERY_ID) JOIN sizes s ON s.group_id = c.BREWERY_ID"""
