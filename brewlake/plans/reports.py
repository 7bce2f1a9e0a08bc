"""Reports over the clean layer, as jobs over a folder of input tables.

Each job takes ``(spark, folder)`` where ``folder`` holds the input tables as
``<name>.parquet``; it builds silver from ``brewery_raw`` with
:func:`brewlake.plans.layers.silver` and returns one report DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the input
tables, for the tests.

Every report aggregates first and only then ranks or joins, so the only
wide operations on silver-sized data are one dedup shuffle and one
partially-aggregated hash aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake import schema as S
from brewlake.functions.metrics import percentage
from brewlake.operators.aggregates import rate_by, side_by_side
from brewlake.plans import layers as L
from brewlake.plans.sql_common import with_silver
from brewlake.session import work_dir
from brewlake.sources.folder import raw_listings, type_codes
from brewlake.sources.tables import committed_versions, register_table, write_partitioned

# Stamp used by the repeatable runs of the jobs (pass ``at=None`` for the
# current time instead).
RUN_AT = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)


def silver_from(spark: SparkSession, folder: str, at: _dt.datetime | None = RUN_AT) -> DataFrame:
    """Silver rows built from the folder's raw listings."""
    return L.silver(raw_listings(spark, folder), at=at)


def store_silver(
    spark: SparkSession, folder: str, root: str | None = None, at: _dt.datetime | None = RUN_AT
) -> L.LayerTables:
    """Store silver from the folder's raw listings under ``root`` (default: a
    fresh folder under the shared checkpoint folder) and register it."""
    tables = L.layer_tables(root or work_dir(spark, "layers"))
    write_partitioned(silver_from(spark, folder, at), tables.silver)
    register_table(spark, tables.silver)
    return tables


def stored_silver(spark: SparkSession, folder: str, root: str | None) -> L.LayerTables:
    """The tables under ``root``; silver is stored first if it isn't there yet."""
    if root and committed_versions(spark, L.layer_tables(root).silver):
        return L.layer_tables(root)
    return store_silver(spark, folder, root)


def _pct_sql(part: str, whole: str) -> str:
    return f"round(CAST({part} AS DOUBLE) / nullif({whole}, 0) * 100, 2)"


# ---------------------------------------------------------------------------


def count_by_type_and_location(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Listings per type, city, state or province and country, from stored
    silver; the report is stored next to it, registered and returned."""
    t = stored_silver(spark, folder, root)
    return L.run_report(spark, t.silver, t.by_type_and_location, L.count_by_type_and_location)


COUNT_BY_TYPE_AND_LOCATION_SQL = with_silver(
    """SELECT TYPE_OF_BREWERY, CITY_NAME, STATE_PROVINCE, COUNTRY_NAME,
  count(BREWERY_ID) AS QUANTITY_OF_BREWERIES
FROM silver GROUP BY ALL"""
)


def closed_share_by_country(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per country: closed listings, all listings, percentage closed; from
    stored silver, stored and registered like it."""
    t = stored_silver(spark, folder, root)
    return L.run_report(spark, t.silver, t.closed_by_country, L.closed_share_by_country)


CLOSED_SHARE_BY_COUNTRY_SQL = with_silver(
    f"""SELECT COUNTRY_NAME,
  count(BREWERY_ID) FILTER (WHERE TYPE_OF_BREWERY = 'Closed' AND COUNTRY_NAME IS NOT NULL) AS CLOSED_BREWERIES,
  count(BREWERY_ID) AS TOTAL_BREWERIES,
  {_pct_sql("CLOSED_BREWERIES", "TOTAL_BREWERIES")} AS PERCENTAGE_CLOSED
FROM silver GROUP BY COUNTRY_NAME"""
)


def online_presence_by_type(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per type: listings, listings with website and phone, percentage; from
    stored silver, stored and registered like it."""
    t = stored_silver(spark, folder, root)
    return L.run_report(spark, t.silver, t.internet_presence, L.online_presence_by_type)


ONLINE_PRESENCE_BY_TYPE_SQL = with_silver(
    f"""SELECT TYPE_OF_BREWERY,
  count(BREWERY_ID) AS TOTAL_BREWERIES,
  count(BREWERY_ID) FILTER (WHERE WEBSITE IS NOT NULL AND CONTACT_PHONE IS NOT NULL
                            AND TYPE_OF_BREWERY IS NOT NULL) AS QUANTITY_OF_BREWERIES_PRESENT_IN_INTERNET,
  {_pct_sql("QUANTITY_OF_BREWERIES_PRESENT_IN_INTERNET", "TOTAL_BREWERIES")} AS PERCENTAGE_PRESENT_IN_INTERNET
FROM silver GROUP BY TYPE_OF_BREWERY"""
)


def country_total(spark: SparkSession, folder: str, country: str = "United States") -> DataFrame:
    """One country's listing count (default United States)."""
    return L.country_total(silver_from(spark, folder), country)


COUNTRY_TOTAL_SQL = with_silver(
    """SELECT COUNTRY_NAME, count(BREWERY_ID) AS TOTAL_BREWERIES
FROM silver WHERE COUNTRY_NAME = 'United States' GROUP BY COUNTRY_NAME"""
)


def closed_share_by_country_and_province(spark: SparkSession, folder: str) -> DataFrame:
    """Closed share per country and state or province."""
    return L.closed_share_by(silver_from(spark, folder), ["COUNTRY_NAME", "STATE_PROVINCE"])


CLOSED_SHARE_BY_COUNTRY_AND_PROVINCE_SQL = with_silver(
    f"""SELECT COUNTRY_NAME, STATE_PROVINCE,
  count(BREWERY_ID) FILTER (WHERE TYPE_OF_BREWERY = 'Closed' AND COUNTRY_NAME IS NOT NULL
                            AND STATE_PROVINCE IS NOT NULL) AS CLOSED_BREWERIES,
  count(BREWERY_ID) AS TOTAL_BREWERIES,
  {_pct_sql("CLOSED_BREWERIES", "TOTAL_BREWERIES")} AS PERCENTAGE_CLOSED
FROM silver GROUP BY COUNTRY_NAME, STATE_PROVINCE"""
)


def online_presence_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Share of listings with both website and phone, per country."""
    present = F.col("WEBSITE").isNotNull() & F.col("CONTACT_PHONE").isNotNull()
    return rate_by(
        silver_from(spark, folder),
        ["COUNTRY_NAME"],
        present,
        "BREWERY_ID",
        "PRESENT",
        "TOTAL_BREWERIES",
        "PERCENTAGE_PRESENT",
    ).select("COUNTRY_NAME", "TOTAL_BREWERIES", "PRESENT", "PERCENTAGE_PRESENT")


ONLINE_PRESENCE_BY_COUNTRY_SQL = with_silver(
    f"""SELECT COUNTRY_NAME,
  count(BREWERY_ID) AS TOTAL_BREWERIES,
  count(BREWERY_ID) FILTER (WHERE WEBSITE IS NOT NULL AND CONTACT_PHONE IS NOT NULL
                            AND COUNTRY_NAME IS NOT NULL) AS PRESENT,
  {_pct_sql("PRESENT", "TOTAL_BREWERIES")} AS PERCENTAGE_PRESENT
FROM silver GROUP BY COUNTRY_NAME"""
)


def type_mix(silver_df: DataFrame) -> DataFrame:
    """Listings of each type within each country and their share of the
    country. The share's denominator is a window over the already
    aggregated (country, type) rows, which number at most countries x types."""
    per_type = silver_df.groupBy("COUNTRY_NAME", "TYPE_OF_BREWERY").agg(F.count("BREWERY_ID").alias("breweries"))
    total = F.sum("breweries").over(Window.partitionBy("COUNTRY_NAME"))
    return per_type.withColumn("share", percentage(F.col("breweries"), total))


def type_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Number and share of each brewery type within each country."""
    return type_mix(silver_from(spark, folder))


TYPE_MIX_BY_COUNTRY_SQL = with_silver(
    f"""SELECT COUNTRY_NAME, TYPE_OF_BREWERY, breweries,
  {_pct_sql("breweries", "sum(breweries) OVER (PARTITION BY COUNTRY_NAME)")} AS share
FROM (SELECT COUNTRY_NAME, TYPE_OF_BREWERY, count(BREWERY_ID) AS breweries FROM silver GROUP BY ALL)"""
)


def top_cities(silver_df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with most listings per country (ties by city name,
    NULL last). Counts are aggregated first; the per-country top-k then runs
    as a partial limit before its shuffle."""
    per_city = silver_df.groupBy("COUNTRY_NAME", "CITY_NAME").agg(F.count("BREWERY_ID").alias("breweries"))
    w = Window.partitionBy("COUNTRY_NAME").orderBy(F.desc("breweries"), F.asc_nulls_last("CITY_NAME"))
    return (
        per_city.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("COUNTRY_NAME", F.col("rank").cast("int").alias("rank"), "CITY_NAME", "breweries")
    )


def top_cities_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cities with the most listings in each country."""
    return top_cities(silver_from(spark, folder), 10)


TOP_CITIES_PER_COUNTRY_SQL = with_silver(
    """SELECT COUNTRY_NAME, CAST(rank AS INTEGER) AS rank, CITY_NAME, breweries FROM (
  SELECT *, row_number() OVER (PARTITION BY COUNTRY_NAME ORDER BY breweries DESC, CITY_NAME ASC NULLS LAST) AS rank
  FROM (SELECT COUNTRY_NAME, CITY_NAME, count(BREWERY_ID) AS breweries FROM silver GROUP BY ALL))
WHERE rank <= 10"""
)


def rollup_counts(silver_df: DataFrame) -> DataFrame:
    """Counts at city, province, country and overall level in one
    aggregate (``ROLLUP``), each row labelled with its level."""
    levels = {0: "city", 1: "province", 3: "country", 7: "all"}
    level = F.lit(None).cast("string")
    for gid, name in levels.items():
        level = F.when(F.col("__gid") == gid, F.lit(name)).otherwise(level)
    return (
        silver_df.rollup("COUNTRY_NAME", "STATE_PROVINCE", "CITY_NAME")
        .agg(F.count("BREWERY_ID").alias("breweries"), F.grouping_id().alias("__gid"))
        .select(level.alias("level"), "COUNTRY_NAME", "STATE_PROVINCE", "CITY_NAME", "breweries")
    )


def rollup_counts_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Listing counts at city, province, country and overall levels."""
    return rollup_counts(silver_from(spark, folder))


ROLLUP_COUNTS_BY_LOCATION_SQL = with_silver(
    """SELECT CASE grouping(COUNTRY_NAME, STATE_PROVINCE, CITY_NAME)
    WHEN 0 THEN 'city' WHEN 1 THEN 'province' WHEN 3 THEN 'country' ELSE 'all' END AS level,
  COUNTRY_NAME, STATE_PROVINCE, CITY_NAME, count(BREWERY_ID) AS breweries
FROM silver GROUP BY ROLLUP (COUNTRY_NAME, STATE_PROVINCE, CITY_NAME)"""
)


def contact_completeness(silver_df: DataFrame) -> DataFrame:
    """Per country: listings with phone, website, both, coordinates."""
    ids = silver_df.where(F.col("BREWERY_ID").isNotNull())
    phone = F.col("CONTACT_PHONE").isNotNull()
    web = F.col("WEBSITE").isNotNull()
    coords = F.col("GEO_LATITUDE").isNotNull() & F.col("GEO_LONGITUDE").isNotNull()
    return ids.groupBy("COUNTRY_NAME").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(phone, 1)).alias("with_phone"),
        F.count(F.when(web, 1)).alias("with_website"),
        F.count(F.when(phone & web, 1)).alias("with_both"),
        F.count(F.when(coords, 1)).alias("with_coordinates"),
    )


def contact_completeness_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, listings with a phone, a website, both, coordinates."""
    return contact_completeness(silver_from(spark, folder))


CONTACT_COMPLETENESS_BY_COUNTRY_SQL = with_silver(
    """SELECT COUNTRY_NAME, count(*) AS total,
  count(*) FILTER (WHERE CONTACT_PHONE IS NOT NULL) AS with_phone,
  count(*) FILTER (WHERE WEBSITE IS NOT NULL) AS with_website,
  count(*) FILTER (WHERE CONTACT_PHONE IS NOT NULL AND WEBSITE IS NOT NULL) AS with_both,
  count(*) FILTER (WHERE GEO_LATITUDE IS NOT NULL AND GEO_LONGITUDE IS NOT NULL) AS with_coordinates
FROM silver WHERE BREWERY_ID IS NOT NULL GROUP BY COUNTRY_NAME"""
)


def operating_status(silver_df: DataFrame, codes: DataFrame) -> DataFrame:
    """Per country: listings of operating, non-operating and unknown types.

    Silver is first reduced to counts per (country, type); only those rows
    meet the type codes, so the join input is bounded by countries x types."""
    per_type = (
        silver_df.where(F.col("BREWERY_ID").isNotNull())
        .groupBy("COUNTRY_NAME", "TYPE_OF_BREWERY")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("__code", F.lower("TYPE_OF_BREWERY"))
    )
    known = codes.select(F.col("type_code").alias("__code"), "operating").dropDuplicates(["__code"])
    joined = per_type.join(known, "__code", "left")
    return joined.groupBy("COUNTRY_NAME").agg(
        F.sum(F.when(F.col("operating") == F.lit(True), F.col("n")).otherwise(0)).cast("long").alias("operating"),
        F.sum(F.when(F.col("operating") == F.lit(False), F.col("n")).otherwise(0)).cast("long").alias("not_operating"),
        F.sum(F.when(F.col("operating").isNull(), F.col("n")).otherwise(0)).cast("long").alias("unknown_type"),
    )


def operating_breweries_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, listings of operating, non-operating or unknown type."""
    return operating_status(silver_from(spark, folder), type_codes(spark, folder))


OPERATING_BREWERIES_BY_COUNTRY_SQL = with_silver(
    """SELECT s.COUNTRY_NAME,
  count(*) FILTER (WHERE t.operating) AS operating,
  count(*) FILTER (WHERE NOT t.operating) AS not_operating,
  count(*) FILTER (WHERE t.operating IS NULL) AS unknown_type
FROM silver s LEFT JOIN type_codes t ON lower(s.TYPE_OF_BREWERY) = t.type_code
WHERE s.BREWERY_ID IS NOT NULL GROUP BY s.COUNTRY_NAME"""
)


def top_closed_cities(silver_df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (country, city) pairs with most closed listings. The global
    top-k keeps a k-row heap per partition before one small final merge."""
    closed = silver_df.where((F.col("TYPE_OF_BREWERY") == F.lit(S.CLOSED_TYPE)) & F.col("BREWERY_ID").isNotNull())
    per_city = closed.groupBy("COUNTRY_NAME", "CITY_NAME").agg(F.count(F.lit(1)).alias("closed_breweries"))
    order = [F.desc("closed_breweries"), F.asc_nulls_last("COUNTRY_NAME"), F.asc_nulls_last("CITY_NAME")]
    top = per_city.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "COUNTRY_NAME",
        "CITY_NAME",
        "closed_breweries",
    )


def closed_breweries_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty cities with the most closed listings."""
    return top_closed_cities(silver_from(spark, folder), 20)


CLOSED_BREWERIES_TOP_CITIES_SQL = with_silver(
    """SELECT CAST(row_number() OVER (ORDER BY closed_breweries DESC, COUNTRY_NAME ASC NULLS LAST,
    CITY_NAME ASC NULLS LAST) AS INTEGER) AS rank, COUNTRY_NAME, CITY_NAME, closed_breweries
FROM (SELECT COUNTRY_NAME, CITY_NAME, count(*) AS closed_breweries FROM silver
      WHERE TYPE_OF_BREWERY = 'Closed' AND BREWERY_ID IS NOT NULL GROUP BY ALL)
ORDER BY rank LIMIT 20"""
)


def gold_totals(silver_df: DataFrame) -> DataFrame:
    """One row checking that silver and the three reports agree on the
    number of counted listings. All branches read the same silver plan, so
    Spark computes its dedup shuffle once and reuses it."""
    by_location = L.count_by_type_and_location(silver_df).agg(F.sum("QUANTITY_OF_BREWERIES").alias("v"))
    by_country = L.closed_share_by_country(silver_df).agg(F.sum("TOTAL_BREWERIES").alias("v"))
    by_type = L.online_presence_by_type(silver_df).agg(F.sum("TOTAL_BREWERIES").alias("v"))
    base = silver_df.agg(F.count(F.lit(1)).alias("silver_rows"), F.count("BREWERY_ID").alias("silver_ids"))
    row = side_by_side(
        base,
        by_location.select(F.coalesce(F.col("v"), F.lit(0)).alias("by_location")),
        by_country.select(F.coalesce(F.col("v"), F.lit(0)).alias("by_country")),
        by_type.select(F.coalesce(F.col("v"), F.lit(0)).alias("by_type")),
    )
    agreed = (
        (F.col("silver_ids") == F.col("by_location"))
        & (F.col("silver_ids") == F.col("by_country"))
        & (F.col("silver_ids") == F.col("by_type"))
    )
    return row.withColumn("agreed", agreed)


def reconcile_gold_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the three reports and silver agree on counted listings."""
    return gold_totals(silver_from(spark, folder))


RECONCILE_GOLD_TOTALS_SQL = with_silver(
    """SELECT count(*) AS silver_rows, count(BREWERY_ID) AS silver_ids,
  count(BREWERY_ID) AS by_location, count(BREWERY_ID) AS by_country, count(BREWERY_ID) AS by_type,
  true AS agreed
FROM silver"""
)
