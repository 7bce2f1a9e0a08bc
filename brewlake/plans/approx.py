"""Approximate statistics and sampling over the raw and clean layers.

* Distinct counts use theta sketches, which are merged across partitions, so no
  group's values are ever gathered in one place. A sketch that is not full
  holds every distinct value's hash, so small counts are exact.
* Quantiles of listings per city use Greenwald-Khanna sketches
  (``percentile_approx``) over the per-city counts.
* Heavy-hitter cities are found from the per-city counts, which a partial
  aggregate computes exactly at the cost of one row per city.
* The review sample ranks rows by a seeded hash within each country and
  keeps the first k, which runs as a partial top-k before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions.text import clean_country
from brewlake.plans.reports import silver_from
from brewlake.sources.folder import raw_listings

# Base-2 logarithm of the hashes a distinct-count sketch keeps: exact up to about
# 16,000 values, with a relative standard error below 1% beyond.
SKETCH_BITS = 14

# Rank accuracy of the quantile sketches (rank error at most n / accuracy).
QUANTILE_ACCURACY = 10_000


def distinct_per_group(df: DataFrame, group: str, value: Column, alias: str) -> DataFrame:
    """Approximate distinct non-NULL text ``value`` per ``group``, in one pass."""
    # Sketches skip empty strings, so every value gets a first character.
    marked = df.select(F.col(group), F.concat(F.lit("="), value).alias("__v"))
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("__v", SKETCH_BITS))
    return marked.groupBy(group).agg(F.coalesce(estimate, F.lit(0)).cast("long").alias(alias))


def approx_distinct_ids_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct listing ids ever loaded per cleaned country."""
    raw = raw_listings(spark, folder).withColumn("COUNTRY_NAME", clean_country("country"))
    return distinct_per_group(raw, "COUNTRY_NAME", F.col("id"), "ids")


def approx_distinct_cities_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct city names per country in the clean layer."""
    return distinct_per_group(silver_from(spark, folder), "COUNTRY_NAME", F.col("CITY_NAME"), "cities")


def city_count_quantiles(silver_df: DataFrame) -> DataFrame:
    """Per country: number of cities and approximate p50, p90 and p99 of
    listings per city (cities with 0 counted listings included)."""
    per_city = silver_df.groupBy("COUNTRY_NAME", "CITY_NAME").agg(F.count("BREWERY_ID").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return per_city.groupBy("COUNTRY_NAME").agg(F.count(F.lit(1)).alias("cities"), q.alias("__q")).select(
        "COUNTRY_NAME",
        "cities",
        F.col("__q")[0].cast("long").alias("p50"),
        F.col("__q")[1].cast("long").alias("p90"),
        F.col("__q")[2].cast("long").alias("p99"),
    )


def approx_breweries_per_city_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of listings per city."""
    return city_count_quantiles(silver_from(spark, folder))


def heavy_cities(silver_df: DataFrame, share: float = 0.005) -> DataFrame:
    """Cities (country, city) holding at least ``share`` of all listings
    with an id, with their listing counts."""
    ids = silver_df.where(F.col("BREWERY_ID").isNotNull())
    per_city = ids.groupBy("COUNTRY_NAME", "CITY_NAME").agg(F.count(F.lit(1)).alias("est_breweries"))
    total = ids.agg(F.count(F.lit(1))).scalar()
    return per_city.where(F.col("est_breweries") >= F.lit(share) * total).select(
        "COUNTRY_NAME", "CITY_NAME", "est_breweries"
    )


def approx_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Cities holding at least half a percent of all counted listings."""
    return heavy_cities(silver_from(spark, folder))


def sample_per_group(df: DataFrame, group: str, key: str, k: int, seed: int | str) -> DataFrame:
    """Exactly ``min(k, n)`` rows per group, uniformly without replacement:
    rows are ranked by a hash of (seed, key), a fixed pseudo-random order
    for a given seed, and the first ``k`` per group are kept. ``seed`` may
    name a column, which then draws one sample per seed value."""
    seed_col = F.col(seed) if isinstance(seed, str) else F.lit(seed)
    order = F.xxhash64(seed_col, F.col(key))
    parts = [group, seed] if isinstance(seed, str) else [group]
    w = Window.partitionBy(*parts).orderBy(order, F.col(key))
    return df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).drop("__r")


def review_sample_by_country(spark: SparkSession, folder: str, k: int = 25, seed: int = 7) -> DataFrame:
    """A per-country random sample of clean listings for manual review."""
    ids = silver_from(spark, folder).where(F.col("BREWERY_ID").isNotNull())
    return sample_per_group(ids, "COUNTRY_NAME", "BREWERY_ID", k, seed).select(
        "BREWERY_ID", "COUNTRY_NAME", "CITY_NAME", "BREWERY_NAME"
    )


BENCH_JOBS = ["approx_distinct_ids_by_country", "approx_breweries_per_city_quantiles", "approx_top_cities"]
