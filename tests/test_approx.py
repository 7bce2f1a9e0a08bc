"""Approximate statistics against exact answers, and the review sample's
properties."""

from __future__ import annotations

import math

import pytest

from brewlake.plans import approx as A
from brewlake.plans.reports import silver_from
from tests.conftest import duck_over, table_folder

SCALES = ["sf0.01", "odd", "sf0.1"]


def _key(v):
    return (v is None, str(v))


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_ids_within_tolerance(spark, data_root, scale):
    folder = table_folder(data_root, scale)
    exact = dict(
        duck_over(folder)
        .execute(
            """SELECT nullif(array_to_string(list_transform(string_split(trim(coalesce(nullif(country, ''),
                 'Unknown Country'), ' '), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' '), '') AS c,
                 count(DISTINCT id) FROM brewery_raw GROUP BY 1"""
        )
        .fetchall()
    )
    got = {r["COUNTRY_NAME"]: r["ids"] for r in A.approx_distinct_ids_by_country(spark, folder).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        if n < 100:
            assert got[c] == n
        else:
            assert abs(got[c] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_cities_within_tolerance(spark, data_root, scale):
    folder = table_folder(data_root, scale)
    s = silver_from(spark, folder).toPandas()
    exact = s.groupby("COUNTRY_NAME", dropna=False)["CITY_NAME"].nunique().to_dict()
    got = {r["COUNTRY_NAME"]: r["cities"] for r in A.approx_distinct_cities_by_country(spark, folder).collect()}
    exact = {(None if isinstance(k, float) else k): v for k, v in exact.items()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert got[c] == n if n < 100 else abs(got[c] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_quantile_ranks_within_one_percent(spark, data_root, scale):
    folder = table_folder(data_root, scale)
    s = silver_from(spark, folder).toPandas()
    per_city = s.groupby(["COUNTRY_NAME", "CITY_NAME"], dropna=False)["BREWERY_ID"].count().reset_index()
    got = {r["COUNTRY_NAME"]: r for r in A.approx_breweries_per_city_quantiles(spark, folder).collect()}
    for country, grp in per_city.groupby("COUNTRY_NAME", dropna=False):
        country = None if isinstance(country, float) else country
        values = sorted(grp["BREWERY_ID"].tolist())
        n = len(values)
        r = got[country]
        assert r["cities"] == n
        slack = math.ceil(0.01 * n)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            rank = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(max(1, rank - slack), min(n, rank + slack) + 1)}
            assert r[name] in allowed


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, data_root, scale):
    folder = table_folder(data_root, scale)
    s = silver_from(spark, folder).toPandas()
    ids = s[s["BREWERY_ID"].notna()]
    n = len(ids)
    counts = ids.groupby(["COUNTRY_NAME", "CITY_NAME"], dropna=False).size().to_dict()
    got = {(r["COUNTRY_NAME"], r["CITY_NAME"]): r["est_breweries"] for r in A.approx_top_cities(spark, folder).collect()}
    norm = {tuple(None if isinstance(x, float) else x for x in k): v for k, v in counts.items()}
    for city, c in norm.items():
        if c >= 0.005 * n:
            assert city in got
    for city, est in got.items():
        assert norm[city] >= 0.004 * n and abs(est - norm[city]) <= 0.001 * n


def test_review_sample(spark, data_root):
    folder = table_folder(data_root, "sf0.01")
    s = silver_from(spark, folder)
    ids = s.where("BREWERY_ID IS NOT NULL")
    sizes = {r["COUNTRY_NAME"]: r["count"] for r in ids.groupBy("COUNTRY_NAME").count().collect()}
    a = A.review_sample_by_country(spark, folder, k=25, seed=1)
    rows = a.collect()
    per = {}
    for r in rows:
        per[r["COUNTRY_NAME"]] = per.get(r["COUNTRY_NAME"], 0) + 1
    assert per == {c: min(25, n) for c, n in sizes.items()}
    assert len({r["BREWERY_ID"] for r in rows}) == len(rows)
    assert a.exceptAll(ids.select(*a.columns)).count() == 0
    again = {r["BREWERY_ID"] for r in A.review_sample_by_country(spark, folder, k=25, seed=1).collect()}
    other = {r["BREWERY_ID"] for r in A.review_sample_by_country(spark, folder, k=25, seed=2).collect()}
    assert again == {r["BREWERY_ID"] for r in rows} and other != again


def test_review_sample_is_uniform(spark):
    # Made-up listings: one country of 40 rows, sampled 10 at a time over many seeds.
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(f"id{i:02d}", "X") for i in range(40)], "BREWERY_ID string, COUNTRY_NAME string")
    seeds = 200
    draws = df.withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(seeds - 1))))
    sample = A.sample_per_group(draws, "COUNTRY_NAME", "BREWERY_ID", 10, "seed")
    per_seed = {r["seed"]: r["count"] for r in sample.groupBy("seed").count().collect()}
    assert per_seed == {s: 10 for s in range(seeds)}
    freq = {r["BREWERY_ID"]: r["count"] for r in sample.groupBy("BREWERY_ID").count().collect()}
    one = {r["BREWERY_ID"] for r in A.sample_per_group(df, "COUNTRY_NAME", "BREWERY_ID", 10, 7).collect()}
    assert one == {r["BREWERY_ID"] for r in sample.where("seed = 7").collect()}
    expected = seeds * 10 / 40
    assert len(freq) == 40
    assert all(abs(v - expected) < 5 * math.sqrt(expected) for v in freq.values())
