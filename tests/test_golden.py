"""Golden results on a 13-row hand-made bronze table that exercises the NULL
and blank rules of the clean layer and the reports."""

from __future__ import annotations

import datetime as dt

import pytest

from brewlake import schema as S
from brewlake.plans import layers as L


def _day(d):
    return None if d is None else dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)


# Made-up listings for the test.
# (id, name, brewery_type, city, state_province, country, phone, website_url, day); other fields NULL.
FIXTURE = [
    ("a", "old name", "micro", "austin", "Texas", "united states", "1", "w", 1),
    ("a", " o'neil's ALE ", " CLOSED ", "austin", "Texas", "united states", "1", "w", 2),
    ("b", "", "micro", " AUSTIN", "Texas", "UNITED STATES", "2", "w", 1),
    ("c", None, "micro", "austin", "Texas", " united states", None, "w", 1),
    ("d", " ", "micro", "austin", "texas", "united states", "3", "", 1),
    ("e", "e", None, None, None, None, "4", "w", 1),
    ("f", "f", "brewpub", "winston-salem", "North Carolina", "united states", " ", " ", 1),
    (None, "n1", "closed", "cork", "Cork", "ireland", "5", "w", 1),
    (None, "n2", "closed", "cork", "Cork", "ireland", "5", "w", 2),
    ("", "n3", "nano", "lima", "Lima", "peru", None, None, 1),
    ("g", "g", "large", "cork", "Cork", "ireland", None, None, 1),
    ("g", "undated", "closed", "cork", "Cork", "ireland", "6", "w", None),
    ("h", "h", "closed", "são PAULO", "", "brazil", "7", None, 1),
]

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def bronze(spark):
    rows = []
    for id_, name, typ, city, prov, country, phone, web, day in FIXTURE:
        rec = {c: None for c in S.SOURCE_COLUMNS}
        rec.update(
            id=id_, name=name, brewery_type=typ, city=city, state_province=prov, country=country, phone=phone,
            website_url=web,
        )
        rows.append(tuple(rec[c] for c in S.SOURCE_COLUMNS) + (_day(day), _day(day)))
    return spark.createDataFrame(rows, S.BRONZE_SCHEMA)


@pytest.fixture(scope="module")
def silver(bronze):
    return L.silver(bronze, at=AT).cache()


def _rows(df, cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=lambda t: tuple((v is None, str(v)) for v in t))


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_silver_rows_and_cleaning(silver):
    assert silver.count() == 10
    by_id = {r["BREWERY_ID"]: r for r in silver.collect() if r["BREWERY_ID"] is not None}
    assert by_id["a"]["BREWERY_NAME"] == "O'neil's Ale"
    assert by_id["a"]["TYPE_OF_BREWERY"] == "Closed"
    assert by_id["b"]["BREWERY_NAME"] == "Unknown Brewery"
    assert by_id["c"]["BREWERY_NAME"] == "Unknown Brewery"
    assert by_id["d"]["BREWERY_NAME"] == ""
    assert by_id["g"]["BREWERY_NAME"] == "G"  # the undated row loses
    assert by_id["e"]["CITY_NAME"] == "Unknown City" and by_id["e"]["COUNTRY_NAME"] == "Unknown Country"
    assert by_id["f"]["CITY_NAME"] == "Winston-salem"
    assert by_id["h"]["STATE_PROVINCE"] is None and by_id["h"]["CITY_NAME"] == "São Paulo"
    nulls = [r for r in silver.collect() if r["BREWERY_ID"] is None]
    assert len(nulls) == 2  # a NULL raw id and an '' raw id
    assert {r["BREWERY_NAME"] for r in nulls} == {"N2", "N3"}
    assert silver.columns == S.SILVER_COLUMNS + S.AUDIT_COLUMNS
    assert all(r["DT_CREATED"] == AT.replace(tzinfo=None) for r in silver.collect())


def test_count_by_type_and_location(silver):
    got = _rows(
        L.count_by_type_and_location(silver),
        ["TYPE_OF_BREWERY", "CITY_NAME", "STATE_PROVINCE", "COUNTRY_NAME", "QUANTITY_OF_BREWERIES"],
    )
    assert got == _sorted(
        [
            ("Micro", "Austin", "Texas", "United States", 2),
            ("Brewpub", "Winston-salem", "North Carolina", "United States", 1),
            ("Closed", "Austin", "Texas", "United States", 1),
            ("Closed", "São Paulo", None, "Brazil", 1),
            ("Large", "Cork", "Cork", "Ireland", 1),
            ("Micro", "Austin", "texas", "United States", 1),
            (None, "Unknown City", None, "Unknown Country", 1),
            ("Closed", "Cork", "Cork", "Ireland", 0),
            ("Nano", "Lima", "Lima", "Peru", 0),
        ]
    )


EXPECTED_CLOSED = _sorted(
    [
        ("Brazil", 1, 1, 100.0),
        ("United States", 1, 5, 20.0),
        ("Ireland", 0, 1, 0.0),
        ("Unknown Country", 0, 1, 0.0),
        ("Peru", 0, 0, None),
    ]
)

EXPECTED_PRESENCE = _sorted(
    [
        ("Brewpub", 1, 1, 100.0),
        ("Closed", 2, 1, 50.0),
        ("Micro", 3, 1, 33.33),
        ("Large", 1, 0, 0.0),
        (None, 1, 0, 0.0),
        ("Nano", 0, 0, None),
    ]
)


@pytest.mark.parametrize("single_pass", [True, False])
def test_closed_share_by_country(silver, single_pass):
    cols = ["COUNTRY_NAME", "CLOSED_BREWERIES", "TOTAL_BREWERIES", "PERCENTAGE_CLOSED"]
    assert _rows(L.closed_share_by_country(silver, single_pass), cols) == EXPECTED_CLOSED


@pytest.mark.parametrize("single_pass", [True, False])
def test_online_presence_by_type(silver, single_pass):
    cols = [
        "TYPE_OF_BREWERY",
        "TOTAL_BREWERIES",
        "QUANTITY_OF_BREWERIES_PRESENT_IN_INTERNET",
        "PERCENTAGE_PRESENT_IN_INTERNET",
    ]
    assert _rows(L.online_presence_by_type(silver, single_pass), cols) == EXPECTED_PRESENCE


def test_country_total(silver):
    assert [tuple(r) for r in L.country_total(silver).collect()] == [("United States", 5)]
    assert L.country_total(silver, "Atlantis").count() == 0


def test_reports_sorted_largest_first(silver):
    pct = [r["PERCENTAGE_CLOSED"] for r in L.closed_share_by_country(silver).collect()]
    non_null = [p for p in pct if p is not None]
    assert non_null == sorted(non_null, reverse=True) and pct[-1] is None


def test_silver_same_under_any_partitioning(bronze):
    cols = S.SILVER_COLUMNS
    base = _rows(L.silver(bronze, at=AT), cols)
    for n in (1, 3, 7):
        assert _rows(L.silver(bronze.repartition(n), at=AT), cols) == base
