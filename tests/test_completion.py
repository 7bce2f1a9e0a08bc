"""Values restored from earlier loads, estimated places, steady periods and
changed fields, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math

import numpy as np
import pytest

from brewlake import schema as S
from brewlake.plans import completion as C
from brewlake.plans.ingest import field_changes

UTC = dt.timezone.utc


def raw(spark, rows):
    return spark.createDataFrame([{f.name: None for f in S.RAW_SCHEMA} | r for r in rows], S.RAW_SCHEMA)


def test_each_field_keeps_its_last_value(spark):
    def row(day, **values):
        return {"id": "a", "DT_CREATED": day and dt.datetime(2024, 1, day, tzinfo=UTC), "ingest_file_name": "f"} | values

    rows = [
        row(3, name="", phone=" ", city="Lima", state=None),
        row(2, name="New", phone=None, city="Cusco"),
        row(2, name="Also new", phone="5", state=" "),
        row(1, name="Old", website_url="w"),
        row(None, name="Undated", street="s"),
        {"id": "", "name": "no id"},
        {"name": "no id either"},
    ]
    (got,) = C.newest_values(raw(spark, rows * 2)).collect()
    kept = (got.name, got.phone, got.city, got.website_url, got.street, got.state, got.restored_fields)
    assert kept == ("Also new", "5", "Lima", "w", "s", None, 4)
    assert C.newest_values(raw(spark, rows).limit(0)).count() == 0


def test_places_across_the_180th_meridian(spark):
    listings = [
        ("a", "X", "1", "S", "C", "10", "179.5"),
        ("b", "X", "1", "S", "C", "10", "-179.5"),
        ("c", "X", "1", "S", "C", None, "5"),
        ("d", "X", None, "S", "Unknown City", "91", "0"),
        ("e", None, "1", "S", "C", "", ""),
    ]
    names = ["BREWERY_ID", "COUNTRY_NAME", "POSTAL_CODE", "STATE_NAME", "CITY_NAME", "GEO_LATITUDE", "GEO_LONGITUDE"]
    silver = spark.createDataFrame(listings, ", ".join(f"{n} string" for n in names))
    got = {r.BREWERY_ID: r for r in C.estimated_coordinates(silver).collect()}
    assert {k: (r.basis, r.neighbours) for k, r in got.items()} == {"c": ("postal", 2), "d": ("state", 2), "e": (None, 0)}
    assert got["c"].latitude == pytest.approx(10, abs=0.001) and abs(got["c"].longitude) == pytest.approx(180)
    assert got["e"].latitude is None


def split_cost(rows, starts) -> float:
    cost = 0.0
    for a, b in zip(starts, [*starts[1:], len(rows)]):
        r = sum(rows[a:b])
        cost += 3 * math.log(len(rows)) - (2 * r * math.log(r / (b - a)) if r else 0)
    return cost


def test_new_lost_and_retyped_fields(spark):
    runs = {
        7: [{"id": "a", "n": 1}, {"id": "b", "n": None, "tags": [1]}],
        3: [{"id": "c", "n": "1", "Name": True}],
        5: [],
        4: [{"id": None, "n": 2.5, "tags": {}}],
    }
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(f, 1, 2, 1, 200, json.dumps(b), at + dt.timedelta(i), "u") for i, (f, b) in enumerate(runs.items())]
    got = {(r.fetch_id, r.field): (r.records, r.json_types, r.change, r.declared) for r in field_changes(spark.createDataFrame(rows * 2, S.PAGES_SCHEMA)).collect()}
    assert got == {
        (7, "id"): (2, ["string"], None, True),
        (7, "n"): (2, ["number"], None, False),
        (7, "tags"): (1, ["array"], None, False),
        (3, "id"): (1, ["string"], "same", True),
        (3, "n"): (1, ["string"], "retyped", False),
        (3, "Name"): (1, ["boolean"], "new", False),
        (3, "tags"): (0, [], "lost", False),
        (4, "id"): (1, [], "same", True),
        (4, "n"): (1, ["number"], "retyped", False),
        (4, "tags"): (1, ["object"], "new", False),
        (4, "Name"): (0, [], "lost", False),
    }
