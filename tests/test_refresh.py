"""From the listings API to the five stored tables, with a made-up API, and how
stored tables appear in the catalog."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from brewlake import schema as S
from brewlake.plans import layers as L
from brewlake.sources.tables import TableSpec, read_layer, write_snapshot


def _api(marks: str, broken_tries: int):
    """A made-up API of three pages with two listings each; page 2 answers with
    a cut body ``broken_tries`` times first. Files in ``marks`` count its tries."""

    def fetch(page: int, per_page: int):
        if page > 3:
            return 200, "[]"
        body = json.dumps([{"id": f"{page}-{i}", "name": "same", "country": "Peru"} for i in range(2)])
        if page == 2:
            tries = len(os.listdir(marks))
            open(f"{marks}/{tries}", "w").close()
            if tries < broken_tries:
                return 200, body[:-5]
        return 200, body

    return fetch


def _counts(df) -> dict:
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_fetch_retries_a_broken_body_and_builds_all_tables(spark, tmp_path):
    (tmp_path / "marks").mkdir()
    root = str(tmp_path / "lake")
    api = _api(str(tmp_path / "marks"), broken_tries=2)
    got = _counts(L.refresh_from_api(spark, "http://listings.invalid", root, fetch=api))
    assert got["BRONZE_BREWERY"] == 6 and got["SILVER_BREWERY"] == 6 and got["CLOSED_BREWERIES_BY_COUNTRY"] == 1
    assert spark.table("SILVER_BREWERY").columns == S.SILVER_COLUMNS + S.AUDIT_COLUMNS
    by_name = _counts(L.refresh_from_api(spark, "http://listings.invalid", root, keys="name, country", fetch=api))
    assert by_name["BRONZE_BREWERY"] == 6 and by_name["SILVER_BREWERY"] == 1


def test_newest_write_is_current_when_the_clock_is_behind(spark, tmp_path, monkeypatch):
    spec = TableSpec("T_CLOCK", str(tmp_path / "t"))
    write_snapshot(spark.createDataFrame([(1,)], "x int"), spec)
    monkeypatch.setattr("brewlake.sources.tables.time.time_ns", lambda: 5)
    write_snapshot(spark.createDataFrame([(2,)], "x int"), spec)
    assert [r[0] for r in read_layer(spark, spec).collect()] == [2]
