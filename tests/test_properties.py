"""Properties of the clean layer and the reports on generated dirty bronze
tables (made up for the test): one row per raw key, independence from the
input partitioning, agreeing totals, subsets within totals, and equal
single-pass and join forms."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brewlake import schema as S
from brewlake.plans import layers as L
from brewlake.plans import reports as R

TEXT = st.sampled_from([None, "", " ", "a", "A ", " b", "closed", " CLOSED ", "Closed", "micro", "x y", "é"])
IDS = st.sampled_from([None, "", "k1", "K1", "k1 ", "k2", "k3"])
STAMPS = st.sampled_from([None, 1, 2, 3])

ROW = st.tuples(IDS, TEXT, TEXT, TEXT, TEXT, TEXT, TEXT, STAMPS)


def _bronze(spark, rows):
    out = []
    for id_, name, typ, city, prov, country, phone, day in rows:
        rec = {c: None for c in S.SOURCE_COLUMNS}
        rec.update(id=id_, name=name, brewery_type=typ, city=city, state_province=prov, country=country,
                   phone=phone, website_url=phone)
        t = None if day is None else dt.datetime(2024, 1, day)
        out.append(tuple(rec[c] for c in S.SOURCE_COLUMNS) + (t, t))
    return spark.createDataFrame(out, S.BRONZE_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_clean_layer_and_report_properties(spark, rows):
    bronze = _bronze(spark, rows)
    at = dt.datetime(2025, 1, 1)
    silver = L.silver(bronze, at=at).cache()
    assert silver.count() == len({r[0] for r in rows})
    assert _rows(L.silver(bronze.repartition(3), at=at)) == _rows(silver)

    ids = silver.where("BREWERY_ID IS NOT NULL").count()
    totals = R.gold_totals(silver).collect()[0]
    assert totals["agreed"] and totals["silver_ids"] == ids

    for single, joined in [
        (L.closed_share_by_country(silver), L.closed_share_by_country(silver, single_pass=False)),
        (L.online_presence_by_type(silver), L.online_presence_by_type(silver, single_pass=False)),
    ]:
        assert _rows(single) == _rows(joined)
        for r in single.collect():
            assert 0 <= r[1 if "CLOSED_BREWERIES" in single.columns else 2] <= r["TOTAL_BREWERIES"]
    silver.unpersist()
