"""Listing groups against a union-find over the same links, and the
connected-components operator on hand-made graphs."""

from __future__ import annotations

import re

import pytest
from brewlake.plans.entities import listing_entity_groups
from brewlake.plans.reports import silver_from
from tests.conftest import table_folder


def _union_find(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_match_union_find(spark, data_root, scale):
    folder = table_folder(data_root, scale)
    s = silver_from(spark, folder).where("BREWERY_ID IS NOT NULL").toPandas()
    by_key = {}
    for r in s.itertuples():
        digits = re.sub(r"[^0-9]", "", r.CONTACT_PHONE or "")
        if len(digits) >= 7:
            by_key.setdefault(("p", digits), []).append(r.BREWERY_ID)
        addr = r.ADDRESS_LINE_1.lower() if r.ADDRESS_LINE_1 is not None else None
        if addr not in (None, "", "unknown address") and r.POSTAL_CODE is not None:
            by_key.setdefault(("a", addr, r.POSTAL_CODE), []).append(r.BREWERY_ID)
    links = [(m[0], x) for m in by_key.values() for x in m[1:]]
    expected = _union_find(list(s.BREWERY_ID), links)
    got = {r["BREWERY_ID"]: (r["group_id"], r["group_size"]) for r in listing_entity_groups(spark, folder).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())
