"""Each job over a folder of tables gives the same rows as its reference SQL
run by DuckDB over the same tables (the small scale and the odd tables with
nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same_rows, duck_over, table_folder

MODULES = [
    "brewlake.plans.ingest",
    "brewlake.plans.clean",
    "brewlake.plans.reports",
    "brewlake.plans.quality",
    "brewlake.plans.monitoring",
    "brewlake.plans.history",
    "brewlake.plans.completion",
    "brewlake.plans.refresh",
    "brewlake.streaming.jobs",
    "brewlake.plans.geo",
    "brewlake.plans.entities",
    "brewlake.plans.matching",
]


def _cases():
    out = []
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    out.append((mod_name, job, attr))
    return out


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod_name,job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, mod_name, job, sql_name):
    mod = importlib.import_module(mod_name)
    folder = table_folder(data_root, scale)
    expected = duck_over(folder).execute(getattr(mod, sql_name)).df()
    assert_same_rows(getattr(mod, job)(spark, folder), expected)
