"""Physical plan shape: one scan for the single-pass reports, partial
top-1 before the shuffle, and no Python evaluation in any report job."""

from __future__ import annotations

import tempfile

import pytest

from brewlake import schema as S
from brewlake.plans import clean, history, layers as L, quality, reports
from brewlake.sources.folder import raw_listings
from brewlake.sources.tables import TableSpec, read_layer, write_partitioned
from tests.conftest import table_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored_silver(spark, data_root):
    spec = TableSpec("SILVER_PLAN", f"{tempfile.mkdtemp()}/s", S.SILVER_SCHEMA, tuple(S.SILVER_PARTITION_COLUMNS))
    write_partitioned(L.silver(raw_listings(spark, table_folder(data_root, "sf0.001"))), spec)
    return read_layer(spark, spec)


@pytest.mark.parametrize("report", [L.closed_share_by_country, L.online_presence_by_type])
def test_single_pass_reports_scan_once(stored_silver, report):
    one = _plan(report(stored_silver))
    two = _plan(report(stored_silver, single_pass=False))
    assert one.count("FileScan") == 1 and "Join" not in one
    assert two.count("FileScan") == 2 and "Join" in two
    assert "partial_count" in one


def test_reports_read_only_needed_columns(stored_silver):
    plan = _plan(L.closed_share_by_country(stored_silver))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "BREWERY_ID" in schema and "TYPE_OF_BREWERY" in schema and "BREWERY_NAME" not in schema


def test_dedup_limits_before_shuffle(spark, data_root):
    plan = _plan(L.silver(raw_listings(spark, table_folder(data_root, "sf0.001"))))
    exchange = plan.index("Exchange hashpartitioning(id")
    assert "WindowGroupLimit" in plan[exchange:] and "Partial" in plan[exchange:]


JOBS = [
    reports.count_by_type_and_location,
    reports.closed_share_by_country,
    reports.online_presence_by_type,
    reports.type_mix_by_country,
    reports.rollup_counts_by_location,
    clean.clean_to_silver,
    quality.duplicate_versions_by_id,
    quality.coordinate_validation,
    history.listing_history,
    history.closure_trend_by_month,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, table_folder(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
