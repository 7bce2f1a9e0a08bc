"""Calendar results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from brewlake.plans import history, quality
from brewlake.streaming import jobs as streaming
from tests.conftest import table_folder

JOBS = [
    history.changes_by_load_day,
    history.closure_events_by_month,
    history.closure_trend_by_month,
    history.silver_as_of,
    history.stale_listings,
    quality.bronze_load_stats,
    streaming.stream_arrivals_by_day,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_session_zone(spark, data_root, job):
    folder = table_folder(data_root, "sf0.001")
    utc = {tuple(r) for r in job(spark, folder).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = {tuple(r) for r in job(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
