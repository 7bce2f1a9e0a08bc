"""Single cases that once gave wrong results, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from brewlake import schema as S
from brewlake.plans.history import month_end_snapshots
from brewlake.streaming import jobs


def test_listing_of_the_year_before_counts_once(spark):
    stamps = [dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)]
    rows = [{f.name: None for f in S.RAW_SCHEMA} | {"id": "a", "DT_CREATED": t} for t in stamps]
    months = month_end_snapshots(spark.createDataFrame(rows, S.RAW_SCHEMA)).groupBy("month").count().collect()
    assert len(months) == 12 and all(r["count"] == 1 for r in months)


def test_stream_reads_a_folder_of_part_files(spark, tmp_path):
    rows = [{f.name: None for f in S.RAW_SCHEMA} | {"id": str(i)} for i in range(6)]
    spark.createDataFrame(rows, S.RAW_SCHEMA).repartition(3).write.parquet(str(tmp_path / "brewery_raw.parquet"))
    assert jobs.stream_latest_listing(spark, str(tmp_path), str(tmp_path / "root")).count() == 6
