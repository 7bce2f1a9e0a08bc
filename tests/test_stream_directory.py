"""The directory kept current from arriving responses, made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from brewlake import schema as S
from brewlake.streaming.directory import RunSink
from brewlake.streaming.jobs import stream_directory_from_pages


def response(run, page, names, attempt=1, status=200, hour=0):
    body = json.dumps([{"id": i, "name": n} for i, n in names.items()])
    at = dt.datetime(2024, 1, run, hour, tzinfo=dt.timezone.utc)
    return (run, page, 2, attempt, status, body, at, "u")


def arrive(spark, folder, *responses):
    rows = spark.createDataFrame(responses, S.PAGES_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/brewery_pages.parquet")


def test_runs_count_once_complete(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")

    def directory():
        rows = stream_directory_from_pages(spark, folder, root, max_files_per_trigger=1).collect()
        return {r.BREWERY_ID: (r.BREWERY_NAME, r.fetch_id) for r in rows}

    arrive(spark, folder, response(2, 1, {"a": "new", "b": "b", "": "none"}), response(2, 3, {}))
    assert directory() == {}
    arrive(spark, folder, response(1, 1, {"a": "old", "c": "c"}), response(1, 2, {}))
    assert directory() == {"a": ("Old", 1), "c": ("C", 1)}
    page = response(2, 2, {"a": "newer"})
    arrive(spark, folder, page, page)
    whole = {"a": ("Newer", 2), "b": ("B", 2), "c": ("C", 1)}
    assert directory() == whole == directory()
    # A later try of one of its pages fails, so the run is no longer complete.
    arrive(spark, folder, response(2, 2, {}, attempt=2, status=500))
    assert directory() == {"a": ("Old", 1), "c": ("C", 1)}
    arrive(spark, folder, response(2, 2, {"a": "newer"}, attempt=3))
    assert directory() == whole


def test_commits_are_folded_and_replaced(spark, tmp_path):
    sink = RunSink(str(tmp_path), fold_every=2)
    for batch in [0, 1, 1, 2, 3, 3]:
        rows = [response(batch + 1, 1, {"a": f"n{batch}", str(batch): "x"}), response(batch + 1, 2, {})]
        sink(spark.createDataFrame(rows, S.PAGES_SCHEMA), batch)
    rows = sink.directory(spark).collect()
    assert {r.BREWERY_ID: r.BREWERY_NAME for r in rows} == {"a": "N3"} | {str(b): "X" for b in range(4)} and len(rows) == 5
    assert len(sink._commits(spark)) < 4
