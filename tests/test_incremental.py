"""Incremental clean layer: stop and resume, re-applied loads, compaction,
and the final result equal to rebuilding silver."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from brewlake import schema as S
from brewlake.operators.cleaning import latest_per_key
from brewlake.plans import incremental as I
from brewlake.plans import layers as L
from brewlake.sources.folder import raw_listings
from brewlake.sources.tables import TableSpec

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _monthly_raw(spark, data_root):
    raw = raw_listings(spark, f"{data_root}/sf0.001")
    # Landing paths rewritten to monthly loads (made up for the test) so that there are 12 loads.
    month = F.regexp_replace("ingest_file_name", r"load_date=(\d{4}-\d{2})-\d{2}", "load_date=$1-01")
    return raw.withColumn("ingest_file_name", month)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_resume_reapply_and_compaction(spark, data_root):
    raw = _monthly_raw(spark, data_root)
    root = tempfile.mkdtemp(prefix="brewlake-incr-")
    state = I.merge_state(f"{root}/state")
    staged = I.stage_by_load(raw, f"{root}/staged")
    first = I.apply_loads(spark, staged, state, max_loads=5, compact_every=4)
    assert len(first) == 5
    base, upto = state.base_version(spark)
    assert upto.endswith(first[3]) and [t[-10:] for _, t in state.open_deltas(spark)] == [first[4]]
    assert I.applied_loads(spark, state) == [first[3], first[4]]
    rest = I.apply_loads(spark, staged, state, compact_every=4)
    assert len(rest) == 7 and I.apply_loads(spark, staged, state) == []
    before = _rows(state.current(spark))
    # The same load delivered again changes nothing.
    again = latest_per_key(raw.where(F.col("ingest_file_name").contains(f"load_date={rest[1]}")), "id")
    tag = I.next_tag(state.tags(spark)[-1], rest[1])
    state.commit(again, tag)
    assert [t for _, t in state.open_deltas(spark)][-1] == tag
    assert _rows(state.current(spark)) == before
    silver = TableSpec("SILVER_I", f"{root}/silver", S.SILVER_SCHEMA, tuple(S.SILVER_PARTITION_COLUMNS))
    got = I.publish_silver(spark, state, silver, AT)
    assert _rows(got) == _rows(L.silver(raw, at=AT))


def test_folding_grows_in_steps_and_commits_stay_in_order(spark, tmp_path, monkeypatch):
    # Made-up loads for the test: one listing changes on each of 14 days.
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [
        {f.name: None for f in S.RAW_SCHEMA}
        | {"id": "a", "name": f"n{d}", "DT_CREATED": at + dt.timedelta(days=d), "ingest_file_name": f"load_date=2024-05-{d:02d}/a"}
        for d in range(1, 15)
    ]
    state = I.merge_state(str(tmp_path / "state"))
    folds = []
    compact = state.compact
    monkeypatch.setattr(state, "compact", lambda s: (folds.append([t[-2:] for _, t in state.open_deltas(s)]), compact(s)))
    staged = I.stage_by_load(spark.createDataFrame(rows, S.RAW_SCHEMA), str(tmp_path / "staged"))
    assert len(I.apply_loads(spark, staged, state, compact_every=2)) == 14
    days = [f"{d:02d}" for d in range(1, 15)]
    assert folds == [days[:2], days[2:4], days[4:8]]
    assert [t[-2:] for _, t in state.open_deltas(spark)] == days[8:]
    assert [r["name"] for r in state.current(spark).collect()] == ["n14"]


def test_job_runs_again_and_takes_late_loads(spark, tmp_path):
    # Made-up loads: day 2 and a second file of day 3 arrive after day 3; one file names no day.
    def rows(names):
        at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
        made = [{"id": f"{n}-{i}", "name": n, "DT_CREATED": at, "DT_UPDATED": at, "ingest_file_name": n} for n in names for i in (1, 2)]
        return spark.createDataFrame([{f.name: r.get(f.name) for f in S.RAW_SCHEMA} for r in made], S.RAW_SCHEMA)

    first = ["x/load_date=2024-05-01/a", "x/load_date=2024-05-03/a", "x/none/a"]
    path = str(tmp_path / "brewery_raw.parquet")
    rows(first).write.parquet(path)
    root = str(tmp_path / "root")
    assert I.incremental_silver_merge(spark, str(tmp_path), root).count() == 6
    assert I.incremental_silver_merge(spark, str(tmp_path), root).count() == 6
    rows(["x/load_date=2024-05-02/a", "x/load_date=2024-05-03/b"]).write.mode("append").parquet(path)
    got = I.incremental_silver_merge(spark, str(tmp_path), root)
    assert _rows(got) == _rows(L.silver(raw_listings(spark, str(tmp_path)), at=I.RUN_AT)) and got.count() == 10


def test_tags_of_late_and_undated_loads_stay_short_and_in_order():
    late = [f"2024-03-{d:02d}" for d in range(30, 0, -1)]
    tags = [I.next_tag(None, "2024-12-31")]
    for day in [*late, I.UNDATED, *late]:
        tags.append(I.next_tag(tags[-1], day))
    assert tags == sorted(tags) and len(set(tags)) == 62 and max(map(len, tags)) < 40
