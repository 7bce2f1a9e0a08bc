"""Streaming jobs give the batch results whatever the arrival order and batch
split, and a restarted stream neither loses nor double-counts input."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from brewlake.operators.cleaning import sanitize
from brewlake.plans import layers as L
from brewlake.sources.folder import raw_listings
from brewlake.streaming import jobs as J
from brewlake.streaming import listings as St


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return raw_listings(spark, f"{data_root}/sf0.001")


def _split(raw, parts, seed, folder=None):
    folder = folder or tempfile.mkdtemp(prefix="brewlake-arrivals-")
    raw.orderBy(F.rand(seed)).repartition(parts).write.mode("append").parquet(folder)
    return folder


@pytest.mark.parametrize("seed", [1, 2])
def test_streams_match_batch_results(spark, raw, seed):
    folder = _split(raw, 4, seed)
    src = St.raw_stream(spark, folder, max_files_per_trigger=1)
    latest = J.stream_latest_listing(spark, folder, source=src)
    assert _rows(latest) == _rows(sanitize(raw))

    src = St.raw_stream(spark, folder, max_files_per_trigger=1)
    counts = J.stream_counts_by_type_and_location(spark, folder, source=src)
    expected = L.count_by_type_and_location(L.silver(raw)).where("QUANTITY_OF_BREWERIES >= 0")
    got = _rows(counts)
    assert got == _rows(expected.select(*counts.columns))

    src = St.raw_stream(spark, folder, max_files_per_trigger=2)
    share = J.stream_closed_share_by_country(spark, folder, source=src)
    assert _rows(share) == _rows(L.closed_share_by_country(L.silver(raw)))


def test_restart_resumes_without_double_counting(spark, raw):
    a, b = raw.randomSplit([0.5, 0.5], seed=3)
    folder = _split(a, 2, 5)
    root = tempfile.mkdtemp(prefix="brewlake-stream-root-")
    J.stream_closed_share_by_country(spark, folder, root=root, source=St.raw_stream(spark, folder, max_files_per_trigger=1))
    _split(b, 2, 6, folder)
    share = J.stream_closed_share_by_country(
        spark, folder, root=root, source=St.raw_stream(spark, folder, max_files_per_trigger=1)
    )
    assert _rows(share) == _rows(L.closed_share_by_country(L.silver(raw)))
    arrivals = J.stream_arrivals_by_day(spark, folder, source=St.raw_stream(spark, folder, max_files_per_trigger=1))
    expected = (
        raw.where(F.col("DT_CREATED").isNotNull())
        .groupBy(F.date_trunc("day", "DT_CREATED").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("distinct_ids"))
    )
    assert _rows(arrivals) == _rows(expected)


def test_replayed_batch_is_not_counted_twice(spark, raw):
    root = tempfile.mkdtemp(prefix="brewlake-replay-")
    latest = J._latest_spec(root)
    totals = J.TableSpec("T", f"{root}/totals")
    sink = St.ListingSink(latest, [(totals, St.country_groups, ["COUNTRY_NAME"])])
    first, second = raw.randomSplit([0.5, 0.5], seed=9)
    sink(St.newest_versions(first), 0)
    batch1 = St.newest_versions(raw)
    sink(batch1, 1)
    sink(batch1, 1)  # the same micro-batch delivered again after a failure
    assert _rows(St.closed_share_table(spark, totals)) == _rows(L.closed_share_by_country(L.silver(raw)))


def test_compaction_between_batches(spark, raw):
    root = tempfile.mkdtemp(prefix="brewlake-compact-")
    latest = J._latest_spec(root)
    totals = J.TableSpec("T2", f"{root}/totals")
    sink = St.ListingSink(latest, [(totals, St.country_groups, ["COUNTRY_NAME"])], compact_every=2)
    parts = raw.randomSplit([0.25, 0.25, 0.25, 0.25], seed=4)
    seen = None
    for i, part in enumerate(parts):
        # Update mode emits, for each key the batch touched, its winner over all input so far.
        seen = part if seen is None else seen.unionByName(part)
        touched = part.select("id").distinct()
        winners = St.newest_versions(seen)
        sink(winners.join(touched, winners["id"].eqNullSafe(touched["id"]), "left_semi"), i)
    assert latest.base_version(spark)[0] is not None
    assert _rows(St.latest_listing_table(spark, latest)) == _rows(sanitize(raw))
    assert _rows(St.closed_share_table(spark, totals)) == _rows(L.closed_share_by_country(L.silver(raw)))
