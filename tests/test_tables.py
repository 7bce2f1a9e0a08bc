"""Stored tables: replace, partitioned replace, snapshot replace, schema
checks, read-back types and order, and catalog registration."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from brewlake import schema as S
from brewlake.plans import layers as L
from brewlake.sources.tables import (
    SchemaMismatchError,
    TableSpec,
    read_layer,
    register_table,
    write_partitioned,
    write_replace_schema,
    write_snapshot,
)


def _root():
    return tempfile.mkdtemp(prefix="brewlake-tables-")


def test_replace_schema_keeps_only_new_rows(spark):
    spec = TableSpec("T_REPLACE", f"{_root()}/t")
    write_replace_schema(spark.createDataFrame([(1, "a")], "x int, y string"), spec)
    write_replace_schema(spark.createDataFrame([("z",)], "w string"), spec)
    out = read_layer(spark, spec)
    assert out.columns == ["w"] and [r[0] for r in out.collect()] == ["z"]


def test_snapshot_rejects_changed_schema_and_keeps_table(spark):
    spec = TableSpec("T_SNAP", f"{_root()}/t")
    write_snapshot(spark.createDataFrame([(1,)], "x int"), spec)
    with pytest.raises(SchemaMismatchError):
        write_snapshot(spark.createDataFrame([(2, 3)], "x int, y int"), spec)
    assert [tuple(r) for r in read_layer(spark, spec).collect()] == [(1,)]


def test_partitioned_replace_drops_missing_partitions(spark):
    spec = TableSpec("T_PART", f"{_root()}/t", None, ("c",))
    write_partitioned(spark.createDataFrame([("a", 1), ("b", 2)], "c string, v int"), spec)
    write_partitioned(spark.createDataFrame([("a", 3)], "c string, v int"), spec)
    assert [tuple(r) for r in read_layer(spark, spec).collect()] == [("a", 3)]


def test_partitioned_rejects_added_column(spark):
    spec = TableSpec("T_PART2", f"{_root()}/t", None, ("c",))
    write_partitioned(spark.createDataFrame([("a", 1)], "c string, v int"), spec)
    with pytest.raises(SchemaMismatchError):
        write_partitioned(spark.createDataFrame([("a", 1, 2)], "c string, v int, w int"), spec)
    assert [tuple(r) for r in read_layer(spark, spec).collect()] == [("a", 1)]


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_partition_values_read_back_as_text(spark, fmt):
    spec = TableSpec("T_PVALS", f"{_root()}/t", None, ("c",), fmt)
    values = [None, "", "a/b", "Kärnten", "01"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    write_partitioned(df, spec)
    out = read_layer(spark, spec)
    assert out.columns == ["i", "c"]
    got = {r["i"]: r["c"] for r in out.collect()}
    assert got == {0: None, 1: None, 2: "a/b", 3: "Kärnten", 4: "01"}


def test_register_table_for_sql(spark):
    spec = TableSpec("T_REG_PART", f"{_root()}/t", None, ("c",))
    write_partitioned(spark.createDataFrame([("a", 1), ("b", 2)], "c string, v int"), spec)
    register_table(spark, spec)
    assert spark.sql("SELECT sum(v) FROM T_REG_PART").collect()[0][0] == 3
    write_partitioned(spark.createDataFrame([("a", 5)], "c string, v int"), spec)
    register_table(spark, spec)
    assert [tuple(r) for r in spark.sql("SELECT c, v FROM T_REG_PART").collect()] == [("a", 5)]


def test_blank_country_reads_back_null_whether_or_not_stored(spark):
    # Made-up listing for the test.
    t = dt.datetime(2024, 1, 1)
    row = {c: None for c in S.SOURCE_COLUMNS}
    row.update(id="x", brewery_type="closed", country=" ")
    bronze = spark.createDataFrame([tuple(row[c] for c in S.SOURCE_COLUMNS) + (t, t)], S.BRONZE_SCHEMA)
    silver = L.silver(bronze, at=t)
    spec = TableSpec("SILVER_T", f"{_root()}/s", S.SILVER_SCHEMA, tuple(S.SILVER_PARTITION_COLUMNS))
    write_partitioned(silver, spec)
    stored = read_layer(spark, spec)
    assert stored.columns == S.SILVER_COLUMNS + S.AUDIT_COLUMNS
    for df in (silver, stored):
        r = L.closed_share_by_country(df).collect()
        assert [tuple(x) for x in r] == [(None, 0, 1, 0.0)]


def test_country_total_prunes_partitions(spark):
    t = dt.datetime(2024, 1, 1)
    row = {c: None for c in S.SOURCE_COLUMNS}
    rows = []
    for i, country in enumerate(["United States", "Peru"]):
        row.update(id=str(i), country=country)
        rows.append(tuple(row[c] for c in S.SOURCE_COLUMNS) + (t, t))
    spec = TableSpec("SILVER_P", f"{_root()}/s", S.SILVER_SCHEMA, tuple(S.SILVER_PARTITION_COLUMNS))
    write_partitioned(L.silver(spark.createDataFrame(rows, S.BRONZE_SCHEMA), at=t), spec)
    q = L.country_total(read_layer(spark, spec))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(COUNTRY_NAME" in plan and "United States" in plan
    assert [tuple(r) for r in q.collect()] == [("United States", 1)]


def _stored_in_file_order(spark, spec):
    import glob

    import pandas as pd

    from brewlake.sources.tables import current_location

    loc = current_location(spark, spec).replace("file:", "")
    files = sorted(glob.glob(f"{loc}/part-*"))
    return pd.concat([pd.read_parquet(f) for f in files], ignore_index=True)


def test_register_refuses_to_replace_a_managed_table(spark):
    spark.sql("DROP TABLE IF EXISTS T_MANAGED")
    spark.createDataFrame([(1,)], "x int").write.saveAsTable("T_MANAGED")
    spec = TableSpec("T_MANAGED", f"{_root()}/t")
    write_snapshot(spark.createDataFrame([(2,)], "x int"), spec)
    with pytest.raises(ValueError):
        register_table(spark, spec)
    assert [r[0] for r in spark.table("T_MANAGED").collect()] == [1]
    spark.sql("DROP TABLE T_MANAGED")
