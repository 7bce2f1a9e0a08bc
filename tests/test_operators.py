"""Single-operator cases for the cleaning operators and report measures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from brewlake.functions.text import split_keys, title_case
from brewlake.operators.cleaning import drop_columns_containing, empty_to_null, latest_per_key, sanitize


def test_split_keys_strips_spaces():
    assert split_keys("id , country") == ["id", "country"]
    assert split_keys(" id,country ") == ["id", "country"]
    with pytest.raises(ValueError):
        split_keys("id,,country")


def test_composite_key_keeps_one_row_per_pair(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [("a", "Ireland", t, "x"), ("a", "ireland", t, "y"), ("a", "Ireland", None, "z")],
        "id string, country string, DT_CREATED timestamp, name string",
    )
    out = latest_per_key(df, "id , country").collect()
    assert sorted((r["country"], r["name"]) for r in out) == [("Ireland", "x"), ("ireland", "y")]


@pytest.mark.parametrize("parts", [1, 2, 5])
def test_tie_goes_to_smallest_other_columns(spark, parts):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [("k", t, "y"), ("k", t, "x"), ("k", t, None)], "id string, DT_CREATED timestamp, name string"
    ).repartition(parts)
    assert [r["name"] for r in latest_per_key(df).collect()] == ["x"]


def test_null_stamps_rank_last_and_null_keys_group(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(None, None, "late"), (None, t, "dated"), ("", t, "blank")], "id string, DT_CREATED timestamp, name string"
    )
    got = {r["id"]: r["name"] for r in latest_per_key(df).collect()}
    assert got == {None: "dated", "": "blank"}


def test_drop_columns_containing_file(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "src_file_name int, _file_ int, file_name int, SRC_FILE_X int")
    assert drop_columns_containing(df).columns == ["file_name", "SRC_FILE_X"]


def test_empty_to_null_handles_dots_and_arrays(spark):
    schema = T.StructType(
        [T.StructField("geo.zone", T.StringType()), T.StructField("tags", T.ArrayType(T.StringType()))]
    )
    df = spark.createDataFrame([("", ["a"]), (" ", []), ("x", None)], schema)
    out = empty_to_null(df)
    assert out.columns == ["geo.zone", "tags"]
    assert [tuple(r) for r in out.collect()] == [(None, ["a"]), (" ", []), ("x", None)]


def test_title_case_rules(spark):
    df = spark.createDataFrame([("USA",), ("isle of man",), ("\tclosed",), (" CLOSED ",), ("winston-salem",)], "v string")
    got = [r[0] for r in df.select(title_case("v")).collect()]
    assert got == ["Usa", "Isle Of Man", "\tclosed", "Closed", "Winston-salem"]


def test_sanitize_drops_file_columns_and_blanks(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [("a", "", " ", t, "f1"), ("a", "old", "x", dt.datetime(2023, 1, 1), "f0")],
        "id string, name string, city string, DT_CREATED timestamp, ingest_file_name string",
    )
    out = sanitize(df)
    assert out.columns == ["id", "name", "city", "DT_CREATED"]
    assert [tuple(r) for r in out.collect()] == [("a", None, " ", t)]


def test_latest_per_key_is_partial_before_shuffle(spark):
    df = spark.range(100).select(
        (F.col("id") % 3).cast("string").alias("id"), F.current_timestamp().alias("DT_CREATED"), F.col("id").alias("v")
    )
    plan = latest_per_key(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_sizing_for_large_inputs():
    from brewlake.session import settings_for

    big = settings_for(100 * 2**40)
    assert big["spark.sql.shuffle.partitions"] == "409600"
    assert settings_for(10 * 2**30)["spark.sql.shuffle.partitions"] == "200"
    assert settings_for(200 * 2**30)["spark.sql.shuffle.partitions"] == "800"
