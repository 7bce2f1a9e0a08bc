"""Shared fixtures: one local Spark session, the test-table folder and a
DuckDB connection over the same tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from brewlake.session import build_session

TABLES = ["brewery_raw", "brewery_pages", "type_codes", "match_labels"]


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[4]",
        app_name="brewlake-tests",
        **{
            "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="brewlake-test-warehouse-"),
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="brewlake-test-checkpoints-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(data_root: str, name: str) -> str:
    return os.path.join(data_root, name)


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalized(df: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples, timestamps in UTC, floats rounded, NaN as None."""
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            col = pd.to_datetime(df[c])
            df[c] = col.dt.tz_localize("UTC") if col.dt.tz is None else col.dt.tz_convert("UTC")
    rows = []
    for r in df.astype(object).itertuples(index=False):
        out = []
        for v in r:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif isinstance(v, float):
                out.append(int(v) if v.is_integer() else round(v, 6))
            elif isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
                out.append(pd.Timestamp(v).tz_localize("UTC"))
            elif isinstance(v, (list, np.ndarray)):
                out.append(tuple(v))
            elif hasattr(v, "item") and not isinstance(v, (str, bytes)):
                out.append(v.item())
            else:
                out.append(v)
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns)
    a, b = Counter(normalized(got)), Counter(normalized(duck_df))
    missing = list((b - a).elements())[:5]
    extra = list((a - b).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra}"
