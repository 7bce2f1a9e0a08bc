"""The partition-wise merge: what it reports, what it stores and which files it
leaves alone."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F
import pytest

from brewlake import schema as S
from brewlake.plans import partitions as P
from brewlake.plans.sql_common import SILVER_SQL
from brewlake.sources.tables import read_layer
from tests.conftest import assert_same_rows, duck_over, table_folder


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merges_match_reference_sql(spark, data_root, scale, tmp_path):
    folder, duck = table_folder(data_root, scale), duck_over(table_folder(data_root, scale))
    begun = time.time()
    got = P.merge_touched_partitions(spark, folder, str(tmp_path), loads_per_merge=100)
    print("seconds", time.time() - begun)
    assert_same_rows(got, duck.execute(P.MERGE_TOUCHED_PARTITIONS_SQL).df())
    assert_same_rows(P.read_silver(spark, str(tmp_path)), duck.execute(SILVER_SQL).df())
    again = P.merge_touched_partitions(spark, folder, str(tmp_path))
    assert again.count() == got.count() and len(P.merges(spark, str(tmp_path))) == 4


def listing(day, stamp=None, **values):
    row = {f.name: None for f in S.RAW_SCHEMA} | {"ingest_file_name": f"load_date=2024-01-{day:02d}/a"}
    return row | {"DT_CREATED": dt.datetime(2024, 1, stamp or day, tzinfo=dt.timezone.utc)} | values


def write(spark, folder, rows):
    spark.createDataFrame(rows, S.RAW_SCHEMA).write.mode("append").parquet(f"{folder}/brewery_raw.parquet")


def test_other_partitions_keep_their_files(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    here, there = {"country": "peru", "state_province": "x/y"}, {"country": "chile", "state_province": None}
    write(spark, folder, [listing(1, id="a", **here), listing(1, id="b", **there), listing(1, id=None, **here), listing(1, id="", **here)])
    P.merge_touched_partitions(spark, folder, root)

    def files():
        return {r.COUNTRY_NAME: r.merge for r in read_layer(spark, P._partitions(root)).collect()}

    first = files()
    # A newer stamp alone changes nothing, an older row neither.
    write(spark, folder, [listing(3, id="a", **here), listing(4, 2, id="a", name="late", **here)])
    P.merge_touched_partitions(spark, folder, root)
    assert files() == first
    write(spark, folder, [listing(5, id="b", name="n", **there), listing(6, id="c", country="cuba")])
    got = P.merge_touched_partitions(spark, folder, root)
    second = files()
    assert second["Peru"] == first["Peru"] and second["Chile"] != first["Chile"] and len(second) == 3
    write(spark, folder, [listing(7, id="b", name="n", **here)])
    got = P.merge_touched_partitions(spark, folder, root).where("load_date = '2024-01-07'")
    assert {(r.COUNTRY_NAME, r.moved_in, r.moved_out) for r in got.collect()} == {("Peru", 1, 0), ("Chile", 0, 1)}
    assert set(files()) == {"Peru", "Cuba"} and files()["Cuba"] == second["Cuba"]
    assert P.read_silver(spark, root, "COUNTRY_NAME = 'Peru'").count() == 4


def test_waiting_rows_are_not_shuffled(spark, tmp_path, capsys):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    write(spark, folder, [listing(1, id="a")])
    waiting = P.waiting_rows(spark, folder, root)
    waiting.explain()
    assert "hashpartitioning" not in capsys.readouterr().out and waiting.count() == 1


def test_a_merge_that_stopped_is_done_again(spark, tmp_path, monkeypatch):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    write(spark, folder, [listing(1, id="a", name="x")])
    P.merge_touched_partitions(spark, folder, root)
    write(spark, folder, [listing(2, id="a", name="y")])
    with monkeypatch.context() as m:
        m.setattr(P, "write_replace_schema", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            P.merge_touched_partitions(spark, folder, root)
    assert [r.BREWERY_NAME for r in P.read_silver(spark, root).collect()] == ["X"]
    got = P.merge_touched_partitions(spark, folder, root)
    assert got.agg(F.sum("inserted"), F.sum("updated")).first() == (1, 1)
    assert [r.BREWERY_NAME for r in P.read_silver(spark, root).collect()] == ["Y"]
