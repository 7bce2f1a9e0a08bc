"""The base-plus-deltas keyed table equals the newest row per key over all
committed rows, whatever the commit order, repeats and compactions."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brewlake.operators.cleaning import latest_per_key
from brewlake.sources.keyed import KeyedSnapshots

SCHEMA = "id string, DT_CREATED timestamp, name string"
ROW = st.tuples(
    st.sampled_from([None, "", "a", "b", "c"]),
    st.sampled_from([None, 1, 2, 3]),
    st.sampled_from([None, "", "x", "y"]),
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    batches=st.lists(st.lists(ROW, min_size=1, max_size=6), min_size=1, max_size=5),
    compact_after=st.sets(st.integers(0, 4)),
    repeat=st.booleans(),
)
def test_keyed_table_equals_newest_rows(spark, batches, compact_after, repeat):
    # Made-up rows for the test.
    table = KeyedSnapshots(tempfile.mkdtemp(prefix="brewlake-keyed-"), name="K")
    frames = []
    for i, batch in enumerate(batches):
        rows = [(k, None if d is None else dt.datetime(2024, 1, d), n) for k, d, n in batch]
        df = spark.createDataFrame(rows, SCHEMA)
        frames.append(df)
        table.commit(df, f"t{i:03d}")
        if repeat and i == 0:
            table.commit(df, f"t{i:03d}")
        if i in compact_after:
            table.compact(spark)
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    assert _rows(table.current(spark)) == _rows(latest_per_key(union, "id"))
    assert table.tags(spark)[-1] == f"t{len(batches) - 1:03d}"
