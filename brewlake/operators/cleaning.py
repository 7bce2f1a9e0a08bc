"""Schema-generic cleaning operators: newest row per key, audit stamps,
file-metadata drop, empty-to-NULL, defaults, trimming, title case, renames.

Each is a ``DataFrame -> DataFrame`` function that only adds to the logical
plan; chain them with ``df.transform``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.text import split_keys, strip_spaces, title_case

_ORDERABLE = (
    T.StringType,
    T.BinaryType,
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
)


def _q(name: str) -> Column:
    """A column by exact name, even if the name holds a dot."""
    return F.col(f"`{name.replace('`', '``')}`")


def default_tie_break(df: DataFrame, keys: Sequence[str], order_by: str) -> list[str]:
    """The columns that decide between rows with the same key and stamp: every
    other orderable column, in stored order."""
    skip = set(keys) | {order_by}
    return [f.name for f in df.schema.fields if f.name not in skip and isinstance(f.dataType, _ORDERABLE)]


def newest_first(order_by: str, tie_break: Iterable[str]) -> list[Column]:
    """Sort order that puts a key's winning row first: latest stamp (NULL
    last), then the tie-break columns ascending by code point, NULL last."""
    return [F.desc_nulls_last(_q(order_by))] + [F.asc_nulls_last(_q(c)) for c in tie_break]


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str] = "id",
    order_by: str = "DT_CREATED",
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one whole row per key: the newest by ``order_by`` (NULL stamps
    rank last), ties broken by ``tie_break`` (default: the other orderable
    columns in stored order, ascending, NULL last). Keys compare exactly; NULL
    is a key value of its own. ``keys`` may be ``'id , country'``.

    Planned as ``row_number() == 1``, which Spark turns into a partial top-1
    before the shuffle and a final top-1 after it, so a key holding a large
    share of the rows sends only one row per map task across the network.
    """
    key_list = split_keys(keys)
    missing = [k for k in key_list + [order_by] if k not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    if tie_break is None:
        tie_break = default_tie_break(df, key_list, order_by)
    rank = "__newest_rank"
    w = Window.partitionBy(*[_q(k) for k in key_list]).orderBy(*newest_first(order_by, tie_break))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def add_audit_columns(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Append ``DT_CREATED`` and ``DT_UPDATED``, both the run time ``at`` (the
    query's current time when ``at`` is None)."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumns({"DT_CREATED": stamp, "DT_UPDATED": stamp})


def drop_columns_containing(df: DataFrame, text: str = "_file_") -> DataFrame:
    """Drop each column whose name contains ``text`` (case-sensitive)."""
    return df.select(*[_q(c) for c in df.columns if text not in c])


def empty_to_null(df: DataFrame) -> DataFrame:
    """Turn zero-length values into NULL in every string and binary column;
    other columns, names with dots and column order are unchanged."""
    cols = []
    for f in df.schema.fields:
        c = _q(f.name)
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            c = F.when(F.length(c) > 0, c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULL with a per-column label."""
    return df.withColumns({c: F.coalesce(_q(c), F.lit(v)) for c, v in defaults.items()})


def title_case_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip U+0020 at both ends, then title-case."""
    return df.withColumns({c: title_case(_q(c)) for c in columns})


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip U+0020 at both ends; case is kept."""
    return df.withColumns({c: strip_spaces(_q(c)) for c in columns})


def select_renamed(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename: keeps exactly the mapped columns."""
    return df.select(*[_q(old).alias(new) for old, new in mapping.items()])


def sanitize(df: DataFrame, keys: str | Sequence[str] = "id", order_by: str = "DT_CREATED") -> DataFrame:
    """Generic cleanup of a stamped table: newest row per key, columns holding
    file metadata (``_file_`` in the name) dropped, '' to NULL in strings.

    The newest row is chosen on the raw values, before blanks become NULL."""
    return (
        df.transform(latest_per_key, keys=keys, order_by=order_by)
        .transform(drop_columns_containing, text="_file_")
        .transform(empty_to_null)
    )
