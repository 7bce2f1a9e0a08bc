"""Stored layer tables: read, replace, partitioned replace, snapshot replace
and catalog registration.

A table lives under its root path. Every successful write lands in a fresh
folder ``<root>/snapshots/<version>`` and becomes current only once a small
``_COMMITTED`` file (holding the table schema as JSON) is written into it.
A write that fails, or is rejected because its schema differs from the stored
one, therefore leaves the current table untouched, and readers never see half
a table. Superseded snapshots are kept; removing them is left to the operator
of the storage.

With ``format="delta"`` (where the Delta Lake package is on the classpath) the
table format's own transactions are used instead and the root is written in
place.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_FILE = "_COMMITTED"
SNAPSHOTS_DIR = "snapshots"


class SchemaMismatchError(ValueError):
    """A write whose schema differs from the stored table's."""


class NoCommittedTableError(FileNotFoundError):
    """A table root without a committed snapshot."""


@dataclass(frozen=True)
class TableSpec:
    """Where a layer table is stored and how it is laid out. The path must
    not contain glob characters (``[]{}*?``), since file listing and Spark's
    readers treat them as patterns."""

    name: str
    path: str
    schema: T.StructType | None = None
    partition_by: tuple[str, ...] = field(default_factory=tuple)
    format: str = "parquet"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _new_version(spark: SparkSession, spec: TableSpec, tag: str | None = None) -> str:
    """A version that sorts after every committed one, also when this machine's
    clock is behind the one that wrote them."""
    versions = committed_versions(spark, spec)
    after = int(versions[-1].split("-", 1)[0]) + 1 if versions else 0
    v = f"{max(after, time.time_ns()):020d}-{uuid.uuid4().hex[:8]}"
    return f"{v}-{tag}" if tag else v


def _same_schema(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def committed_versions(spark: SparkSession, spec: TableSpec) -> list[str]:
    """Committed snapshot versions of a table, oldest first (one listing
    call: the commit files of all snapshots)."""
    fs, pattern, _ = _hadoop(spark, f"{spec.path.rstrip('/')}/{SNAPSHOTS_DIR}/*/{COMMIT_FILE}")
    found = fs.globStatus(pattern)
    if found is None:
        return []
    return sorted(st.getPath().getParent().getName() for st in found)


def version_tag(version: str) -> str | None:
    """The tag a snapshot version was written with, if any."""
    parts = version.split("-", 2)
    return parts[2] if len(parts) == 3 else None


def current_location(spark: SparkSession, spec: TableSpec, version: str | None = None) -> str | None:
    """Folder of the table's current snapshot (or of ``version``), or None
    if there is none."""
    if spec.format == "delta":
        return spec.path
    if version is None:
        versions = committed_versions(spark, spec)
        if not versions:
            return None
        version = versions[-1]
    return f"{spec.path.rstrip('/')}/{SNAPSHOTS_DIR}/{version}"


def stored_schema(spark: SparkSession, spec: TableSpec, version: str | None = None) -> T.StructType | None:
    """Schema recorded with the current snapshot (or ``version``), in the
    order it was written."""
    loc = current_location(spark, spec, version)
    if loc is None:
        return None
    if spec.format == "delta":
        return spark.read.format("delta").load(loc).schema
    fs, p, jvm = _hadoop(spark, f"{loc}/{COMMIT_FILE}")
    stream = fs.open(p)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    meta = json.loads(text)
    return T.StructType.fromJson(meta["schema"])


def _commit(spark: SparkSession, location: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    fs, p, _ = _hadoop(spark, f"{location}/{COMMIT_FILE}")
    payload = json.dumps({"schema": schema.jsonValue(), "partition_by": list(partition_by)}).encode("utf-8")
    out = fs.create(p, False)
    try:
        out.write(bytearray(payload))
    finally:
        out.close()


def read_layer(spark: SparkSession, spec: TableSpec, version: str | None = None) -> DataFrame:
    """Scan the whole current table (or an earlier committed ``version``)
    with its recorded schema and column order.

    Partition values are read as the recorded types (strings stay strings, so
    ``'01'`` stays ``'01'``); a partition value stored as ``''`` reads back as
    NULL."""
    loc = current_location(spark, spec, version)
    if loc is None:
        raise NoCommittedTableError(f"table {spec.name} has no committed data at {spec.path}")
    schema = stored_schema(spark, spec, version) or spec.schema
    reader = spark.read.format(spec.format)
    if schema is not None and spec.format != "delta":
        reader = reader.schema(schema)
    df = reader.load(loc)
    if schema is not None:
        df = df.select(*[f"`{f.name}`" for f in schema.fields])
    return df


def read_versions(spark: SparkSession, spec: TableSpec, versions: Sequence[str]) -> DataFrame:
    """The union of several committed snapshots of a table that share one
    schema (for tables kept as a base plus appended deltas)."""
    if not versions:
        raise NoCommittedTableError(f"no versions of {spec.name} given")
    schema = stored_schema(spark, spec, versions[0]) or spec.schema
    paths = [current_location(spark, spec, v) for v in versions]
    df = spark.read.format(spec.format).schema(schema).load(paths)
    return df.select(*[f"`{f.name}`" for f in schema.fields])


def _check_schema(spark: SparkSession, df: DataFrame, spec: TableSpec) -> None:
    expected = stored_schema(spark, spec)
    if expected is None:
        expected = spec.schema
    if expected is not None and not _same_schema(df.schema, expected):
        raise SchemaMismatchError(
            f"schema of {spec.name} would change from {expected.simpleString()} to {df.schema.simpleString()}"
        )


def _write(
    spark: SparkSession,
    df: DataFrame,
    spec: TableSpec,
    partition_by: Sequence[str] = (),
    overwrite_schema: bool = False,
    tag: str | None = None,
) -> str:
    if spec.format == "delta":
        w = df.write.format("delta").mode("overwrite")
        if overwrite_schema:
            w = w.option("overwriteSchema", "true")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(spec.path)
        return spec.path
    location = _save(spark, df, spec, partition_by, tag)
    _commit(spark, location, df.schema, partition_by)
    return location


def _save(spark: SparkSession, df: DataFrame, spec: TableSpec, partition_by: Sequence[str], tag: str | None) -> str:
    location = f"{spec.path.rstrip('/')}/{SNAPSHOTS_DIR}/{_new_version(spark, spec, tag)}"
    # Tasks put their own files in place; nobody reads a snapshot before its commit file.
    w = df.write.format(spec.format).mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(location)
    return location


def write_uncommitted(df: DataFrame, spec: TableSpec, tag: str) -> Callable[[], None]:
    """Write rows as a snapshot that nobody reads until the returned function is
    called, so that several can be written at once and committed in order."""
    spark = df.sparkSession
    location = _save(spark, df, spec, (), tag)
    return lambda: _commit(spark, location, df.schema, ())


def write_replace_schema(df: DataFrame, spec: TableSpec, tag: str | None = None) -> str:
    """Replace the table's rows and schema. Returns the new location."""
    return _write(df.sparkSession, df, spec, overwrite_schema=True, tag=tag)


def write_partitioned(
    df: DataFrame, spec: TableSpec, by: Sequence[str] | None = None, tag: str | None = None
) -> str:
    """Replace all partitions, laid out by ``by`` (default: the spec's
    partition columns). Rejects a schema that differs from the stored table.

    Rows are rebalanced on the partition columns first, so each task writes
    few folders and a dominant partition value is split over several tasks."""
    by = list(by or spec.partition_by)
    _check_schema(df.sparkSession, df, spec)
    out = df.hint("rebalance", *by) if by else df
    return _write(df.sparkSession, out, spec, partition_by=by, tag=tag)


def write_snapshot(df: DataFrame, spec: TableSpec, tag: str | None = None) -> str:
    """Replace the rows of an unpartitioned table, keeping its schema;
    rejects a schema that differs from the stored one."""
    _check_schema(df.sparkSession, df, spec)
    return _write(df.sparkSession, df, spec, tag=tag)


def register_table(spark: SparkSession, spec: TableSpec) -> None:
    """Publish the current snapshot for SQL under the table's name: a view over
    an external table of that snapshot. The view keeps the stored column order
    (a partitioned table lists its partition columns last), and replacing it
    switches readers at once."""
    loc = current_location(spark, spec)
    if loc is None:
        raise NoCommittedTableError(f"table {spec.name} has no committed data at {spec.path}")
    schema = stored_schema(spark, spec) or spec.schema
    if spark.catalog.tableExists(spec.name):
        # Only an external entry (data elsewhere) may be replaced; dropping a
        # managed table would delete its data.
        kind = spark.catalog.getTable(spec.name).tableType
        if kind not in ("EXTERNAL", "VIEW", "TEMPORARY"):
            raise ValueError(f"{spec.name} exists as a {kind.lower()} table; refusing to replace it")
        if kind == "EXTERNAL":
            spark.sql(f"DROP TABLE `{spec.name}`")
    if spec.format == "delta":
        spark.sql(f"CREATE TABLE `{spec.name}` USING delta LOCATION '{loc}'")
        return
    snapshot = f"{spec.name}__{loc.rsplit('/', 1)[-1].replace('-', '_')}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ""
    if spec.partition_by:
        parts = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in spec.partition_by) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{snapshot}` ({cols}) USING {spec.format}{parts} LOCATION '{loc}'")
    if spec.partition_by:
        spark.sql(f"ALTER TABLE `{snapshot}` RECOVER PARTITIONS")
    names = ", ".join(f"`{f.name}`" for f in schema.fields)
    spark.sql(f"CREATE OR REPLACE VIEW `{spec.name}` AS SELECT {names} FROM `{snapshot}`")
    # Catalog entries of earlier snapshots go; their files stay.
    ours = re.compile(rf"{re.escape(spec.name)}__\d{{20}}_[0-9a-f]{{8}}(_\w+)?", re.IGNORECASE)
    for row in spark.sql(f"SHOW TABLES LIKE '{spec.name}__*'").collect():
        if ours.fullmatch(row["tableName"]) and row["tableName"].lower() != snapshot.lower():
            spark.sql(f"DROP TABLE IF EXISTS `{row['tableName']}`")
