"""A stored table of the newest row per key, kept as a base snapshot plus
tagged deltas.

Each commit writes only the rows it brings (a daily load, a micro-batch),
reduced to their newest row per key, as a delta tagged with a sortable tag.
The table's content is the newest row per key over the base and the deltas
after it. Because that rule is associative and idempotent, the order of
commits does not matter, a commit delivered twice changes nothing, and a
late row with an older stamp never replaces a newer one. Compaction folds
the deltas into a new base, tagged with the last tag it includes, so reads
stay cheap; a commit costs in proportion to its own rows, not to the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from brewlake.operators.cleaning import latest_per_key
from brewlake.sources.tables import (
    TableSpec,
    committed_versions,
    read_versions,
    version_tag,
    write_replace_schema,
    write_uncommitted,
)

BASE_PREFIX = "upto-"


class KeyedSnapshots:
    """Newest row per ``keys`` (by ``order_by``, ties on the other columns)
    stored under ``root``."""

    def __init__(
        self,
        root: str,
        schema: T.StructType | None = None,
        keys: Sequence[str] = ("id",),
        order_by: str = "DT_CREATED",
        name: str = "KEYED",
    ):
        r = self.root = root.rstrip("/")
        self.base = TableSpec(f"{name}_BASE", f"{r}/base", schema)
        self.deltas = TableSpec(f"{name}_DELTAS", f"{r}/deltas", schema)
        self.keys = list(keys)
        self.order_by = order_by

    def base_version(self, spark: SparkSession) -> tuple[str | None, str | None]:
        """The newest committed base and the last tag folded into it."""
        versions = committed_versions(spark, self.base)
        if not versions:
            return None, None
        return versions[-1], version_tag(versions[-1])[len(BASE_PREFIX):]

    def open_deltas(self, spark: SparkSession, before: str | None = None) -> list[tuple[str, str]]:
        """``(version, tag)`` of the deltas after the base (and before
        ``before``), one per tag (the last commit of a tag wins), in tag order."""
        _, upto = self.base_version(spark)
        by_tag: dict[str, str] = {}
        for v in committed_versions(spark, self.deltas):
            tag = version_tag(v)
            if (upto is None or tag > upto) and (before is None or tag < before):
                by_tag[tag] = v
        return sorted(((v, t) for t, v in by_tag.items()), key=lambda x: x[1])

    def tags(self, spark: SparkSession) -> list[str]:
        """The committed tags: the base's last tag, then the open deltas'."""
        _, upto = self.base_version(spark)
        return ([upto] if upto else []) + [t for _, t in self.open_deltas(spark)]

    def has(self, spark: SparkSession, tag: str) -> bool:
        _, upto = self.base_version(spark)
        return (upto is not None and tag <= upto) or any(t == tag for _, t in self.open_deltas(spark))

    def newest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.order_by)

    def commit(self, rows: DataFrame, tag: str) -> None:
        """Store ``rows`` (reduced to their newest row per key) as the delta
        tagged ``tag``."""
        self.prepare(rows, tag)()

    def prepare(self, rows: DataFrame, tag: str) -> Callable[[], None]:
        """Write the delta tagged ``tag``; it counts once the returned function
        is called."""
        return write_uncommitted(self.newest(rows), self.deltas, tag)

    def current(self, spark: SparkSession, before: str | None = None) -> DataFrame | None:
        """The table as of all commits (or those tagged before ``before``,
        which must not be folded into the base yet)."""
        base, upto = self.base_version(spark)
        if before is not None and upto is not None and upto >= before:
            raise ValueError(f"commits before {before} are already folded into the base")
        parts = []
        if base:
            parts.append(read_versions(spark, self.base, [base]))
        deltas = [v for v, _ in self.open_deltas(spark, before)]
        if deltas:
            parts.append(read_versions(spark, self.deltas, deltas))
        if not parts:
            return None
        both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return self.newest(both)

    def compact(self, spark: SparkSession, before: str | None = None) -> None:
        """Fold the open deltas (those tagged before ``before``) into a new
        base."""
        open_deltas = self.open_deltas(spark, before)
        if not open_deltas:
            return
        write_replace_schema(
            self.current(spark, before), self.base, tag=f"{BASE_PREFIX}{open_deltas[-1][1]}"
        )
