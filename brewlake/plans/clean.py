"""Clean-layer jobs over a folder of input tables: building silver, generic
sanitising, composite-key dedup, the stored partition layout and the
raw-to-clean reconciliation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake import schema as S
from brewlake.operators.aggregates import side_by_side
from brewlake.operators.cleaning import latest_per_key, sanitize
from brewlake.plans import layers as L
from brewlake.plans.reports import RUN_AT, silver_from, store_silver
from brewlake.plans.sql_common import RAW_COLUMNS, SILVER_SQL, newest_rows_sql, with_silver
from brewlake.session import work_dir
from brewlake.sources.folder import raw_listings
from brewlake.sources.tables import TableSpec, read_layer, write_partitioned


def clean_to_silver(
    spark: SparkSession, folder: str, at: _dt.datetime | None = RUN_AT, root: str | None = None
) -> DataFrame:
    """Clean layer: one row per raw listing id, newest version, cleaned; stored
    under ``root`` by country and province, registered, and returned as stored."""
    return read_layer(spark, store_silver(spark, folder, root, at).silver)


CLEAN_TO_SILVER_SQL = SILVER_SQL


def sanitize_table(spark: SparkSession, folder: str, keys: str = "id") -> DataFrame:
    """Generic cleanup of the raw table: newest row per key, file-metadata
    columns dropped, '' to NULL."""
    return sanitize(raw_listings(spark, folder), keys=keys)


_SANITIZED_COLUMNS = [c for c in RAW_COLUMNS if "_file_" not in c]

SANITIZE_TABLE_SQL = (
    "SELECT "
    + ", ".join(
        f"nullif(\"{c}\", '') AS \"{c}\"" if c not in S.AUDIT_COLUMNS else f'"{c}"' for c in _SANITIZED_COLUMNS
    )
    + f" FROM ({newest_rows_sql()})"
)


def latest_per_key_composite(spark: SparkSession, folder: str, keys: str = "id , country") -> DataFrame:
    """Newest raw row per composite key (default id and country), whole."""
    return latest_per_key(raw_listings(spark, folder), keys=keys)


LATEST_PER_KEY_COMPOSITE_SQL = newest_rows_sql(keys=("id", "country"))


def partition_sizes(stored_silver: DataFrame) -> DataFrame:
    """Rows per stored (country, state or province) partition."""
    return stored_silver.groupBy(*S.SILVER_PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))


def silver_partition_sizes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store silver partitioned by country then state or province (under
    ``root``, by default a fresh folder under the shared checkpoint folder),
    read it back and count rows per partition."""
    root = root or work_dir(spark, "silver-layout")
    spec = TableSpec("SILVER_BREWERY", f"{root}/silver", S.SILVER_SCHEMA, tuple(S.SILVER_PARTITION_COLUMNS))
    write_partitioned(silver_from(spark, folder), spec)
    return partition_sizes(read_layer(spark, spec))


SILVER_PARTITION_SIZES_SQL = with_silver(
    "SELECT COUNTRY_NAME, STATE_PROVINCE, count(*) AS row_count FROM silver GROUP BY ALL"
)


def layer_reconciliation(raw: DataFrame, silver_df: DataFrame) -> DataFrame:
    """One row counting what silver keeps and drops from the raw rows."""
    # Separate grouped counts instead of two distinct aggregates, which
    # would expand every raw row once per distinct count; the key branch
    # reads only the id column.
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    distinct_rows = raw.distinct().agg(F.count(F.lit(1)).alias("__distinct_rows"))
    raw_keys = raw.select("id").distinct().agg(F.count(F.lit(1)).alias("raw_keys"))
    silver_stats = silver_df.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count(F.when(F.col("BREWERY_ID").isNull(), 1)).alias("null_id_rows"),
    )
    both = side_by_side(raw_rows, distinct_rows, raw_keys, silver_stats)
    return both.select(
        "raw_rows",
        (F.col("raw_rows") - F.col("__distinct_rows")).alias("exact_copies"),
        "raw_keys",
        "silver_rows",
        (F.col("raw_rows") - F.col("silver_rows")).alias("dropped_rows"),
        "null_id_rows",
    )


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Count what the clean layer keeps and drops from the raw layer."""
    raw = raw_listings(spark, folder)
    return layer_reconciliation(raw, L.silver(raw, at=RUN_AT))


RECONCILE_LAYERS_SQL = with_silver(
    """SELECT r.raw_rows, r.raw_rows - r.distinct_rows AS exact_copies, r.raw_keys,
  s.silver_rows, r.raw_rows - s.silver_rows AS dropped_rows, s.null_id_rows
FROM (SELECT count(*) AS raw_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM brewery_raw)) AS distinct_rows,
        count(DISTINCT id) + (CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END) AS raw_keys
      FROM brewery_raw) r,
     (SELECT count(*) AS silver_rows, count(*) FILTER (WHERE BREWERY_ID IS NULL) AS null_id_rows FROM silver) s"""
)
