"""Spark session settings and the shared working folder.

Jobs that must cut lineage or stage intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared, fault-tolerant
file system), never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library expects: UTC session time (stamps
# are UTC), adaptive execution with skew splitting and partition coalescing.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Small tables with many partition folders are written by all cores, and
    # listing the folders takes few tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


_MB = 1 << 20


def settings_for(input_bytes: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes``: enough
    initial shuffle partitions that each holds about ``target_partition_mb``
    (adaptive execution then merges small ones and splits skewed ones), scan
    splits of the same size, and skew thresholds relative to it. A 100 TB
    input gets about 400,000 shuffle partitions."""
    target = target_partition_mb * _MB
    partitions = max(200, -(-int(input_bytes) // target))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(max(32, min(10_000, partitions // 10))),
    }


def build_session(
    master: str | None = None, app_name: str = "brewlake", input_bytes: int | None = None, **conf: str
) -> SparkSession:
    """A session with :data:`SESSION_DEFAULTS`, sizing for ``input_bytes``
    when given (:func:`settings_for`), plus ``conf`` (use dots in keys via a
    dict: ``build_session(**{"spark.sql.shuffle.partitions": "8"})``)."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    sizing = settings_for(input_bytes) if input_bytes else {}
    for k, v in {**SESSION_DEFAULTS, **sizing, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set :data:`SESSION_DEFAULTS` on an existing session."""
    for k, v in SESSION_DEFAULTS.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory); where none is named, a folder in the warehouse,
    which all executors share as well."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
    if not d:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/brewlake-{purpose}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, for tables that
    several branches of a job read: each branch then scans only its columns."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
