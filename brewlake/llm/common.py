"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.session import work_dir

# Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared working folder and
    read it back: later steps reread the files when an executor is lost, read
    single columns, and let Spark choose joins by the table's real size."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def let(value: Column, body) -> Column:
    """``body`` applied to ``value`` with ``value`` evaluated once, also when
    the body refers to it from inside another lambda."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def global_rank(df: DataFrame, column: str, rank: str = "rank") -> DataFrame:
    """Number the rows from 0 in ascending order of ``column`` (nulls last)
    without a single task for all rows: range-partition, count each partition,
    and add the counts of the partitions before."""
    from pyspark.sql import Window

    parts = stage(
        df.repartitionByRange(F.col(column).asc_nulls_last()).withColumn("__part", F.spark_partition_id()), "rank"
    )
    sizes = parts.groupBy("__part").agg(F.count("*").alias("__n"))
    # One row per partition, however many rows there are.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("__part").orderBy(F.col(column).asc_nulls_last())
    return (
        parts.withColumn("__i", F.row_number().over(inside) - 1)
        .join(offsets, "__part")
        .withColumn(rank, F.col("__before") + F.col("__i"))
        .drop("__part", "__i", "__before")
    )
