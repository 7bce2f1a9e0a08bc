"""Reading the input tables from a folder of Parquet files
(``<folder>/<table>.parquet``) with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from brewlake.schema import PAGES_SCHEMA, RAW_SCHEMA

MATCH_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("pair_id", T.LongType(), True),
        T.StructField("left_id", T.StringType(), True),
        T.StructField("right_id", T.StringType(), True),
        T.StructField("same_listing", T.BooleanType(), True),
        T.StructField("labeled_at", T.TimestampType(), True),
        T.StructField("rater", T.StringType(), True),
    ]
)

TYPE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("type_code", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("operating", T.BooleanType(), True),
    ]
)

DECLARED = {
    "brewery_raw": RAW_SCHEMA,
    "brewery_pages": PAGES_SCHEMA,
    "match_labels": MATCH_LABELS_SCHEMA,
    "type_codes": TYPE_CODES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, read with its declared schema when known."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(path)


def raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw listing rows appended by the daily loads."""
    return read_table(spark, folder, "brewery_raw")


def recorded_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded responses of paginated fetch runs."""
    return read_table(spark, folder, "brewery_pages")


def type_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The known brewery type codes (a fixed, small table)."""
    return read_table(spark, folder, "type_codes")


def match_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Human judgements on pairs of listings."""
    return read_table(spark, folder, "match_labels")
