"""Groups of clean listings that are probably the same brewery, linked
transitively by a shared phone number or a shared street address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.text import digits_only
from brewlake.operators.graph import connected_components
from brewlake.plans.reports import silver_from
from brewlake.session import checkpoint_root

MIN_PHONE_DIGITS = 7


def link_keys(silver_df: DataFrame) -> DataFrame:
    """``(node, key)`` for each listing with an id: its phone digits when at
    least seven long, and its lower-cased first address line with the
    postal code when both are usable."""
    ids = silver_df.where(F.col("BREWERY_ID").isNotNull())
    phone = digits_only("CONTACT_PHONE")
    addr = F.lower("ADDRESS_LINE_1")
    phone_key = F.when(F.length(phone) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), phone))
    addr_ok = (addr != "") & (addr != "unknown address") & F.col("POSTAL_CODE").isNotNull()
    addr_key = F.when(addr_ok, F.concat(F.lit("a:"), addr, F.lit("\u0000"), F.col("POSTAL_CODE")))
    keyed = ids.select(F.col("BREWERY_ID").alias("node"), F.explode(F.array(phone_key, addr_key)).alias("key"))
    return keyed.where(F.col("key").isNotNull())


def entity_groups(silver_df: DataFrame) -> DataFrame:
    """Per listing with an id: its group (smallest id in the group) and the
    group's size."""
    nodes = silver_df.where(F.col("BREWERY_ID").isNotNull()).select(F.col("BREWERY_ID").alias("node"))
    comp = connected_components(nodes, link_keys(silver_df))
    # Sizes come from a partial aggregate joined back, so one very large
    # group is never gathered in a single task.
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("BREWERY_ID"), F.col("component").alias("group_id"), "group_size"
    )


def listing_entity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings grouped transitively by shared phone or address."""
    checkpoint_root(spark)
    return entity_groups(silver_from(spark, folder))


BENCH_JOBS = ["listing_entity_groups"]
