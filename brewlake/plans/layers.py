"""The bronze, silver and gold layers of the brewery listings, as DataFrame
transforms plus the jobs that store and register them.

Transforms (no I/O): :func:`bronze`, :func:`silver`,
:func:`count_by_type_and_location`, :func:`closed_share_by_country`,
:func:`online_presence_by_type`, :func:`country_total`.

Jobs (read the stored earlier layer, write and register the next):
:func:`run_bronze`, :func:`run_silver`, :func:`run_gold`, :func:`refresh_all`.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake import schema as S
from brewlake.operators.aggregates import (
    count_by,
    filter_equals,
    rate_by,
    rate_by_join,
    sort_by_metric,
)
from brewlake.operators.cleaning import (
    add_audit_columns,
    drop_columns_containing,
    empty_to_null,
    fill_defaults,
    latest_per_key,
    select_renamed,
    title_case_columns,
    trim_columns,
)
from brewlake.sources import pages as P
from brewlake.sources.tables import (
    TableSpec,
    read_layer,
    register_table,
    write_partitioned,
    write_replace_schema,
    write_snapshot,
)

# ---------------------------------------------------------------------------
# Transforms
# ---------------------------------------------------------------------------


def bronze(records: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Raw layer: the 16 source fields as strings, stamped, not cleaned."""
    return add_audit_columns(records.select(*S.SOURCE_COLUMNS), at)


def clean_rows(
    df: DataFrame, at: _dt.datetime | None = None, blank_country_as_null: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean already deduplicated raw rows: file-metadata columns dropped,
    '' to NULL, placeholder labels for missing values, text stripped (and
    title-cased for names, cities, states, countries and types), columns
    renamed, stamped with ``at``.

    With ``blank_country_as_null`` a country that cleaning leaves '' (only
    spaces in the raw value) becomes NULL, which is how the stored partition
    value reads back, so stored and unstored silver give the same reports.

    Columns named in ``keep`` stay, after the clean ones."""
    out = (
        df.transform(drop_columns_containing, text="_file_")
        .transform(empty_to_null)
        .transform(fill_defaults, S.DEFAULTS)
        .transform(title_case_columns, S.TITLE_CASE_COLUMNS)
        .transform(trim_columns, S.TRIM_COLUMNS)
        .transform(select_renamed, S.SILVER_RENAMES | {c: c for c in keep})
    )
    if blank_country_as_null:
        out = out.withColumn("COUNTRY_NAME", F.nullif(F.col("COUNTRY_NAME"), F.lit("")))
    return add_audit_columns(out, at)


def cleaned_listings(df: DataFrame, keys: str | Sequence[str] = "id", at: _dt.datetime | None = None) -> DataFrame:
    """The clean layer before storage, where a country left blank by
    cleaning is still ''."""
    return clean_rows(latest_per_key(df, keys=keys), at, blank_country_as_null=False)


def silver(df: DataFrame, keys: str | Sequence[str] = "id", at: _dt.datetime | None = None) -> DataFrame:
    """Clean layer: one row per raw key (the newest version, ties broken on
    the other columns), cleaned by :func:`clean_rows`."""
    return clean_rows(latest_per_key(df, keys=keys), at)


def count_by_type_and_location(silver_df: DataFrame) -> DataFrame:
    """Listings (non-NULL ids) per type, city, state or province and country,
    largest first; NULL is a group value and case matters."""
    keys = ["TYPE_OF_BREWERY", "CITY_NAME", "STATE_PROVINCE", "COUNTRY_NAME"]
    counts = count_by(silver_df, keys, "BREWERY_ID", "QUANTITY_OF_BREWERIES")
    return sort_by_metric(counts, "QUANTITY_OF_BREWERIES", keys).select(*keys, "QUANTITY_OF_BREWERIES")


def _closed() -> Column:
    return F.col("TYPE_OF_BREWERY") == F.lit(S.CLOSED_TYPE)


def closed_share_by(silver_df: DataFrame, keys: Sequence[str], single_pass: bool = True) -> DataFrame:
    """Closed listings, all listings and the percentage closed per group."""
    args = (silver_df, keys, _closed(), "BREWERY_ID", "CLOSED_BREWERIES", "TOTAL_BREWERIES", "PERCENTAGE_CLOSED")
    res = rate_by(*args) if single_pass else rate_by_join(*args, subset_first=True)
    res = res.select(*keys, "CLOSED_BREWERIES", "TOTAL_BREWERIES", "PERCENTAGE_CLOSED")
    return sort_by_metric(res, "PERCENTAGE_CLOSED", keys)


def closed_share_by_country(silver_df: DataFrame, single_pass: bool = True) -> DataFrame:
    """Per country: listings typed ``Closed``, all listings, percentage."""
    return closed_share_by(silver_df, ["COUNTRY_NAME"], single_pass)


def online_presence_by_type(silver_df: DataFrame, single_pass: bool = True) -> DataFrame:
    """Per type: all listings, listings with both website and phone (content
    unchecked), and the percentage."""
    keys = ["TYPE_OF_BREWERY"]
    op = rate_by if single_pass else rate_by_join
    present = F.col("WEBSITE").isNotNull() & F.col("CONTACT_PHONE").isNotNull()
    res = op(
        silver_df,
        keys,
        present,
        "BREWERY_ID",
        "QUANTITY_OF_BREWERIES_PRESENT_IN_INTERNET",
        "TOTAL_BREWERIES",
        "PERCENTAGE_PRESENT_IN_INTERNET",
    ).select(
        "TYPE_OF_BREWERY",
        "TOTAL_BREWERIES",
        "QUANTITY_OF_BREWERIES_PRESENT_IN_INTERNET",
        "PERCENTAGE_PRESENT_IN_INTERNET",
    )
    return sort_by_metric(res, "PERCENTAGE_PRESENT_IN_INTERNET", keys)


def country_total(silver_df: DataFrame, country: str = "United States") -> DataFrame:
    """One country's listing count; no row when the country is absent. The
    filter comes first so that a partitioned silver is pruned to one country."""
    one = filter_equals(silver_df, "COUNTRY_NAME", country)
    return count_by(one, ["COUNTRY_NAME"], "BREWERY_ID", "TOTAL_BREWERIES")


# ---------------------------------------------------------------------------
# Stored tables and jobs
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class LayerTables:
    """Where the five stored tables live under one root."""

    bronze: TableSpec
    silver: TableSpec
    by_type_and_location: TableSpec
    closed_by_country: TableSpec
    internet_presence: TableSpec

    def all(self) -> list[TableSpec]:
        return [self.bronze, self.silver, self.by_type_and_location, self.closed_by_country, self.internet_presence]


def layer_tables(root: str, fmt: str = "parquet") -> LayerTables:
    """The standard layout: ``BRONZE/``, ``SILVER/`` and ``GOLD/`` folders."""
    r = root.rstrip("/")
    return LayerTables(
        bronze=TableSpec("BRONZE_BREWERY", f"{r}/BRONZE/bronze_breweries", S.BRONZE_SCHEMA, (), fmt),
        silver=TableSpec(
            "SILVER_BREWERY",
            f"{r}/SILVER/silver_breweries",
            S.SILVER_SCHEMA,
            tuple(S.SILVER_PARTITION_COLUMNS),
            fmt,
        ),
        by_type_and_location=TableSpec(
            "BREWERIES_BY_TYPE_AND_LOCATION",
            f"{r}/GOLD/breweries_by_type_and_location",
            S.GOLD_BY_TYPE_AND_LOCATION_SCHEMA,
            (),
            fmt,
        ),
        closed_by_country=TableSpec(
            "CLOSED_BREWERIES_BY_COUNTRY",
            f"{r}/GOLD/closed_breweries_by_country",
            S.GOLD_CLOSED_BY_COUNTRY_SCHEMA,
            (),
            fmt,
        ),
        internet_presence=TableSpec(
            "INTERNET_PRESENCE", f"{r}/GOLD/internet_presence", S.GOLD_INTERNET_PRESENCE_SCHEMA, (), fmt
        ),
    )


def run_bronze(pages: DataFrame, spec: TableSpec, at: _dt.datetime | None = None) -> int:
    """Store bronze from recorded or freshly fetched responses, accepting only
    complete fetch runs. Fails before writing when no run is accepted.
    Returns the number of rows written."""
    outcomes = P.decoded_outcomes(pages)
    if P.run_outcomes(outcomes).where("accepted").isEmpty():
        raise P.FetchError("no fetch run is complete; bronze is left as it was")
    return store_bronze(P.accepted_records(outcomes, at), spec, at)


def store_bronze(records: DataFrame, spec: TableSpec, at: _dt.datetime | None = None) -> int:
    """Replace bronze with already decoded records and register it; the rows are
    counted during the write, and the count is logged."""
    from pyspark.sql import Observation

    spark = records.sparkSession
    rows = bronze(records, at)
    obs = Observation("bronze_rows")
    write_replace_schema(rows.observe(obs, F.count(F.lit(1)).alias("rows")), spec)
    register_table(spark, spec)
    ingested = int(obs.get["rows"])
    logging.getLogger(__name__).info("%d rows ingested into %s", ingested, spec.name)
    return ingested


def run_silver(spark: SparkSession, bronze_spec: TableSpec, spec: TableSpec, at: _dt.datetime | None = None, keys="id") -> None:
    """Rebuild silver from the stored bronze and publish it."""
    out = silver(read_layer(spark, bronze_spec), keys=keys, at=at)
    write_partitioned(out, spec)
    register_table(spark, spec)


def run_report(
    spark: SparkSession, silver_spec: TableSpec, spec: TableSpec, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rebuild one report from the stored silver, publish it and return it as
    stored."""
    write_snapshot(report(read_layer(spark, silver_spec)), spec)
    register_table(spark, spec)
    return read_layer(spark, spec)


def run_gold(spark: SparkSession, silver_spec: TableSpec, tables: LayerTables) -> None:
    """Rebuild the three reports from the stored silver and publish them."""
    for spec, report in (
        (tables.by_type_and_location, count_by_type_and_location),
        (tables.closed_by_country, closed_share_by_country),
        (tables.internet_presence, online_presence_by_type),
    ):
        run_report(spark, silver_spec, spec, report)


def refresh_from_api(
    spark: SparkSession,
    url: str,
    root: str,
    keys: str | Sequence[str] = "id",
    at: _dt.datetime | None = None,
    fetch: P.Fetch | None = None,
    answers: P.Answers | None = None,
) -> DataFrame:
    """Fetch every page of the listings API at ``url`` and rebuild all five
    tables from it; the responses are kept under ``<root>/PAGES``. A fetch that
    stays incomplete raises and leaves all tables as they were. ``fetch`` and
    ``answers`` are other ways to get pages (:func:`brewlake.sources.pages.read_pages`)."""
    pages = P.read_pages(spark, url, f"{root.rstrip('/')}/PAGES/{uuid.uuid4().hex}", fetch=fetch, answers=answers)
    return refresh_all(spark, pages, root, at, keys=keys)


def refresh_all(
    spark: SparkSession,
    pages: DataFrame,
    root: str,
    at: _dt.datetime | None = None,
    fmt: str = "parquet",
    keys: str | Sequence[str] = "id",
) -> DataFrame:
    """One run of the whole refresh: bronze from the responses, silver from
    the stored bronze, the three gold reports from the stored silver, each
    stored and registered in that order. A failing layer raises before its
    write, so it and every later table keep their previous contents.

    Returns one row per stored table with the rows it holds after the run."""
    tables = layer_tables(root, fmt)
    if at is None:
        at = _dt.datetime.now(_dt.timezone.utc)
    run_bronze(pages, tables.bronze, at)
    run_silver(spark, tables.bronze, tables.silver, at, keys)
    run_gold(spark, tables.silver, tables)
    counts = None
    for spec in tables.all():
        c = read_layer(spark, spec).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(spec.name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts
