"""Data-quality and validation jobs over the raw and clean layers.

Raw-side checks aggregate ``brewery_raw`` directly; clean-side checks run on
silver. Lookups against ``type_codes`` aggregate first (distinct spellings or
silver rows) and join the small code list through a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake import schema as S
from brewlake.functions.geo import parse_decimal, valid_coordinates
from brewlake.functions.text import clean_label, load_date
from brewlake.functions.time import utc_date
from brewlake.operators.aggregates import broadcast_if_small
from brewlake.plans import layers as L
from brewlake.plans.reports import RUN_AT, silver_from
from brewlake.plans.sql_common import silver_select_sql, title_case_sql, with_silver, newest_rows_sql
from brewlake.session import work_dir
from brewlake.sources.folder import match_labels, raw_listings, type_codes
from brewlake.sources.tables import TableSpec, read_layer, write_replace_schema


def _whole_row(df: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


# ---------------------------------------------------------------------------


def duplicate_versions(raw: DataFrame) -> DataFrame:
    """Per raw id with two or more rows: rows, distinct stamps, exact
    copies, rows tied on the newest stamp, undated rows.

    Counting runs per (id, stamp) first, with map-side partial aggregation,
    so an id holding a large share of all rows is reduced before it is
    shuffled; exact copies always share their stamp."""
    per_stamp = raw.groupBy("id", "DT_CREATED").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(_whole_row(raw)).alias("d"),
    )
    undated = F.col("DT_CREATED").isNull()
    return (
        per_stamp.groupBy("id")
        .agg(
            F.sum("n").alias("row_count"),
            F.count("DT_CREATED").alias("distinct_stamps"),
            (F.sum("n") - F.sum("d")).alias("exact_copies"),
            F.coalesce(F.max_by("n", "DT_CREATED"), F.sum(F.when(undated, F.col("n")))).alias("newest_ties"),
            F.coalesce(F.sum(F.when(undated, F.col("n"))), F.lit(0)).alias("undated_rows"),
        )
        .where(F.col("row_count") >= 2)
        .select(
            "id",
            F.col("row_count").cast("long").alias("row_count"),
            F.col("distinct_stamps").cast("long").alias("distinct_stamps"),
            F.col("exact_copies").cast("long").alias("exact_copies"),
            F.col("newest_ties").cast("long").alias("newest_ties"),
            F.col("undated_rows").cast("long").alias("undated_rows"),
        )
    )


def duplicate_versions_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """For each raw id seen more than once: versions, copies, newest ties."""
    return duplicate_versions(raw_listings(spark, folder))


_DUPLICATE_COUNTS_SQL = """SELECT id, count(*) AS row_count, count(DISTINCT DT_CREATED) AS distinct_stamps,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM brewery_raw r2
                                     WHERE r2.id IS NOT DISTINCT FROM r.id)) AS exact_copies,
  coalesce(count(*) FILTER (WHERE DT_CREATED = (SELECT max(DT_CREATED) FROM brewery_raw r3
                                                 WHERE r3.id IS NOT DISTINCT FROM r.id)),
           0) AS newest_ties_dated,
  count(*) FILTER (WHERE DT_CREATED IS NULL) AS undated_rows
FROM brewery_raw r GROUP BY id HAVING count(*) >= 2"""

DUPLICATE_VERSIONS_BY_ID_SQL = f"""WITH d AS ({_DUPLICATE_COUNTS_SQL})
SELECT id, row_count, distinct_stamps, exact_copies,
  CASE WHEN distinct_stamps = 0 THEN undated_rows ELSE newest_ties_dated END AS newest_ties, undated_rows
FROM d"""


def load_stats(raw: DataFrame) -> DataFrame:
    """Per arrival day (from the landing file path): rows, distinct ids,
    bad ids, rows stamped on an earlier day (late) and undated rows."""
    day = load_date("ingest_file_name")
    return (
        raw.withColumn("load_date", day)
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count(F.when(F.col("id").isNull() | (F.col("id") == ""), 1)).alias("bad_ids"),
            F.count(F.when(utc_date("DT_CREATED") < F.col("load_date"), 1)).alias("late_rows"),
            F.count(F.when(F.col("DT_CREATED").isNull(), 1)).alias("undated_rows"),
        )
    )


def bronze_load_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: raw rows, distinct ids, bad ids, late, undated."""
    return load_stats(raw_listings(spark, folder))


BRONZE_LOAD_STATS_SQL = """SELECT CAST(regexp_extract(ingest_file_name, 'load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)
    AS load_date,
  count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
  count(*) FILTER (WHERE id IS NULL OR id = '') AS bad_ids,
  count(*) FILTER (WHERE CAST(timezone('UTC', DT_CREATED) AS DATE) < load_date) AS late_rows,
  count(*) FILTER (WHERE DT_CREATED IS NULL) AS undated_rows
FROM brewery_raw GROUP BY 1"""


def _unpivot_counts(row: DataFrame, names: list[str], label_col: str, value_col: str) -> DataFrame:
    """A one-row DataFrame of counts as one row per counted column."""
    return row.unpivot([], names, label_col, value_col)


def label_usage(silver_df: DataFrame) -> DataFrame:
    """Per defaulted silver column: how many rows hold its placeholder."""
    counts = silver_df.agg(
        *[F.count(F.when(F.col(c) == F.lit(v), 1)).alias(c) for c, v in S.SILVER_DEFAULTS.items()]
    )
    labels = F.create_map(*[x for c, v in S.SILVER_DEFAULTS.items() for x in (F.lit(c), F.lit(v))])
    return _unpivot_counts(counts, list(S.SILVER_DEFAULTS), "column_name", "row_count").select(
        "column_name", labels[F.col("column_name")].alias("label"), F.col("row_count").cast("long")
    )


def default_label_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How many silver rows carry each placeholder label."""
    return label_usage(silver_from(spark, folder))


DEFAULT_LABEL_USAGE_SQL = with_silver(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{v}' AS label, count(*) FILTER (WHERE {c} = '{v}') AS row_count FROM silver"
        for c, v in S.SILVER_DEFAULTS.items()
    )
)


def blank_after_trim(cleaned: DataFrame) -> DataFrame:
    """Per stripped column: rows left '' because the raw value held only
    spaces (computed before storage, where a blank country is still '')."""
    counts = cleaned.agg(*[F.count(F.when(F.col(c) == "", 1)).alias(c) for c in S.SILVER_STRIPPED_COLUMNS])
    return _unpivot_counts(counts, S.SILVER_STRIPPED_COLUMNS, "column_name", "blank_rows").select(
        "column_name", F.col("blank_rows").cast("long")
    )


def blank_after_trim_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned text column, rows left as an empty string."""
    return blank_after_trim(L.cleaned_listings(raw_listings(spark, folder), at=RUN_AT))


_CLEANED_SQL = silver_select_sql(f"({newest_rows_sql()})", blank_country_as_null=False)

BLANK_AFTER_TRIM_REPORT_SQL = f"WITH cleaned AS ({_CLEANED_SQL})\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = '') AS blank_rows FROM cleaned"
    for c in S.SILVER_STRIPPED_COLUMNS
)


def country_variants(raw: DataFrame) -> DataFrame:
    """Every raw country spelling, what cleaning makes of it, row counts.
    Rows are counted per spelling first; cleaning runs on the few spellings."""
    per_value = raw.groupBy(F.col("country").alias("raw_country")).agg(F.count(F.lit(1)).alias("row_count"))
    return per_value.select(
        "raw_country", clean_label("raw_country", "Unknown Country").alias("clean_country"), "row_count"
    )


def country_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map every raw country spelling to its cleaned country name."""
    return country_variants(raw_listings(spark, folder))


COUNTRY_SPELLING_VARIANTS_SQL = f"""SELECT country AS raw_country,
  {title_case_sql("coalesce(nullif(country, ''), 'Unknown Country')")} AS clean_country,
  count(*) AS row_count
FROM brewery_raw GROUP BY country"""


def type_variants(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Every raw type spelling, its cleaned type, whether it is a known code."""
    per_value = raw.groupBy(F.col("brewery_type").alias("raw_type")).agg(F.count(F.lit(1)).alias("row_count"))
    cleaned = per_value.withColumn("clean_type", clean_label("raw_type"))
    known_codes = broadcast_if_small(codes.select(F.col("type_code").alias("__code")).distinct())
    joined = cleaned.join(known_codes, F.lower(F.col("clean_type")) == F.col("__code"), "left")
    known = F.when(F.col("clean_type").isNotNull(), F.col("__code").isNotNull())
    return joined.select("raw_type", "clean_type", known.alias("known"), "row_count")


def type_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map every raw type spelling to the cleaned type and known flag."""
    return type_variants(raw_listings(spark, folder), type_codes(spark, folder))


TYPE_SPELLING_VARIANTS_SQL = f"""SELECT raw_type, clean_type,
  CASE WHEN clean_type IS NULL THEN NULL
       ELSE lower(clean_type) IN (SELECT type_code FROM type_codes) END AS known,
  row_count
FROM (SELECT brewery_type AS raw_type, {title_case_sql("nullif(brewery_type, '')")} AS clean_type,
             count(*) AS row_count FROM brewery_raw GROUP BY brewery_type)"""


def state_mismatch(silver_df: DataFrame) -> DataFrame:
    """Silver rows whose cleaned state name differs from the uncleaned
    state or province, counted per (country, province, state name)."""
    differs = ~F.col("STATE_NAME").eqNullSafe(F.col("STATE_PROVINCE"))
    return (
        silver_df.where(differs)
        .groupBy("COUNTRY_NAME", "STATE_PROVINCE", "STATE_NAME")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def state_field_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Silver listings whose state name differs from their province."""
    return state_mismatch(silver_from(spark, folder))


STATE_FIELD_MISMATCH_SQL = with_silver(
    """SELECT COUNTRY_NAME, STATE_PROVINCE, STATE_NAME, count(*) AS row_count FROM silver
WHERE STATE_NAME IS DISTINCT FROM STATE_PROVINCE GROUP BY ALL"""
)


def unknown_types(silver_df: DataFrame, codes: DataFrame) -> DataFrame:
    """Silver rows whose type is missing or not a known code (case-blind).
    The code list is broadcast after a size check, so silver is not
    shuffled for this anti-join."""
    known_codes = broadcast_if_small(codes.select(F.col("type_code").alias("__code")).distinct())
    return silver_df.join(known_codes, F.lower(F.col("TYPE_OF_BREWERY")) == F.col("__code"), "left_anti").select(
        "BREWERY_ID", "TYPE_OF_BREWERY", "COUNTRY_NAME"
    )


def invalid_type_codes(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine silver listings with a missing or unknown type: the rows
    are written to a quarantine table (default: a fresh folder under the
    shared checkpoint folder) and returned as stored."""
    spec = TableSpec("INVALID_TYPE_LISTINGS", quarantine or work_dir(spark, "invalid-types"))
    write_replace_schema(unknown_types(silver_from(spark, folder), type_codes(spark, folder)), spec)
    return read_layer(spark, spec)


INVALID_TYPE_CODES_SQL = with_silver(
    """SELECT BREWERY_ID, TYPE_OF_BREWERY, COUNTRY_NAME FROM silver
WHERE TYPE_OF_BREWERY IS NULL OR lower(TYPE_OF_BREWERY) NOT IN (SELECT type_code FROM type_codes)"""
)


def coordinates(silver_df: DataFrame) -> DataFrame:
    """Silver coordinates read as numbers, with a validity flag."""
    lat, lon = parse_decimal("GEO_LATITUDE"), parse_decimal("GEO_LONGITUDE")
    return (
        silver_df.where(F.col("GEO_LATITUDE").isNotNull() | F.col("GEO_LONGITUDE").isNotNull())
        .select("BREWERY_ID", lat.alias("latitude"), lon.alias("longitude"))
        .withColumn("valid", valid_coordinates("latitude", "longitude"))
    )


def coordinate_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Parse coordinates and flag unreadable or out-of-range ones."""
    return coordinates(silver_from(spark, folder))


_DEC = "'^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$'"

COORDINATE_VALIDATION_SQL = with_silver(
    f"""SELECT BREWERY_ID, latitude, longitude,
  coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS valid
FROM (SELECT BREWERY_ID,
        CASE WHEN regexp_full_match(GEO_LATITUDE, {_DEC}) THEN CAST(GEO_LATITUDE AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(GEO_LONGITUDE, {_DEC}) THEN CAST(GEO_LONGITUDE AS DOUBLE) END AS longitude
      FROM silver WHERE GEO_LATITUDE IS NOT NULL OR GEO_LONGITUDE IS NOT NULL)"""
)


def conflicting_labels(labels: DataFrame) -> DataFrame:
    """Unordered listing pairs judged both true and false, with vote counts
    and the latest answer (ties to the larger judgement id)."""
    pairs = labels.where(F.col("same_listing").isNotNull()).select(
        F.least("left_id", "right_id").alias("left_id"),
        F.greatest("left_id", "right_id").alias("right_id"),
        "same_listing",
        "labeled_at",
        "pair_id",
    )
    return (
        pairs.groupBy("left_id", "right_id")
        .agg(
            F.count(F.lit(1)).alias("judgements"),
            F.count(F.when(F.col("same_listing"), 1)).alias("true_votes"),
            F.max_by("same_listing", F.struct("labeled_at", "pair_id")).alias("last_answer"),
        )
        .where((F.col("true_votes") > 0) & (F.col("true_votes") < F.col("judgements")))
    )


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pairs judged more than once with disagreeing answers."""
    return conflicting_labels(match_labels(spark, folder))


LABEL_CONFLICTS_SQL = """SELECT least(left_id, right_id) AS left_id, greatest(left_id, right_id) AS right_id,
  count(*) AS judgements, count(*) FILTER (WHERE same_listing) AS true_votes,
  arg_max(same_listing, (labeled_at, pair_id)) AS last_answer
FROM match_labels WHERE same_listing IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE same_listing) > 0 AND count(*) FILTER (WHERE NOT same_listing) > 0"""

BENCH_JOBS = ["duplicate_versions_by_id", "bronze_load_stats", "invalid_type_codes"]
