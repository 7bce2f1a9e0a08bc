"""Fill in what listings lack: values that an earlier load still had, and
coordinates from the listings around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.geo import parse_decimal, valid_coordinates
from brewlake.functions.text import strip_spaces
from brewlake.plans.reports import silver_from
from brewlake.plans.sql_common import newest_rows_sql, with_silver
from brewlake.schema import SOURCE_COLUMNS
from brewlake.session import stored_once
from brewlake.sources.folder import raw_listings

VALUE_COLUMNS = [c for c in SOURCE_COLUMNS if c != "id"]


def _filled(c: str) -> Column:
    return F.coalesce(strip_spaces(c) != "", F.lit(False))


def _age() -> list[Column]:
    return [F.col("DT_CREATED").isNull().alias("undated"), (-F.unix_micros("DT_CREATED")).alias("age")]


def last_value(c: str) -> Column:
    """Aggregate: a column's newest value that isn't blank, in the field ``value``
    of a struct. The least of several such structs is the newest of them all."""
    return F.min(F.when(_filled(c), F.struct(*_age(), F.col(c).alias("value"))))


def newest_values(raw: DataFrame) -> DataFrame:
    """One row per id: each source column's newest value that isn't blank, and
    ``restored_fields``, how many of them the newest row lacks.

    Every column is a minimum over (stamp, value) and the newest row one over
    (stamp, other columns), all merged before the shuffle, so an id with very
    many rows sends a few per task."""
    row = _age()
    for i, c in enumerate(c for c in raw.columns if c not in ("id", "DT_CREATED")):
        row += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    filled = F.struct(*[_filled(c).alias(c) for c in VALUE_COLUMNS]).alias("filled")
    best = raw.where("id != ''").groupBy("id").agg(
        *[last_value(c).alias(c) for c in VALUE_COLUMNS],
        F.min(F.struct(*row, filled)).alias("newest"),
    )
    restored = [(F.col(c).isNotNull() & ~F.col(f"newest.filled.{c}")).cast("int") for c in VALUE_COLUMNS]
    return best.select(
        "id", *[F.col(f"{c}.value").alias(c) for c in VALUE_COLUMNS], sum(restored[1:], restored[0]).alias("restored_fields")
    )


def restore_lost_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listings with each field's last known value."""
    return newest_values(raw_listings(spark, folder))


_FILLED_SQL = "trim({0}, ' ') <> ''"
_NEWEST_VALUES_SQL = ",\n  ".join(
    f"first({c} ORDER BY DT_CREATED DESC NULLS LAST, {c}) FILTER (WHERE {_FILLED_SQL.format(c)}) AS {c}" for c in VALUE_COLUMNS
)
_RESTORED_SQL = " + ".join(
    f"CAST(v.{c} IS NOT NULL AND NOT coalesce({_FILLED_SQL.format('n.' + c)}, false) AS INTEGER)" for c in VALUE_COLUMNS
)

RESTORE_LOST_VALUES_SQL = f"""WITH kept AS (
  SELECT id, {_NEWEST_VALUES_SQL}
  FROM brewery_raw WHERE id <> '' GROUP BY id
)
SELECT v.*, {_RESTORED_SQL} AS restored_fields
FROM kept v JOIN ({newest_rows_sql()}) n ON n.id = v.id"""


# From the nearest surroundings to the widest.
LEVELS = {
    "postal": ["COUNTRY_NAME", "POSTAL_CODE"],
    "city": ["COUNTRY_NAME", "STATE_NAME", "CITY_NAME"],
    "state": ["COUNTRY_NAME", "STATE_NAME"],
}
UNKNOWN_PLACES = ["", "Unknown City", "Unknown State", "Unknown Country"]


def estimated_coordinates(silver_df: DataFrame) -> DataFrame:
    """Every listing without valid coordinates, with the centre of the located
    listings on the first of the :data:`LEVELS` that has any.

    Places are added up as unit vectors, so a centre across the 180th meridian
    comes out right. Only one row per place takes part in the joins."""
    places = sorted({c for keys in LEVELS.values() for c in keys})
    lat, lon = parse_decimal("GEO_LATITUDE"), parse_decimal("GEO_LONGITUDE")
    listings = silver_df.where("BREWERY_ID is not null").select(
        "BREWERY_ID", *places, F.when(valid_coordinates(lat, lon), F.struct(F.radians(lat).alias("lat"), F.radians(lon).alias("lon"))).alias("at")
    )
    listings = stored_once(listings, "coordinates")
    located = listings.where("at is not null")
    x, y = F.cos("at.lat") * F.cos("at.lon"), F.cos("at.lat") * F.sin("at.lon")
    out = listings.where("at is null").drop("at")
    for level, keys in LEVELS.items():
        known = located
        for c in keys:
            known = known.where(F.col(c).isNotNull() & ~F.col(c).isin(UNKNOWN_PLACES))
        sums = known.groupBy(*keys).agg(
            F.count("*").alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(F.sin("at.lat")).alias("z")
        )
        out = out.join(sums.select(*keys, F.struct(F.lit(level).alias("basis"), "n", "x", "y", "z").alias(level)), keys, "left")
    centre = F.coalesce(*LEVELS)
    return out.select("BREWERY_ID", centre.alias("c")).select(
        "BREWERY_ID",
        "c.basis",
        F.coalesce("c.n", F.lit(0)).cast("long").alias("neighbours"),
        # To less than a millimetre, so that the order of the sums doesn't show.
        F.round(F.degrees(F.atan2("c.z", F.hypot("c.x", "c.y"))), 9).alias("latitude"),
        F.round(F.degrees(F.atan2("c.y", "c.x")), 9).alias("longitude"),
    )


def estimate_missing_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated places of the clean listings without usable coordinates."""
    return estimated_coordinates(silver_from(spark, folder))


_DECIMAL_SQL = "'^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$'"
_UNKNOWN_SQL = ", ".join(f"'{p}'" for p in UNKNOWN_PLACES)


def _centres_sql(level: str) -> str:
    keys = LEVELS[level]
    known = " AND ".join(f"{c} NOT IN ({_UNKNOWN_SQL})" for c in keys)
    return f"""{level} AS (SELECT {", ".join(keys)}, count(*) AS n, sum(cos(lat) * cos(lon)) AS x, sum(cos(lat) * sin(lon)) AS y,
  sum(sin(lat)) AS z FROM located WHERE valid AND {known} GROUP BY ALL)"""


def _first_level_sql(column: str) -> str:
    return "CASE " + " ".join(f"WHEN {level}.n > 0 THEN {column.format(level)}" for level in LEVELS) + " END"


ESTIMATE_MISSING_COORDINATES_SQL = with_silver(
    f"""SELECT BREWERY_ID, basis, coalesce(n, 0) AS neighbours,
  round(degrees(atan2(z, sqrt(x * x + y * y))), 9) AS latitude, round(degrees(atan2(y, x)), 9) AS longitude
FROM (
  WITH numbers AS (SELECT *,
    CASE WHEN regexp_full_match(GEO_LATITUDE, {_DECIMAL_SQL}) THEN CAST(GEO_LATITUDE AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(GEO_LONGITUDE, {_DECIMAL_SQL}) THEN CAST(GEO_LONGITUDE AS DOUBLE) END AS longitude
    FROM silver WHERE BREWERY_ID IS NOT NULL),
  located AS (SELECT *, radians(latitude) AS lat, radians(longitude) AS lon,
    coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS valid FROM numbers),
  {", ".join(_centres_sql(level) for level in LEVELS)}
  SELECT l.BREWERY_ID, {", ".join(f"{_first_level_sql('{}.' + c)} AS {c}" for c in "nxyz")},
    {_first_level_sql("'{}'")} AS basis
  FROM located l {" ".join(f"LEFT JOIN {level} USING ({', '.join(keys)})" for level, keys in LEVELS.items())}
  WHERE NOT l.valid)"""
)
