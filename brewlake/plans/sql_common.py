"""DuckDB SQL for the clean layer, shared by the reference SQL of the jobs.

The jobs run on Spark; this SQL states the same results independently over
the input tables registered as views under their names (``brewery_raw``,
``brewery_pages``, ``type_codes``, ``match_labels``), and the tests compare
the two. DuckDB has no ``initcap``, and its one-argument ``trim`` also strips
no-break spaces, so both are spelled out here.
"""

from __future__ import annotations

from brewlake.schema import SOURCE_COLUMNS

# The stamp the repeatable runs of the jobs use for DT_CREATED and DT_UPDATED.
RUN_AT_SQL = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"


def title_case_sql(expr: str) -> str:
    """Strip U+0020, then upper-case each word's first character and
    lower-case the rest, words being separated by U+0020 only."""
    return (
        f"array_to_string(list_transform(string_split(trim({expr}, ' '), ' '), "
        f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"
    )


def strip_sql(expr: str) -> str:
    return f"trim({expr}, ' ')"


def newest_order_sql(keys: list[str], columns: list[str]) -> str:
    """ORDER BY of the newest-row rule: latest DT_CREATED, NULL last, then
    every other column ascending, NULL last."""
    rest = [c for c in columns if c not in keys and c != "DT_CREATED"]
    parts = ["DT_CREATED DESC NULLS LAST"] + [f'"{c}" ASC NULLS LAST' for c in rest]
    return ", ".join(parts)


RAW_COLUMNS = SOURCE_COLUMNS + ["DT_CREATED", "DT_UPDATED", "ingest_file_name"]


def newest_rows_sql(source: str = "brewery_raw", keys: tuple[str, ...] = ("id",)) -> str:
    """The raw rows that win the newest-row rule per key."""
    part = ", ".join(f'"{k}"' for k in keys)
    return (
        f"SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY {part} "
        f"ORDER BY {newest_order_sql(list(keys), RAW_COLUMNS)}) AS __rn FROM {source}) WHERE __rn = 1"
    )


def silver_select_sql(source: str, at_sql: str = RUN_AT_SQL, blank_country_as_null: bool = True) -> str:
    """Clean-layer columns computed from deduplicated raw rows in ``source``."""

    def n(c: str) -> str:
        return f"nullif({c}, '')"

    def tc(c: str, default: str | None = None) -> str:
        e = n(c) if default is None else f"coalesce({n(c)}, '{default}')"
        return title_case_sql(e)

    def st(c: str, default: str | None = None) -> str:
        e = n(c) if default is None else f"coalesce({n(c)}, '{default}')"
        return strip_sql(e)

    country = tc("country", "Unknown Country")
    if blank_country_as_null:
        country = f"nullif({country}, '')"
    return f"""SELECT
  {n('id')} AS BREWERY_ID,
  {tc('name', 'Unknown Brewery')} AS BREWERY_NAME,
  {tc('brewery_type')} AS TYPE_OF_BREWERY,
  {st('address_1', 'Unknown Address')} AS ADDRESS_LINE_1,
  {st('address_2', 'Unknown Address')} AS ADDRESS_LINE_2,
  {st('address_3', 'Unknown Address')} AS ADDRESS_LINE_3,
  {tc('city', 'Unknown City')} AS CITY_NAME,
  {n('state_province')} AS STATE_PROVINCE,
  {st('postal_code')} AS POSTAL_CODE,
  {country} AS COUNTRY_NAME,
  {n('longitude')} AS GEO_LONGITUDE,
  {n('latitude')} AS GEO_LATITUDE,
  {n('phone')} AS CONTACT_PHONE,
  {n('website_url')} AS WEBSITE,
  {tc('state', 'Unknown State')} AS STATE_NAME,
  {n('street')} AS STREET_NAME,
  {at_sql} AS DT_CREATED,
  {at_sql} AS DT_UPDATED
FROM {source}"""


def silver_sql(raw: str = "brewery_raw", at_sql: str = RUN_AT_SQL) -> str:
    """The whole clean layer from a raw table or subquery."""
    return silver_select_sql(f"({newest_rows_sql(raw)})", at_sql)


# The clean layer over the whole raw table, with the repeatable run stamp.
SILVER_SQL = silver_sql()


def with_silver(body: str) -> str:
    """``body`` with ``silver`` defined as a CTE."""
    return f"WITH silver AS (\n{SILVER_SQL}\n)\n{body}"
