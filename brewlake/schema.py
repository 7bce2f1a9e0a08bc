"""Schemas and column rules of the brewery listing layers.

The values in this module are the data model: the 16 source fields a listing
record carries, the placeholders put in for missing values, which columns are
title-cased or only trimmed, and how raw names map to the silver names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 fields of a listing record, in the order the listings API declares them.
SOURCE_COLUMNS = [
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
]

AUDIT_COLUMNS = ["DT_CREATED", "DT_UPDATED"]

SOURCE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS])

BRONZE_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields + [T.StructField(c, T.TimestampType(), True) for c in AUDIT_COLUMNS]
)

# Placeholder labels for missing values, applied after '' has become NULL.
DEFAULTS = {
    "name": "Unknown Brewery",
    "city": "Unknown City",
    "state": "Unknown State",
    "country": "Unknown Country",
    "address_1": "Unknown Address",
    "address_2": "Unknown Address",
    "address_3": "Unknown Address",
}

# Columns that are stripped of spaces and title-cased.
TITLE_CASE_COLUMNS = ["name", "city", "state", "country", "brewery_type"]

# Columns that are only stripped of spaces; case is kept.
TRIM_COLUMNS = ["address_1", "address_2", "address_3", "postal_code"]

# Raw name -> silver name, in silver's column order.
SILVER_RENAMES = {
    "id": "BREWERY_ID",
    "name": "BREWERY_NAME",
    "brewery_type": "TYPE_OF_BREWERY",
    "address_1": "ADDRESS_LINE_1",
    "address_2": "ADDRESS_LINE_2",
    "address_3": "ADDRESS_LINE_3",
    "city": "CITY_NAME",
    "state_province": "STATE_PROVINCE",
    "postal_code": "POSTAL_CODE",
    "country": "COUNTRY_NAME",
    "longitude": "GEO_LONGITUDE",
    "latitude": "GEO_LATITUDE",
    "phone": "CONTACT_PHONE",
    "website_url": "WEBSITE",
    "state": "STATE_NAME",
    "street": "STREET_NAME",
}

SILVER_COLUMNS = list(SILVER_RENAMES.values())

SILVER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in SILVER_COLUMNS]
    + [T.StructField(c, T.TimestampType(), True) for c in AUDIT_COLUMNS]
)

# Silver is laid out on storage by country, then state or province.
SILVER_PARTITION_COLUMNS = ["COUNTRY_NAME", "STATE_PROVINCE"]

# Silver names of the defaulted columns, with their placeholder, in silver order.
SILVER_DEFAULTS = {SILVER_RENAMES[c]: DEFAULTS[c] for c in SOURCE_COLUMNS if c in DEFAULTS}

# Silver names of every column that cleaning strips, in silver order.
SILVER_STRIPPED_COLUMNS = [
    SILVER_RENAMES[c] for c in SOURCE_COLUMNS if c in TITLE_CASE_COLUMNS or c in TRIM_COLUMNS
]

# The literal a cleaned brewery type carries when the listing has closed.
CLOSED_TYPE = "Closed"

GOLD_BY_TYPE_AND_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("TYPE_OF_BREWERY", T.StringType(), True),
        T.StructField("CITY_NAME", T.StringType(), True),
        T.StructField("STATE_PROVINCE", T.StringType(), True),
        T.StructField("COUNTRY_NAME", T.StringType(), True),
        T.StructField("QUANTITY_OF_BREWERIES", T.LongType(), False),
    ]
)

GOLD_CLOSED_BY_COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("COUNTRY_NAME", T.StringType(), True),
        T.StructField("CLOSED_BREWERIES", T.LongType(), False),
        T.StructField("TOTAL_BREWERIES", T.LongType(), False),
        T.StructField("PERCENTAGE_CLOSED", T.DoubleType(), True),
    ]
)

GOLD_INTERNET_PRESENCE_SCHEMA = T.StructType(
    [
        T.StructField("TYPE_OF_BREWERY", T.StringType(), True),
        T.StructField("TOTAL_BREWERIES", T.LongType(), False),
        T.StructField("QUANTITY_OF_BREWERIES_PRESENT_IN_INTERNET", T.LongType(), False),
        T.StructField("PERCENTAGE_PRESENT_IN_INTERNET", T.DoubleType(), True),
    ]
)

# Raw landing table as delivered by the daily loads: bronze plus the landing file.
RAW_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [T.StructField("ingest_file_name", T.StringType(), True)])

# Recorded responses of paginated fetch runs.
PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("per_page", T.IntegerType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("request_url", T.StringType(), True),
    ]
)
