"""Scalar Column helpers (text cleaning, report measures, coordinates)."""
from brewlake.functions.time import utc_date, utc_month_start
from brewlake.functions.text import (
    blank_to_null,
    clean_country,
    clean_label,
    digits_only,
    load_date,
    split_keys,
    strip_spaces,
    title_case,
)

__all__ = [
    "blank_to_null",
    "clean_country",
    "clean_label",
    "digits_only",
    "load_date",
    "split_keys",
    "strip_spaces",
    "title_case",
    "utc_date",
    "utc_month_start",
]
