"""Column expressions for cleaning listing text.

All are built from Spark built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Strip U+0020 at both ends; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def title_case(c: Column | str) -> Column:
    """Strip U+0020 at both ends, then upper-case the first character and each
    character after a U+0020 and lower-case all others (``USA`` -> ``Usa``,
    ``winston-salem`` -> ``Winston-salem``)."""
    return F.initcap(F.trim(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """'' becomes NULL; a value of only spaces is kept."""
    c = _col(c)
    return F.when(F.length(c) > 0, c)


def clean_label(c: Column | str, default: str | None = None) -> Column:
    """The silver rule for one title-cased field: '' to NULL, NULL to the
    default (if any), then strip and title-case."""
    c = blank_to_null(c)
    if default is not None:
        c = F.coalesce(c, F.lit(default))
    return title_case(c)


def clean_country(c: Column | str) -> Column:
    """A raw country as silver names it, with a value that cleaning leaves ''
    (only spaces) read as NULL, the way a stored partition value reads back."""
    return F.nullif(clean_label(c, "Unknown Country"), F.lit(""))


def digits_only(c: Column | str) -> Column:
    """Keep the characters 0-9 only."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def load_date(file_name: Column | str) -> Column:
    """Arrival day of a raw row: the date after ``load_date=`` in its landing
    file path, NULL where the path names none."""
    return F.regexp_extract(_col(file_name), r"load_date=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")


def split_keys(keys: str | list[str] | tuple[str, ...]) -> list[str]:
    """A business key given as ``'id , country'`` or as a list of names."""
    if isinstance(keys, str):
        parts = keys.split(",")
    else:
        parts = list(keys)
    names = [p.strip() for p in parts]
    if not names or any(not n for n in names):
        raise ValueError(f"empty key name in {keys!r}")
    return names
