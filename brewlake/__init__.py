"""brewlake: layered (bronze, silver, gold) batch and streaming analytics of a
brewery listings directory, written as composable Spark DataFrame operators.

Layers
------
* bronze  - raw listing records exactly as the paginated listings API serves
  them, plus two load stamps.
* silver  - one row per listing id (newest version), blanks nulled, defaults
  filled, text trimmed and title-cased, columns renamed; stored partitioned by
  country and state or province.
* gold    - small reports over silver (counts by type and location, closed share
  by country, online presence by type, ...), stored for SQL dashboards.

Every function takes and returns DataFrames (or writes them) so that Catalyst
sees one declarative plan; nothing is collected to the driver.
"""

__all__ = ["schema"]
