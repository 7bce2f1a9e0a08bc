"""Jobs. Each job function takes ``(spark, folder)`` (a folder of input
tables) and returns a DataFrame; ``*_SQL`` constants beside them state the
same results in DuckDB SQL for the tests.

Modules: ``layers`` (bronze, silver, gold and the stored refresh),
``refresh``, ``ingest``, ``clean``, ``reports``, ``quality``, ``history``,
``incremental``, ``approx``, ``geo``, ``entities``, ``matching``."""
