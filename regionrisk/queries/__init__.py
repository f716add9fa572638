"""Query entry points for every library result, each taking a Spark session and the raw data directory.

Queries that write output accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a result can be expressed in SQL, ``NAME.sql`` next to the query is an independent reference implementation in
DuckDB's dialect. The tests compare the two; see ``statements``.
"""
