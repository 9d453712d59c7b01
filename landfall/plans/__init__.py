"""Ready-to-run jobs over a folder of operational tables.

Each plan takes ``(spark, data_dir)``, runs a job on tables from :mod:`landfall.sources.tables`
and returns a DataFrame. Any output is written to new folders under ``spark.checkpoint.dir``.

A ``*_SQL`` constant after a plan is its DuckDB reference query, which assumes a UTC session with
the tables as views. It is written for clarity rather than scale, and the tests compare the results.
"""
