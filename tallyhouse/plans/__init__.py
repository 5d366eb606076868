"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``. If a query can
be expressed in SQL, an adjacent ``<QUERY>_SQL`` constant holds the DuckDB reference query that
the tests compare its results against.
"""
