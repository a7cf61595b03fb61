"""Predefined queries over a directory of recorded dispatch tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new directory
under ``spark.checkpoint.dir``, never to ``data_dir``. The ``*_sql`` modules define equivalent
DuckDB reference queries, which the tests compare with the Spark results.
"""
