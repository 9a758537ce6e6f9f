"""Predefined analyses of a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the Parquet tables ``user_records``, ``user_feed``, ``user_legacy``,
``user_nested`` and ``catalog_entries``. Analyses that also write files accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries. The tests
compare the results of the two.
"""
