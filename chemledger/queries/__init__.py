"""Predefined queries over a directory of campaign tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data do so in a
new directory under ``spark.checkpoint.dir`` and return the written rows. Queries that can be
expressed in SQL are paired with an equivalent DuckDB statement, which the tests use as a reference.
"""
