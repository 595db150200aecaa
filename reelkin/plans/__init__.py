"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Each module has a
companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
