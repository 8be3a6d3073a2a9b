"""Predefined queries over e-commerce tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables use a new warehouse under ``spark.checkpoint.dir``. Each module has a companion
``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
