"""Predefined queries that run the library on a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain the equivalent DuckDB SQL.
"""
