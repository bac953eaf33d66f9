"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)``, passes the tables to a library job and returns a DataFrame.
Streaming jobs replay the tables in several micro-batches and write to a scratch folder. Where a result
can be specified exactly, the ``*_SQL`` constant next to the query gives the equivalent DuckDB SQL.
"""
