"""Predefined jobs over a directory of Parquet tables. Each is a function that takes ``(spark, data_dir)``.

Jobs use the settings in `recordlake.queries.inputs` and write any output to a new temporary directory.
For custom settings or persistent output, call the underlying functions in `recordlake.plans`.

Each module has a companion ``*_sql`` module with the equivalent DuckDB SQL, as constants named after
the queries. The tests check that both implementations return the same results.
"""
