"""Named queries: operators and jobs applied to the tables in ``sources.tables`` with fixed parameters.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new path in
the shared directory. The ``*_sql`` modules provide equivalent DuckDB SQL as reference implementations for tests.
"""
