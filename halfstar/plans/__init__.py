"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the tables declared in :mod:`halfstar.sources.tables`. Queries that write data
also take an ``output`` directory, which defaults to a new one under the shared directory. Each
module has a ``_sql`` counterpart with reference implementations in plain DuckDB SQL for the tests.
"""
