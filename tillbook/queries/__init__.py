"""Predefined queries over a directory of sales extracts (see `tillbook.sources.datasets`).

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables use their own
scratch warehouse. Where a query has a DuckDB SQL equivalent, it follows the query as a constant of
the same name with an `_SQL` suffix, and the tests compare the two results.
"""
