"""Named queries. Each takes a SparkSession, a data directory and keyword parameters, and returns a DataFrame.

Queries that write output accept ``store_dir``. If it is omitted, they create a store in the session's shared directory.

Each module has a ``<module>_sql`` counterpart that computes the same results in DuckDB SQL over the raw tables. The SQL
favours readability over scalability, and the tests compare every query against its reference statement.
"""
