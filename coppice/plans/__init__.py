"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write tables also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The companion ``<module>_sql`` modules define exact expected results in DuckDB SQL for tests.
"""
