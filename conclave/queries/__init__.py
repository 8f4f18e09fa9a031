"""Ready-to-run queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

They also serve as usage examples for the library. Where a result can be expressed in plain SQL, the corresponding
``_sql`` module provides a DuckDB reference query, and the tests compare the two.
"""
