"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

The input tables are defined in `tillhouse.sources.datasets`. Queries that write tables use a new
store in the shared checkpoint directory. Where a query can be expressed in SQL, `sql/<name>.sql`
defines the expected result that the tests compare it against.
"""
