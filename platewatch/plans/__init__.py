"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write output use a scratch warehouse under the cluster's shared directory, so they never
modify their input. To work with a persistent warehouse, call the functions in `platewatch.jobs`.

Each query module has a companion `*_sql` module with DuckDB reference implementations of the queries that
can be expressed in SQL. The tests compare the results of the two.
"""
