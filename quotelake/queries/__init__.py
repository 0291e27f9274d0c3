"""Predefined queries: each job and report as a function of a SparkSession and a data directory.

Queries that write data use a scratch lake on the cluster's shared storage, then read the output
back and return it. Where a query can be expressed in SQL, the adjacent `<QUERY>_SQL` constant is
a DuckDB reference implementation, written for clarity rather than scale. The tests compare each
query's result with its reference.
"""
