"""Whole jobs. Each takes a session and the folder holding the tables
(``<name>.parquet`` per table) and returns its result as a DataFrame; jobs
that maintain tables also write them under the shared folder named by
``spark.checkpoint.dir``.

SQL constants beside a job state the same result for DuckDB over the same
tables, registered as views under their names; the tests compare the two.
"""
