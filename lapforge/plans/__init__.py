"""Batch jobs, organized by subject area.

In each package, ``queries`` binds the jobs to a directory of input tables, and ``sql`` defines equivalent
DuckDB queries for the tests. The other modules take and return DataFrames.
"""
