"""Predefined queries over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

Queries that run a job write to a new scratch store in the session's shared folder, so the input
folder is never modified. The ``*_sql`` modules provide equivalent DuckDB SQL queries for the tests.
"""
