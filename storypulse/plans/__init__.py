"""Predefined queries over a directory of tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Each ``*_sql`` module holds
DuckDB SQL reference implementations of the matching module's queries, and the tests compare the two.
"""
