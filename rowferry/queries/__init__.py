"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

Queries that write data use a fresh temporary warehouse and return the results read back from it.
Each module has a companion ``*_sql`` module with the equivalent DuckDB SQL, used by the tests.
"""
