"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

The directory contains the tables defined in ``kilocast.sources.inputs``. Queries that write data use a temporary
warehouse; to persist results, call the jobs in ``kilocast.plans`` and ``kilocast.streaming`` with your own warehouse.

Most modules have a companion ``_sql`` module with equivalent DuckDB SQL, used as the reference in tests.
"""
