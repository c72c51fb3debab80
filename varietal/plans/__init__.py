"""Workloads, organized as one package per domain.

In each package, ``queries`` contains the entry points, which take a SparkSession and a directory
of Parquet tables, and ``sql`` contains the equivalent DuckDB reference queries used by the tests.
"""
