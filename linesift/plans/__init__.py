"""Analyses of the loaded tables.

Each analysis is a DataFrame transformation, followed by a named query that takes a SparkSession
and a data directory and loads its inputs. The `sql` directory has equivalent plain SQL queries.
"""
