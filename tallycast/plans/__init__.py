"""Predefined queries over a folder of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write use a new workspace in the cluster's shared folder. The ``*_sql`` modules hold independent
reference implementations in DuckDB SQL, and the tests compare the results of the two.
"""
