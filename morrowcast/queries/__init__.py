"""Predefined jobs and reports on a retailer's demand, meter and model tables.

Each query takes a Spark session and the directory containing the tables, and returns a DataFrame.
Jobs write their output to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
provide equivalent queries in plain DuckDB SQL, and the tests compare the two implementations' results.
"""
