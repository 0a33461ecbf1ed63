"""Predefined queries over a folder of input tables.

Every query takes ``(spark, tables)``, where ``tables`` is the folder that contains
``violations.parquet`` and the other input tables, and returns a DataFrame. A query that runs a write
job uses a new folder under ``spark.checkpoint.dir`` and returns the job's output.

The ``*_SQL`` constant next to a query is its reference implementation in DuckDB SQL, written for
clarity rather than scale. The tests compare each query's result against it.
"""
