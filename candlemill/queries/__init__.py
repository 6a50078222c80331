"""Predefined queries over a dataset folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries run the library's operators and jobs with the dates defined in ``snapshot``. Jobs that write data use a new
folder under ``spark.checkpoint.dir`` and return their output; the input dataset is never modified.

Queries that can be expressed in plain SQL have an equivalent DuckDB statement named ``<NAME>_SQL``, and the
tests check that both produce the same result.
"""
