"""Predefined queries over a directory of the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Those that write tables also take
``output``, which defaults to a new directory under ``spark.checkpoint.dir``. Each query module has a
matching ``*_sql`` module with equivalent DuckDB SQL, used as a reference in the tests.
"""
