"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

Queries that write tables also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A ``.sql`` file next to a query contains the equivalent DuckDB SQL.
"""
