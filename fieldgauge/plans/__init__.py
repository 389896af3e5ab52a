"""Named queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory has DuckDB equivalents of most queries as an independent check.
"""
