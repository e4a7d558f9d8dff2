"""Runnable jobs. Each takes a Spark session and a directory of input tables, and returns its result.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Job parameters are passed as ``options``. The ``*_sql`` modules contain
DuckDB reference queries, which the tests compare against the job results.
"""
