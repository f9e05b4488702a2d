"""Ready-to-run jobs, with one package per subject area.

A module's ``__all__`` lists its jobs. A job takes ``(spark, source_dir)`` and returns a DataFrame.
Jobs that write tables also accept a warehouse ``location``, which defaults to a new directory under
``spark.checkpoint.dir``. Each package's ``sql`` module provides equivalent DuckDB queries that the
tests use as a reference.
"""
