"""Runnable jobs.

Command-line jobs take paths: ``extract``, ``transform``, ``models``, ``register`` and
``report``.  The ``reports``, ``checks``, ``lakes``, ``landing`` and ``pipelines``
modules hold jobs over a folder of Parquet tables, each a function of
``(spark, tables_dir)`` returning a DataFrame.
"""
