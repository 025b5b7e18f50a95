"""Batch jobs.

A job is a function ``job(spark, data)`` that returns a DataFrame; ``data`` specifies the source
locations (see :mod:`pharmaloom.catalogue.inputs`). Jobs that also write tables, logs or models take
``out_dir``, which defaults to a new scratch directory.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL queries used by the tests.
"""
