"""Runnable jobs: each reads the raw tables of a folder and composes the operators.

Every job function takes ``(spark, tables_dir)`` plus keyword parameters
with documented defaults and returns a DataFrame.  Jobs that write keep their
tables in a fresh folder below ``spark.checkpoint.dir`` (see
``starmart.storage``) unless a store is passed in.
"""
