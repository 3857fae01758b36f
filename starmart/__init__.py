"""starmart: a Spark-native loader and modeller for a sales star-schema warehouse.

The package replicates tables through a CSV landing zone, upserts the sales
fact by key, keeps type-2 history for dimensions, builds star-schema marts and
analytics over them, and checks the warehouse for duplicates, nulls, orphans
and stale sources.  All heavy work is expressed with DataFrame / SQL / Structured
Streaming operations so Catalyst plans it and the cluster runs it.

Layout:
  sources/    readers and writers: raw tables, lossless CSV, landing zone, JDBC, seed
  functions/  column-level helpers: timestamps, text normalisation, paths, JSON payloads
  operators/  DataFrame -> DataFrame transforms: views, upsert, history, marts, checks, analytics
  plans/      runnable jobs that read tables from a folder and compose the operators
  streaming/  Structured Streaming jobs over arriving files and rows
"""

__version__ = "0.1.0"
