"""Structured Streaming jobs over arriving files and rows.

Every job runs with a checkpoint folder, so a stop and restart resumes where
it left off, and with ``trigger(availableNow=True)`` by default, so a run
processes what has arrived and then stops.  Aggregates whose whole result is
rewritten each micro-batch are written as new table versions (idempotent per
batch); append-only results use Spark's file sink (exactly once).
"""
