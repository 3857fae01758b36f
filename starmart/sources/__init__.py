"""Readers and writers: raw tables, lossless CSV, the landing zone, JDBC and the seed."""
