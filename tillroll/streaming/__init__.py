"""Structured Streaming versions of the cleaning, feature and monitoring jobs.

Invoice lines land as Parquet files in a landing folder; each job reads that
folder as a stream, keeps exact state (seen lines, per-key aggregates) in Spark's
state store, and writes results with per-batch idempotent writes, so a stop and
restart from the checkpoint neither loses nor repeats a line.
"""
