"""Structured Streaming jobs that keep results current as rows arrive.

All of them read a folder of Parquet files as a stream with a declared
schema, keep their progress and per-key state in a checkpoint folder (so a
stopped job resumes where it was, without loss or double counting), and run
with ``trigger(availableNow=True)`` by default: process everything that has
landed, then stop.  None uses a watermark, because late events still count
for all-time totals; the state is one entry per key (event id, pair, user,
offer), kept in RocksDB when the session uses the default settings.
"""
