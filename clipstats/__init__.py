"""clipstats: video engagement analytics on Spark.

The library turns captured video-API responses into daily snapshot records,
lands them as immutable gzip JSON, loads them into an append-only raw table,
stages and deduplicates the snapshots, turns cumulative counters into daily
increases and engagement rates, and maintains a star schema (channel and video
dimensions plus a daily performance fact) incrementally.  Reports, data tests
and streaming ingestion sit on top of the same DataFrame operators.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"
