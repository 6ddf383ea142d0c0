"""tickforge: market-data analytics for trade ticks on Apache Spark.

The package turns raw exchange trade messages into validated, deduplicated
ticks, builds OHLCV bars with VWAP at any whole-minute interval, raises trading
alerts, keeps a day-partitioned tick archive and an upserted bar store, and
answers history, latest-value and paging queries.  Every job is a Spark
DataFrame plan, in batch and (where the job is live) in Structured Streaming.

Layout:
  sources/    readers for stored tables, raw messages and CSV lines
  functions/  column expressions (decimal text, epoch time, JSON text, display)
  operators/  reusable DataFrame operators (dedup, bars, detectors, store merge)
  plans/      named jobs that read tables and compose operators
  sinks/      writers: archive, bar store upsert, latest-value tables, topics
  streaming/  Structured Streaming jobs over message streams
"""

__version__ = "0.1.0"
