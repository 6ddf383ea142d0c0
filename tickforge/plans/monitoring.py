"""Monitoring jobs: ingest rate, reject counts, delivery latency, lost trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions.epoch import floor_ms
from tickforge.plans.ticks import dedup_ticks, normalize_trade_messages, rejected_trade_messages
from tickforge.sources.tables import read_table


def minute_of(ts: str) -> F.Column:
    return F.timestamp_millis(floor_ms(F.unix_millis(ts), 60_000))


def ingest_rate_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per 10-second arrival bucket and the rate per second (all messages)."""
    raw = read_table(spark, data_dir, "trade_messages")
    bucket = F.timestamp_millis(floor_ms(F.unix_millis("received_at"), 10_000))
    return (raw.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("rate", F.col("messages") / F.lit(10.0)))


def errors_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per arrival minute and reason."""
    rejects = rejected_trade_messages(spark, data_dir)
    return (rejects.groupBy(minute_of("received_at").alias("minute_start"), "reason")
            .agg(F.count(F.lit(1)).alias("rejects")))


def latency_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per arrival minute: approximate p50/p95/p99 and exact max delivery latency
    (arrival ms − trade ms) of valid ticks.  Approximate percentiles are
    mergeable sketches, so the aggregation stays partial before the shuffle."""
    ticks = normalize_trade_messages(spark, data_dir)
    latency = F.unix_millis("received_at") - F.col("ts_ms")
    q = F.percentile_approx(F.col("__lat"), [0.5, 0.95, 0.99], accuracy)
    return (ticks.withColumn("__lat", latency)
            .groupBy(minute_of("received_at").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("ticks"), q.alias("__q"), F.max("__lat").alias("max_ms"))
            .select("minute_start", "ticks", F.col("__q")[0].alias("p50_ms"),
                    F.col("__q")[1].alias("p95_ms"), F.col("__q")[2].alias("p99_ms"), "max_ms"))


ID_BLOCK = 1_000_000


def missing_trade_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of trade numbers that never reached the clean ticks, per symbol, with the trades around them."""
    listed = read_table(spark, data_dir, "symbol_list").select("symbol", F.lit(True).alias("listed")).distinct()
    return (number_gaps(dedup_ticks(spark, data_dir)).join(listed, "symbol", "left")
            .withColumn("listed", F.coalesce("listed", F.lit(False))))


def number_gaps(ticks: DataFrame, block: int = ID_BLOCK) -> DataFrame:
    """Gaps between neighbouring trade numbers of a symbol; ids that are no numbers don't count.

    Neighbours are compared inside blocks of numbers, so a busy symbol spreads over
    many tasks, and across blocks by the first and last number of each.
    """
    number = F.when(F.col("trade_id").rlike(r"\A[0-9]+\z"), F.col("trade_id").try_cast("bigint"))
    # Of trades that share a number ("7" and "07"), the first arrival gives the time.
    trades = (ticks.select("symbol", number.alias("number"), "event_time", "received_at", "msg_id").where("number is not null")
              .groupBy("symbol", "number").agg(F.min_by("event_time", F.struct("received_at", "msg_id")).alias("time"))
              .select("symbol", F.floor(F.col("number") / F.lit(block)).alias("block"), F.struct("number", "time").alias("here")))
    blocks = trades.groupBy("symbol", "block").agg(F.min("here").alias("here"), F.max("here").alias("last"))
    pairs = trades.select("symbol", "here", F.lag("here").over(
        Window.partitionBy("symbol", "block").orderBy("here")).alias("before"))
    pairs = pairs.unionByName(blocks.select("symbol", "here", F.lag("last").over(
        Window.partitionBy("symbol").orderBy("block")).alias("before")))
    first, last = F.col("before.number") + 1, F.col("here.number") - 1
    return pairs.where(F.col("before").isNotNull()).where(first <= last).select(
        "symbol", first.alias("first_missing"), last.alias("last_missing"), (last - first + 1).alias("missing"),
        F.col("before.time").alias("before_time"), F.col("here.time").alias("after_time"))
