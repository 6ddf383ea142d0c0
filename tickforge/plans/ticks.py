"""Ingest jobs: raw messages to valid ticks, rejects and the deduplicated tick set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.jsontext import json_bool, json_integer, json_object, json_string
from tickforge.operators.dedup import first_arrivals
from tickforge.sources.messages import rejected_messages, valid_ticks
from tickforge.sources.tables import read_table, spread


def normalize_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid raw trade message as a typed tick; repeated messages stay."""
    return valid_ticks(spread(read_table(spark, data_dir, "trade_messages"), "msg_id"))


def rejected_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that is not a valid trade, with the first failed rule."""
    return rejected_messages(spread(read_table(spark, data_dir, "trade_messages"), "msg_id"))


def dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean tick set: first arrival per (symbol, trade_id)."""
    return first_arrivals(normalize_trade_messages(spark, data_dir))


def tick_message_value(ticks: DataFrame) -> DataFrame:
    """Tick-topic message text: compact JSON keyed by symbol, prices as 8-decimal strings."""
    value = json_object(
        ("symbol", json_string(F.col("symbol"))),
        ("price", json_string(F.col("price").cast("string"))),
        ("quantity", json_string(F.col("quantity").cast("string"))),
        ("timestamp", json_integer(F.col("ts_ms"))),
        ("trade_id", json_string(F.col("trade_id"))),
        ("is_buyer_maker", json_bool(F.col("is_buyer_maker"))))
    return ticks.select("msg_id", F.col("symbol").alias("key"), value.alias("value"))


def publish_ticks_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid tick as a (key=symbol, JSON value) message for the tick topic."""
    return tick_message_value(normalize_trade_messages(spark, data_dir))


def encode_avro_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid tick as a binary Avro container message for the tick topic, keyed by symbol."""
    from tickforge.sources.avro import encode_tick_containers
    return encode_tick_containers(normalize_trade_messages(spark, data_dir))


def unlisted_symbol_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated trades whose symbol is not a trading symbol of the symbol list.

    One row per such symbol: whether it is listed at all, its status when it
    is, the number of trades and the first and last trade time.  Ticks are
    aggregated per symbol before the join, so only one row per symbol meets the
    symbol list.
    """
    per_symbol = (dedup_ticks(spark, data_dir).groupBy("symbol")
                  .agg(F.count(F.lit(1)).alias("ticks"), F.min("ts_ms").alias("first_ms"),
                       F.max("ts_ms").alias("last_ms")))
    joined = per_symbol.join(read_table(spark, data_dir, "symbol_list").select("symbol", "status"), "symbol", "left")
    return (joined.filter(F.col("status").isNull() | (F.col("status") != "TRADING"))
            .select("symbol", F.col("status").isNotNull().alias("listed"), "status", "ticks",
                    F.timestamp_millis("first_ms").alias("first_trade"),
                    F.timestamp_millis("last_ms").alias("last_trade")))
