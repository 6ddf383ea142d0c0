"""Alert jobs: detectors over ticks, and views over the stored alert history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.display import age_text, amount_text
from tickforge.functions.epoch import floor_ms
from tickforge.functions.jsontext import json_decimal, json_integer, json_object, json_string
from tickforge.operators.alerts import alert_id, flash_crashes, large_orders, trade_alerts
from tickforge.operators.dedup import first_per_key
from tickforge.operators.latest import top_n_per_key
from tickforge.plans.archive import LARGE_ORDER_THRESHOLD, archive_ticks
from tickforge.plans.ticks import dedup_ticks
from tickforge.schemas import ALERT_COLUMNS, ALERTS
from tickforge.sinks.versions import read_committed
from tickforge.sources.tables import read_table

ALERT_TYPES = ("LARGE_ORDER", "FLASH_CRASH", "VWAP_BULLISH")


def large_order_alerts(spark: SparkSession, data_dir: str,
                       threshold: int = LARGE_ORDER_THRESHOLD) -> DataFrame:
    """HIGH alert for every deduplicated trade with amount strictly above the threshold."""
    return large_orders(dedup_ticks(spark, data_dir), threshold).drop("change_rate")


def flash_crash_alerts(spark: SparkSession, data_dir: str, window_ms: int = 10_000,
                       threshold: str = "0.02") -> DataFrame:
    """CRITICAL alert on each deduplicated trade whose trailing 10 s price range
    (ordered by trade time, then arrival) exceeds 2 %."""
    return flash_crashes(dedup_ticks(spark, data_dir), ["received_at", "msg_id"], window_ms, threshold)


def archive_alert_backfill(spark: SparkSession, data_dir: str,
                           threshold: int = LARGE_ORDER_THRESHOLD) -> DataFrame:
    """Both trade detectors re-run over the whole tick archive, for past days,
    from one pass over the distinct archive ticks."""
    ticks = archive_ticks(spark, data_dir).withColumn("__len", F.length("trade_id"))
    hits = trade_alerts(ticks, ["__len", "trade_id", "price", "quantity", "is_buyer_maker"], threshold)
    # Exact repeats are gone, but a trade id can repeat with other values; one
    # row per (type, symbol, trade id, time), the first by price and quantity.
    return first_per_key(hits, ["alert_type", "symbol", "trade_id", "timestamp"],
                         ["price", "quantity", "amount"])


def backfill_alert_history(spark: SparkSession, data_dir: str, history_path: str) -> None:
    """Adds the alerts of the tick archive that the alert history at ``history_path`` lacks.

    Ids follow from the trade, as in the live job, so neither its alerts nor those
    of an earlier or stopped run are added again.
    """
    ids = F.when(F.col("alert_type") == "LARGE_ORDER", alert_id("alert_type", "symbol", "trade_id")).otherwise(
        alert_id("alert_type", "symbol", "trade_id", "timestamp"))
    found = archive_alert_backfill(spark, data_dir).withColumn("alert_id", ids).select(*ALERT_COLUMNS)
    known = read_committed(spark, history_path, ALERTS).select("alert_id")
    found.join(known, "alert_id", "left_anti").select(*ALERT_COLUMNS).write.mode("append").parquet(history_path)


def alert_feed(spark: SparkSession, data_dir: str, alert_type: str = "LARGE_ORDER",
               as_of_ms: int = 1_794_441_600_000, limit: int = 100, zone: str = "UTC") -> DataFrame:
    """Newest stored alerts of one type (all types for ''), with display text; times of day are those of ``zone``."""
    alerts = read_table(spark, data_dir, "alert_history")
    if alert_type:
        alerts = alerts.filter(F.col("alert_type") == alert_type)
    top = alerts.orderBy(F.col("timestamp").desc(), F.col("alert_id")).limit(limit)
    ranked = top_n_per_key(top.withColumn("__all", F.lit(1)), ["__all"],
                           [F.col("timestamp").desc(), F.col("alert_id")], limit, rank_col="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "alert_id", "alert_type", "symbol",
                         "timestamp", "severity", "amount",
                         amount_text(F.col("amount")).alias("amount_text"),
                         age_text(F.col("timestamp"), as_of_ms, zone).alias("age_text"))


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """Most recent alert per symbol (ties to the greatest alert id), hot-store keyed."""
    latest = top_n_per_key(alerts, ["symbol"], [F.col("timestamp").desc(), F.col("alert_id").desc()], 1)
    return latest.select("symbol", F.concat(F.lit("alert:"), F.col("symbol"), F.lit(":latest")).alias("store_key"),
                         "alert_id", "alert_type", "timestamp", "severity", "price", "quantity", "amount")


def latest_alert_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent stored alert of every symbol."""
    return latest_alerts(read_table(spark, data_dir, "alert_history"))


def alerts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts per UTC minute and type, replays included."""
    alerts = read_table(spark, data_dir, "alert_history")
    return (alerts.groupBy(F.timestamp_millis(floor_ms(F.col("timestamp"), 60_000)).alias("minute_start"),
                           "alert_type")
            .agg(F.count(F.lit(1)).alias("alerts")))


def alert_json() -> Column:
    """Alert object of the alerts topic (alert columns in scope)."""
    return json_object(
        ("alertId", json_string(F.col("alert_id"))),
        ("alertType", json_string(F.col("alert_type"))),
        ("symbol", json_string(F.col("symbol"))),
        ("timestamp", json_integer(F.col("timestamp"))),
        ("severity", json_string(F.col("severity"))),
        ("price", json_decimal(F.col("price"))),
        ("quantity", json_decimal(F.col("quantity"))),
        ("amount", json_decimal(F.col("amount"))))


def alert_envelope() -> Column:
    """Push envelope of an alert (alert columns in scope)."""
    return json_object(("type", F.lit('"alert"')), ("symbol", json_string(F.col("symbol"))), ("data", alert_json()))


def publish_alert_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored alert as a JSON message for the 'alerts' topic (no key)."""
    alerts = read_table(spark, data_dir, "alert_history")
    return alerts.select("alert_id", F.lit("alerts").alias("topic"), alert_json().alias("value"))


def push_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push envelopes with the latest alert of each dashboard symbol."""
    return live_alert_messages(read_table(spark, data_dir, "alert_history"), read_table(spark, data_dir, "symbol_list"))


def live_alert_messages(alerts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Push envelopes of the latest of ``alerts`` for each pushed symbol."""
    pushed = symbols.filter(F.col("push_enabled")).select("symbol").distinct()
    latest = top_n_per_key(alerts.join(pushed, "symbol", "left_semi"), ["symbol"], [F.col("timestamp").desc(), F.col("alert_id").desc()], 1)
    return latest.select("symbol", "alert_id", alert_envelope().alias("message"))
