"""Replay of the dashboard push over the message log: what was sent, and from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions.epoch import MINUTE_MS
from tickforge.operators.alerts import large_orders
from tickforge.operators.arrival_state import arrival_flash_crash, flash_alert_rows
from tickforge.operators.bars import rollup_expanded
from tickforge.operators.dedup import first_arrivals
from tickforge.operators.expiry import pushes, with_end
from tickforge.operators.watermark import with_arrival_watermark
from tickforge.plans.alerts import alert_envelope
from tickforge.plans.live import WATERMARK_DELAY_MS, live_partials, store_layout, with_lateness
from tickforge.plans.store import bar_envelope
from tickforge.plans.ticks import normalize_trade_messages
from tickforge.session import stored
from tickforge.sources.tables import read_table

COLUMNS = ["type", "symbol", "interval", "stored_at", "alert_type", "entry_time", "first_push", "last_push", "pushes",
           "message"]


def closing_times(ticks: DataFrame, ends: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """``ends`` (minute) with ``stored_ms``: the arrival of the first tick ``delay_ms`` past that minute, if one came.

    ``ticks`` are all valid ones with ``max_before``.  Only those that take the
    greatest trade time into a new minute can close a window, so the search runs
    over one row per minute.
    """
    reached, before = (F.floor((F.col(name) - F.lit(delay_ms)) / F.lit(MINUTE_MS)) for name in ("ts_ms", "max_before"))
    steps = ticks.where(F.col("max_before").isNull() | (reached > before)).groupBy(reached.alias("minute")).agg(
        F.min(F.unix_millis("received_at")).alias("arrival_ms"))
    wanted = ends.select("minute").distinct().withColumn("wanted", F.lit(True))
    # From the last minute back, so that the running minimum takes each row once.
    from_here = Window.orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, 0)
    return steps.join(wanted, "minute", "full").select(
        "minute", "wanted", F.min("arrival_ms").over(from_here).alias("stored_ms")).where("wanted and stored_ms is not null").drop("wanted")


def sent_bars(watched: DataFrame, ticks: DataFrame) -> DataFrame:
    """Pushes of the live bars of the ``watched`` first arrivals; ``ticks`` tell when each window closed."""
    bars = stored(rollup_expanded(live_partials(with_lateness(watched, WATERMARK_DELAY_MS))).withColumn(
        "minute", F.floor((F.unix_millis("close_time") + 1) / F.lit(MINUTE_MS))), "replayed_bars")
    entries = with_end(bars.join(closing_times(ticks, bars), "minute"), ["symbol", "interval"], [F.desc("open_time")])
    sent = pushes(entries)
    times = sent.select("symbol", "interval", "open_time", "stored_at", "first_push", "last_push", "pushes")
    return store_layout(sent).join(times, ["symbol", "interval", "open_time"]).select(
        "*", F.lit("kline").alias("type"), F.lit(None).cast("string").alias("alert_type"), F.col("open_time").alias("entry_time"),
        bar_envelope().alias("message")).select(*COLUMNS)


def sent_alerts(watched: DataFrame) -> DataFrame:
    """Pushes of the alerts that the ``watched`` first arrivals raise, each stored when its trade arrived."""
    raised = large_orders(watched).unionByName(flash_alert_rows(arrival_flash_crash(watched, None)))
    arrivals = watched.select("symbol", "trade_id", "msg_id", F.unix_millis("received_at").alias("stored_ms"))
    entries = with_end(raised.join(arrivals, ["symbol", "trade_id"]), ["symbol"], [F.desc("msg_id"), F.asc("alert_type")])
    return pushes(entries).select(
        "*", F.lit("alert").alias("type"), F.lit("").alias("interval"), F.timestamp_millis("timestamp").alias("entry_time"),
        alert_envelope().alias("message")).select(*COLUMNS)


def dashboard_push_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar and alert that the once-a-second push sent for the dashboard symbols.

    A bar is stored when its window closes, an alert when its trade arrives.  The
    store keeps the latest bar per symbol and interval and the latest alert per
    symbol, for a minute at most; each whole second sends what is there.
    """
    columns = ["msg_id", "received_at", "symbol", "price", "quantity", "ts_ms", "trade_id", "is_buyer_maker", "amount"]
    typed = stored(normalize_trade_messages(spark, data_dir).select(*columns), "typed_ticks")
    ticks = stored(with_arrival_watermark(typed), "watermarked_ticks")
    pushed = read_table(spark, data_dir, "symbol_list").where("push_enabled").select("symbol").distinct()
    watched = stored(first_arrivals(ticks.join(pushed, "symbol", "left_semi")), "watched_ticks")
    return sent_bars(watched, ticks).unionByName(sent_alerts(watched))
