"""Live-bar semantics over the message log, computed as batch jobs.

The live job reads messages in arrival order and keeps a global watermark: the
greatest trade time among valid ticks that arrived earlier, minus 5 seconds.  A
deduplicated tick is dropped from an interval's bars when its window has ended
at or before that watermark.  These jobs compute the same outcome over the whole
log at once: which ticks the live bars drop, the bars they produce, and the
replay bars with nothing dropped for backfill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.epoch import INTERVAL_MS, floor_ms
from tickforge.operators.bars import (arrival_tick_order, expand_widths, multi_width_bars, partial_bars,
                                      rollup_expanded)
from tickforge.operators.dedup import first_arrivals
from tickforge.operators.watermark import with_arrival_watermark
from tickforge.plans.ticks import dedup_ticks, normalize_trade_messages
from tickforge.schemas import TICK_COLUMNS
from tickforge.session import run_dir, stored
from tickforge.sinks.bar_store import upsert_bars

LIVE_WIDTHS = (("1m", INTERVAL_MS["1m"]), ("5m", INTERVAL_MS["5m"]), ("1h", INTERVAL_MS["1h"]))
WATERMARK_DELAY_MS = 5000
LATENESS_COLUMNS = ("msg_id", "received_at", "symbol", "trade_id", "ts_ms")


def window_end(ts_ms: Column, width_ms: int) -> Column:
    return floor_ms(ts_ms, width_ms) + F.lit(width_ms)


def watermarked_ticks(spark: SparkSession, data_dir: str, delay_ms: int = WATERMARK_DELAY_MS,
                      columns: Sequence[str] = TICK_COLUMNS) -> DataFrame:
    """Deduplicated ticks with ``watermark_ms`` (null for the first arrival) and,
    per live interval, whether the live bars drop the tick as late."""
    # The watermark reads its input in two branches (rows and chunk maxima);
    # the needed columns, stored once, keep the JSON parse to one pass.
    typed = stored(normalize_trade_messages(spark, data_dir).select(*columns), "typed_ticks")
    return with_lateness(first_arrivals(with_arrival_watermark(typed)), delay_ms)


def with_lateness(ticks: DataFrame, delay_ms: int) -> DataFrame:
    """Adds ``watermark_ms`` and one late flag per live interval to ticks with ``max_before``."""
    ticks = ticks.withColumn("watermark_ms", F.col("max_before") - F.lit(delay_ms))
    for label, width in LIVE_WIDTHS:
        late = F.coalesce(window_end(F.col("ts_ms"), width) <= F.col("watermark_ms"), F.lit(False))
        ticks = ticks.withColumn(f"late_{label}", late)
    return ticks


def late_tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated ticks too late for their one-minute bar, with watermark and delay."""
    return late_ticks(watermarked_ticks(spark, data_dir, columns=LATENESS_COLUMNS))


def late_ticks(ticks: DataFrame) -> DataFrame:
    """The late ones among ticks with lateness, as rows of the late-tick table."""
    return (ticks.filter(F.col("late_1m"))
            .select("msg_id", "symbol", "trade_id", "ts_ms", "watermark_ms",
                    (F.col("max_before") - F.col("ts_ms")).alias("delay_ms")))


def late_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live interval and arrival minute, the number of ticks dropped as late."""
    ticks = watermarked_ticks(spark, data_dir, columns=LATENESS_COLUMNS)
    flags = F.array(*[F.struct(F.lit(label).alias("interval"), F.col(f"late_{label}").alias("late"))
                      for label, _ in LIVE_WIDTHS])
    minute = F.timestamp_millis(floor_ms(F.unix_millis("received_at"), 60_000))
    return (ticks.filter(F.col("late_1m"))  # late for any interval implies late for 1m
            .select(minute.alias("minute_start"), F.explode(flags).alias("f"))
            .filter(F.col("f.late"))
            .groupBy(F.col("f.interval").alias("interval"), "minute_start")
            .agg(F.count(F.lit(1)).alias("dropped")))


def live_market_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars the live job ends with: 1m, 5m and 1h, late ticks left out."""
    return rollup_expanded(live_partials(watermarked_ticks(spark, data_dir)))


def live_partials(ticks: DataFrame) -> DataFrame:
    """Partial 1m, 5m and 1h bars of ticks with lateness, late ones left out.

    Lateness only grows as the window shrinks (late for 1h ⇒ late for 5m ⇒ late
    for 1m), so ticks fall into four classes.  One aggregation builds 1m partial
    bars per class; each is copied to the widths that keep it (1m: class 0,
    5m: classes 0–1, 1h: classes 0–2).  The ticks are read and aggregated once.
    """
    klass = (F.col("late_1m").cast("int") + F.col("late_5m").cast("int") + F.col("late_1h").cast("int"))
    kept = ticks.withColumn("__class", klass).filter(F.col("__class") < 3)
    order = arrival_tick_order(kept)
    parts = partial_bars(kept.withColumn("symbol", F.struct("symbol", "__class")), INTERVAL_MS["1m"], order)
    parts = parts.withColumn("__class", F.col("symbol.__class")).withColumn("symbol", F.col("symbol.symbol"))
    expanded = expand_widths(parts, LIVE_WIDTHS)
    max_class = F.when(F.col("interval") == "1m", 0).when(F.col("interval") == "5m", 1).otherwise(2)
    return expanded.filter(F.col("__class") <= max_class).drop("__class")


def replay_bars_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """1m, 5m and 1h bars from every deduplicated tick, late ones included (backfill)."""
    ticks = dedup_ticks(spark, data_dir)
    return multi_width_bars(ticks, LIVE_WIDTHS, arrival_tick_order(ticks))


def live_bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full bars that lost late ticks live; they are put over the live bars in a bar store by key.

    ``action`` tells whether the live job had the bar at all, ``late_ticks`` how
    many ticks it missed.
    """
    ticks = stored(watermarked_ticks(spark, data_dir), "watermarked_ticks")
    live = stored(rollup_expanded(live_partials(ticks)), "live_bars")
    full = multi_width_bars(ticks, LIVE_WIDTHS, arrival_tick_order(ticks))
    corrections = stored(bar_corrections(live, full), "bar_corrections")
    store_path = f"{run_dir(spark, 'corrected_bars')}/bars"
    upsert_bars(store_layout(live), store_path)
    upsert_bars(store_layout(corrections), store_path)
    return corrections


def bar_corrections(live: DataFrame, full: DataFrame) -> DataFrame:
    """Rows of ``full`` that ``live`` lacks or has with fewer trades."""
    key = ["symbol", "interval", "open_time"]
    joined = full.join(live.select(*key, F.col("trade_count").alias("__live")), key, "left")
    missing = F.col("trade_count") - F.coalesce("__live", F.lit(0))
    return joined.where(F.col("__live").isNull() | (missing > 0)).select(
        *full.columns, F.when(F.col("__live").isNull(), "insert").otherwise("update").alias("action"), missing.alias("late_ticks"))


def store_layout(bars: DataFrame) -> DataFrame:
    """Computed bars with the column names of the bar store."""
    return bars.select("symbol", "interval", "open_time", F.col("open").alias("open_price"), F.col("high").alias("high_price"),
                       F.col("low").alias("low_price"), F.col("close").alias("close_price"), "volume", "vwap", "trade_count")


def replay_into_store(spark: SparkSession, data_dir: str, store_path: str) -> None:
    """Backfill: upsert the replayed 1m/5m/1h bars into the bar table at ``store_path``."""
    upsert_bars(store_layout(replay_bars_from_messages(spark, data_dir)), store_path)
