"""Alert detectors over ticks and bars."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.schemas import ALERT_COLUMNS

RATE = "decimal(38,8)"


def alert_id(*parts: Column | str) -> Column:
    """Deterministic UUID-shaped id from the alert's identifying fields, so a
    re-run or restart over the same input yields the same ids."""
    h = F.sha2(F.concat_ws("\u001f", *[(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def large_orders(ticks: DataFrame, threshold: float | int = 50000) -> DataFrame:
    """LARGE_ORDER / HIGH alert for each tick whose amount is strictly above ``threshold``."""
    return (ticks.filter(F.col("amount") > F.lit(threshold))
            .select(alert_id(F.lit("LARGE_ORDER"), F.col("symbol"), F.col("trade_id")).alias("alert_id"),
                    F.lit("LARGE_ORDER").alias("alert_type"), "symbol", "trade_id",
                    F.col("ts_ms").alias("timestamp"), F.lit("HIGH").alias("severity"),
                    "price", "quantity", "amount", F.lit(None).cast(RATE).alias("change_rate")))


def change_rate(low: Column, high: Column) -> Column:
    """(high − low) / low rounded half up to 8 decimals; null when low is not positive."""
    spread = (high - low).cast("decimal(20,8)")
    return F.when(low > 0, F.round(spread / low.cast("decimal(18,8)"), 8).cast(RATE))


def trailing_price_range(ticks: DataFrame, tie_order: Sequence[str], window_ms: int = 10_000,
                         chunk_ms: int = 60_000) -> DataFrame:
    """Min, max and count of prices over each tick's trailing frame.

    The frame of a tick at time t holds the same symbol's ticks with time in
    [t − window_ms, t] that come at or before it in (ts_ms, *tie_order).  It is
    the union of two window frames: a RANGE frame over strictly earlier times
    and a running frame over the ticks sharing time t.

    Skew: a symbol can carry a large share of all trades, so the windows are
    partitioned by (symbol, time chunk) rather than by symbol.  Each tick whose
    time lies within ``window_ms`` of the next chunk's start is copied into that
    chunk as context; since no frame reaches back further than ``window_ms``,
    every frame is complete inside its chunk and the result is exact.
    """
    if chunk_ms <= window_ms:
        raise ValueError("chunk_ms must exceed window_ms")
    chunk = F.floor(F.col("ts_ms") / F.lit(chunk_ms))
    near_end = F.pmod(F.col("ts_ms"), F.lit(chunk_ms)) >= chunk_ms - window_ms
    own = F.array(F.struct(chunk.alias("c"), F.lit(False).alias("x")))
    copies = F.when(near_end, F.array_union(own, F.array(F.struct((chunk + 1).alias("c"), F.lit(True).alias("x")))))
    # One branch: each tick is exploded into its own chunk and, near a chunk
    # end, a context copy for the next chunk.
    both = (ticks.withColumn("__p", F.explode(F.coalesce(copies, own)))
            .withColumn("__chunk", F.col("__p.c")).withColumn("__context", F.col("__p.x")).drop("__p"))
    earlier = (Window.partitionBy("symbol", "__chunk").orderBy("ts_ms")
               .rangeBetween(-window_ms, -1))
    same_time = (Window.partitionBy("symbol", "__chunk", "ts_ms").orderBy(*tie_order)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    p = F.col("price")
    framed = (both
              .withColumn("__e_min", F.min(p).over(earlier))
              .withColumn("__e_max", F.max(p).over(earlier))
              .withColumn("__e_n", F.count(p).over(earlier))
              .withColumn("__s_min", F.min(p).over(same_time))
              .withColumn("__s_max", F.max(p).over(same_time))
              .withColumn("__s_n", F.count(p).over(same_time))
              .filter(~F.col("__context")))
    return (framed
            .withColumn("frame_min", F.least("__e_min", "__s_min"))
            .withColumn("frame_max", F.greatest("__e_max", "__s_max"))
            .withColumn("frame_count", F.col("__e_n") + F.col("__s_n"))
            .drop("__chunk", "__context", "__e_min", "__e_max", "__e_n", "__s_min", "__s_max", "__s_n"))


def trade_alerts(ticks: DataFrame, tie_order: Sequence[str], large_threshold: int = 50000,
                 window_ms: int = 10_000, threshold: str = "0.02", chunk_ms: int = 60_000) -> DataFrame:
    """Large-order and flash-crash alerts from one pass over the ticks.

    The framed ticks carry every tick once, so both detectors read the same
    rows: each tick yields up to two alert rows via ``explode``.
    """
    framed = trailing_price_range(ticks, tie_order, window_ms, chunk_ms)
    rate = change_rate(F.col("frame_min"), F.col("frame_max"))
    crash = (F.col("frame_count") >= 2) & (rate > F.lit(threshold).cast(RATE))
    kinds = F.array(
        F.when(F.col("amount") > F.lit(large_threshold),
               F.struct(F.lit("LARGE_ORDER").alias("t"), F.lit("HIGH").alias("s"),
                        F.lit(None).cast(RATE).alias("r"))),
        F.when(crash, F.struct(F.lit("FLASH_CRASH").alias("t"), F.lit("CRITICAL").alias("s"), rate.alias("r"))))
    hits = (framed.withColumn("__k", F.explode(F.filter(kinds, lambda k: k.isNotNull())))
            .select(F.col("__k.t").alias("alert_type"), "symbol", "trade_id",
                    F.col("ts_ms").alias("timestamp"), F.col("__k.s").alias("severity"),
                    "price", "quantity", "amount", F.col("__k.r").alias("change_rate")))
    return hits


def flash_crashes(ticks: DataFrame, tie_order: Sequence[str], window_ms: int = 10_000,
                  threshold: str = "0.02", chunk_ms: int = 60_000) -> DataFrame:
    """FLASH_CRASH / CRITICAL alert for every tick whose trailing frame holds at
    least two ticks and whose rounded price range exceeds ``threshold``."""
    framed = trailing_price_range(ticks, tie_order, window_ms, chunk_ms)
    rate = change_rate(F.col("frame_min"), F.col("frame_max"))
    return (framed.withColumn("change_rate", rate)
            .filter((F.col("frame_count") >= 2) & (F.col("change_rate") > F.lit(threshold).cast(RATE)))
            .select(alert_id(F.lit("FLASH_CRASH"), F.col("symbol"), F.col("trade_id"), F.col("ts_ms")).alias("alert_id"),
                    F.lit("FLASH_CRASH").alias("alert_type"), "symbol", "trade_id",
                    F.col("ts_ms").alias("timestamp"), F.lit("CRITICAL").alias("severity"),
                    "price", "quantity", "amount", "change_rate")
            .select(*ALERT_COLUMNS))


def vwap_divergence(bars: DataFrame) -> DataFrame:
    """VWAP_BULLISH / HIGH for stored 1m bars whose OHLC mean is more than 0.05 %
    above their VWAP (compared exactly in decimals)."""
    mean = ((F.col("open_price") + F.col("close_price") + F.col("high_price") + F.col("low_price"))
            / F.lit(4)).cast("decimal(38,10)")
    threshold = F.col("vwap") * F.lit("1.0005").cast("decimal(5,4)")
    return (bars.withColumn("mean_price", mean)
            .filter(F.col("mean_price") > threshold)
            .select("symbol", "open_time", F.lit("VWAP_BULLISH").alias("alert_type"),
                    F.lit("HIGH").alias("severity"), F.unix_millis("open_time").alias("timestamp"),
                    "mean_price", "vwap", F.col("volume").alias("amount")))


COOLDOWN_COLUMNS = ["symbol", "open_time", "alert_type", "severity", "timestamp", "mean_price",
                    "vwap", "amount"]


def cooldown(alerts: DataFrame, gap_ms: int = 60_000) -> DataFrame:
    """Thin alerts per symbol: walking in time order, emit one when no alert was
    emitted yet or the last emitted is more than ``gap_ms`` earlier.

    Runs of alerts whose consecutive gaps are all at most ``gap_ms`` are cut into
    islands (window functions); the first of an island is always emitted.  In an
    island where every gap equals ``gap_ms`` exactly (consecutive 1-minute bars),
    emission alternates, so it is decided by position.  Only islands with
    irregular gaps are walked one by one, per island, in pandas.
    """
    t = F.col("timestamp")
    by_time = Window.partitionBy("symbol").orderBy("timestamp")
    gap = t - F.lag(t).over(by_time)
    staged = (alerts
              .withColumn("__start", F.when(gap.isNull() | (gap > gap_ms), 1).otherwise(0))
              .withColumn("__island", F.sum("__start").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("__irregular", F.when(gap.isNotNull() & (gap <= gap_ms) & (gap != gap_ms), 1).otherwise(0)))
    island = Window.partitionBy("symbol", "__island")
    staged = (staged
              .withColumn("__pos", F.row_number().over(island.orderBy("timestamp")))
              .withColumn("__any_irregular", F.max("__irregular").over(island)))
    regular = (staged.filter(F.col("__any_irregular") == 0)
               .filter(F.pmod(F.col("__pos") - 1, F.lit(2)) == 0)
               .select(*COOLDOWN_COLUMNS))
    schema = staged.select(*COOLDOWN_COLUMNS).schema

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp")
        keep, last = [], None
        for ts in pdf["timestamp"].tolist():
            ok = last is None or ts - last > gap_ms
            keep.append(ok)
            if ok:
                last = ts
        return pdf[keep][COOLDOWN_COLUMNS]

    irregular = (staged.filter(F.col("__any_irregular") == 1)
                 .select(*COOLDOWN_COLUMNS, "__island")
                 .groupBy("symbol", "__island").applyInPandas(
                     lambda pdf: walk(pdf.drop(columns="__island")), schema=schema))
    return regular.unionByName(irregular)
