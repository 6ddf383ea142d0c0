"""Archive-tick jobs: bars, VWAP and reports over the stored tick archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.epoch import DAY_MS, INTERVAL_MS, check_minutes, floor_ms, interval_label, utc_date
from tickforge.operators.bars import (archive_tick_order, finish_bars, multi_width_bars,
                                      ohlcv_bars, partial_bars, vwap_expr)
from tickforge.sources.tables import read_table

LARGE_ORDER_THRESHOLD = 50000


def archive_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the tick archive (whole write batches stored twice count
    once) with epoch-ms time and traded amount.

    Ticks are shuffled once, by symbol and minute: repeats meet there, and bars built
    on top shrink to one row per minute before any further shuffle."""
    return (read_table(spark, data_dir, "tick_archive")
            .withColumn("ts_ms", F.unix_millis("timestamp"))
            .withColumn("__minute", floor_ms(F.col("ts_ms"), INTERVAL_MS["1m"]))
            .repartition("symbol", "__minute").distinct().drop("__minute")
            .withColumn("amount", F.col("price") * F.col("quantity")))


def bars_from_archive(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    ticks = archive_ticks(spark, data_dir)
    width = INTERVAL_MS[label]
    return ohlcv_bars(ticks, width, label, archive_tick_order(ticks))


def bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV + VWAP bars per symbol from the tick archive."""
    return bars_from_archive(spark, data_dir, "1m")


def bars_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute bars from the tick archive."""
    return bars_from_archive(spark, data_dir, "5m")


def bars_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-minute bars from the tick archive."""
    return bars_from_archive(spark, data_dir, "15m")


def bars_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars from the tick archive."""
    return bars_from_archive(spark, data_dir, "1h")


def bars_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily (UTC) bars from the tick archive."""
    return bars_from_archive(spark, data_dir, "1d")


def bars_n_minutes(spark: SparkSession, data_dir: str, minutes: int = 240) -> DataFrame:
    """Bars of any whole number of minutes (1..1440), labelled 'Nm' or 'Nh'."""
    check_minutes(minutes)
    ticks = archive_ticks(spark, data_dir)
    return ohlcv_bars(ticks, minutes * 60_000, interval_label(minutes), archive_tick_order(ticks))


def bars_first_wins_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars where, among ticks at the latest time, the first sets close.

    Built from mergeable min/max aggregates only, so the result does not depend
    on how the input is split.
    """
    ticks = archive_ticks(spark, data_dir)
    parts = partial_bars(ticks, INTERVAL_MS["1m"], archive_tick_order(ticks), first_wins_close=True)
    return parts.select("symbol", F.timestamp_millis("bucket_ms").alias("open_time"),
                        F.col("first.v").alias("open"), "high", "low",
                        F.col("last.v").alias("close"), "volume")


def multi_interval_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """1m, 5m and 1h bars from one read of the archive, as one table.

    Write each interval to its own table with ``write.partitionBy("interval")``.
    """
    ticks = archive_ticks(spark, data_dir)
    widths = [(label, INTERVAL_MS[label]) for label in ("1m", "5m", "1h")]
    return multi_width_bars(ticks, widths, archive_tick_order(ticks))


def standard_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """1m, 5m, 1h and 1d bars from one read of the archive (one table)."""
    ticks = archive_ticks(spark, data_dir)
    widths = [(label, INTERVAL_MS[label]) for label in ("1m", "5m", "1h", "1d")]
    return multi_width_bars(ticks, widths, archive_tick_order(ticks))


def vwap_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period volume, turnover and VWAP per symbol over the archive."""
    ticks = archive_ticks(spark, data_dir)
    agg = (ticks.groupBy("symbol")
           .agg(F.sum("quantity").cast("decimal(38,8)").alias("total_volume"),
                F.sum("amount").cast("decimal(38,16)").alias("turnover"),
                F.count(F.lit(1)).alias("ticks")))
    return (agg.filter(F.col("total_volume") > 0)
            .select("symbol", "total_volume", "turnover",
                    vwap_expr(F.col("turnover"), F.col("total_volume"), F.lit(None)).alias("vwap"),
                    "ticks"))


def daily_symbol_report(spark: SparkSession, data_dir: str,
                        threshold: int = LARGE_ORDER_THRESHOLD) -> DataFrame:
    """Daily bar per symbol plus the day's large-order count and largest amount,
    all from one aggregation."""
    ticks = archive_ticks(spark, data_dir)
    extra = [F.sum((F.col("amount") > threshold).cast("long")).alias("large_orders"),
             F.max("amount").alias("max_amount")]
    parts = partial_bars(ticks, DAY_MS, archive_tick_order(ticks), extra=extra)
    bars = finish_bars(parts, DAY_MS, "1d", keep=["large_orders", "max_amount"])
    return bars.select("symbol", utc_date(F.unix_millis("open_time")).alias("day"), "open", "high", "low",
                       "close", "volume", "vwap", "trade_count", "large_orders", "max_amount")
