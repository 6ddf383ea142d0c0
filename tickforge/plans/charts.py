"""Chart jobs: indicators for every stored bar, and history for dates of a chosen time zone."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.decimals import widen
from tickforge.functions.display import zone_time_text
from tickforge.operators.indicators import chart_indicators
from tickforge.operators.latest import current_versions
from tickforge.plans.store import STORE_BAR_COLUMNS, kline_store_current
from tickforge.sources.tables import read_table


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages, their difference and relative strength for every current stored bar."""
    return chart_indicators(kline_store_current(spark, data_dir))


def instant_of(wall_time: str, zone: str) -> datetime:
    """The instant of a wall-clock time in ``zone``.

    A time that occurs twice, when clocks go back, is the earlier one; a time
    that is skipped is read with the offset from before the change.
    """
    return datetime.fromisoformat(wall_time).replace(tzinfo=ZoneInfo(zone), fold=0)


def chart_history_local(spark: SparkSession, data_dir: str, interval: str = "1m", zone: str = "America/New_York",
                        start: str = "2026-11-01 01:30", end: str = "2026-11-11 00:00") -> DataFrame:
    """Current bars of all symbols from ``start`` to ``end``, both wall-clock times in ``zone``, with times written there."""
    low, high = (F.timestamp_millis(F.lit(int(instant_of(text, zone).timestamp() * 1000))) for text in (start, end))
    # Interval and time are part of a bar's key, so older versions can be left out of the scan with them.
    bars = current_versions(read_table(spark, data_dir, "kline_store").where(
        (F.col("interval") == interval) & F.col("open_time").between(low, high)))
    return bars.withColumn("volume", widen(F.col("volume"))).select(
        "symbol", "open_time", zone_time_text(F.col("open_time"), zone).alias("time_text"), *STORE_BAR_COLUMNS[1:])
