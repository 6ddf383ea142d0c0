"""Chart indicators against a plain walk over each series, and history by wall-clock time."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickforge.operators.indicators import chart_indicators
from tickforge.plans.charts import chart_history_local, instant_of, technical_indicators
from tickforge.plans.store import kline_store_current


def walked(closes):
    """(sma_20, ema_12, ema_26, macd, rsi_14) of each bar, one after the other."""
    out, short, long, rises, falls, rise, fall = [], None, None, [], [], None, None
    for i, close in enumerate(closes):
        short = close if i == 0 else short + (close - short) * 2 / 13
        long = close if i == 0 else long + (close - long) * 2 / 27
        if i:
            up, down = max(close - closes[i - 1], 0), max(closes[i - 1] - close, 0)
            if i <= 14:
                rises.append(up)
                falls.append(down)
                if i == 14:
                    rise, fall = sum(rises) / 14, sum(falls) / 14
            else:
                rise, fall = (13 * rise + up) / 14, (13 * fall + down) / 14
        mean = sum(closes[i - 19:i + 1]) / 20 if i >= 19 else None
        strength = 100 * rise / (rise + fall) if i >= 14 and rise + fall else None
        out.append((mean, short, long, short - long, strength))
    return out


def assert_walked(rows):
    series = {}
    for row in rows:
        series.setdefault((row["symbol"], row["interval"]), []).append(row)
    for found in series.values():
        found.sort(key=lambda row: row["open_time"])
        for row, expected in zip(found, walked([float(row["close_price"]) for row in found])):
            for name, value in zip(("sma_20", "ema_12", "ema_26", "macd", "rsi_14"), expected):
                if value is None:
                    assert row[name] is None, (name, row)
                else:
                    assert math.isclose(row[name], value, rel_tol=1e-9, abs_tol=1e-9 * float(row["close_price"])), (name, row, value)


@pytest.mark.parametrize("part_bars", [1, 7, 1024])
def test_indicators_are_the_same_for_any_cut(spark, part_bars):
    # Prices made up for the test: a series with gaps, one that never moves, and a single bar.
    minutes = [i * 3 if i % 11 else i * 3 + 1 for i in range(70)]
    rows = [("A", "1m", minute * 60, Decimal(100 + (minute * 37) % 19)) for minute in minutes]
    rows += [("FLAT", "1h", hour * 3600, Decimal(5)) for hour in range(30)] + [("ONE", "1d", 0, Decimal(7))]
    bars = spark.createDataFrame(rows, "symbol string, interval string, s long, close_price decimal(18,8)").select(
        "symbol", "interval", F.timestamp_seconds("s").alias("open_time"), "close_price")
    found = chart_indicators(bars, part_bars).collect()
    assert len(found) == len(rows)
    assert_walked(found)


def test_indicators_of_stored_bars(spark, sf001):
    found = technical_indicators(spark, sf001).collect()
    assert len(found) == kline_store_current(spark, sf001).count()
    assert_walked(found)


def test_wall_clock_times_that_occur_twice_or_never():
    zone = "America/New_York"
    assert instant_of("2026-11-01 01:30", zone).astimezone(timezone.utc) == datetime(2026, 11, 1, 5, 30, tzinfo=timezone.utc)
    assert instant_of("2026-03-08 02:30", zone).astimezone(timezone.utc) == datetime(2026, 3, 8, 7, 30, tzinfo=timezone.utc)


def test_history_is_cut_and_written_in_the_zone(spark, sf001):
    from zoneinfo import ZoneInfo
    zone = ZoneInfo("America/New_York")
    low, high = (datetime(2026, 11, 1, 5, 30, tzinfo=timezone.utc).timestamp(), datetime(2026, 11, 11, 5, tzinfo=timezone.utc).timestamp())
    current = kline_store_current(spark, sf001).where("interval = '1m'").select(
        "symbol", F.unix_seconds("open_time").alias("s")).collect()
    expected = sorted((row["symbol"], row["s"], datetime.fromtimestamp(row["s"], zone).strftime("%d/%m/%Y, %H:%M:%S (Local)"))
                      for row in current if low <= row["s"] <= high)
    found = chart_history_local(spark, sf001)
    assert sorted(map(tuple, found.select("symbol", F.unix_seconds("open_time"), "time_text").collect())) == expected
    assert expected
    utc = chart_history_local(spark, sf001, zone="UTC").select("time_text").first()
    assert utc["time_text"].endswith(" (UTC)")
