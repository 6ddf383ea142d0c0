"""Epoch-millisecond time expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Interval labels the stores use and their widths in milliseconds.
INTERVAL_MS = {"1m": MINUTE_MS, "5m": 5 * MINUTE_MS, "15m": 15 * MINUTE_MS,
               "1h": HOUR_MS, "1d": DAY_MS}


def interval_label(minutes: int) -> str:
    """Label of an N-minute interval: 'Nh' for whole hours, else 'Nm'."""
    check_minutes(minutes)
    return f"{minutes // 60}h" if minutes % 60 == 0 else f"{minutes}m"


def check_minutes(minutes: int) -> int:
    """Validate a bar width in whole minutes (1 to 1440)."""
    if isinstance(minutes, bool) or not isinstance(minutes, int) or not 1 <= minutes <= 1440:
        raise ValueError(f"bar width must be a whole number of minutes in [1, 1440], got {minutes!r}")
    return minutes


def floor_ms(ms: Column, width_ms: int) -> Column:
    """Floor epoch ms to an epoch-aligned multiple of ``width_ms``."""
    return ms - F.pmod(ms, F.lit(width_ms))


def utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch ms."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def iso_utc_millis(ms: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and 'Z', e.g. 2026-11-02T00:01:00.000Z."""
    day_ms = F.pmod(ms, F.lit(DAY_MS))
    return F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        utc_date(ms).cast("string"),
        (day_ms / HOUR_MS).cast("int"),
        (F.pmod(day_ms, F.lit(HOUR_MS)) / MINUTE_MS).cast("int"),
        (F.pmod(day_ms, F.lit(MINUTE_MS)) / 1000).cast("int"),
        F.pmod(day_ms, F.lit(1000)).cast("int"))


def hhmm_utc(ms: Column) -> Column:
    """UTC wall-clock time of epoch ms as HH:mm."""
    day_ms = F.pmod(ms, F.lit(DAY_MS))
    return F.format_string("%02d:%02d", (day_ms / HOUR_MS).cast("int"),
                           (F.pmod(day_ms, F.lit(HOUR_MS)) / MINUTE_MS).cast("int"))
