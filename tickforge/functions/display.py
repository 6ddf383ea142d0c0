"""Display text for dashboards: humanised amounts and alert ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickforge.functions.epoch import hhmm_utc


def amount_text(amount: Column) -> Column:
    """'x.xxM' above one million, 'x.xxK' above one thousand, else 'x.xx'."""
    v = amount.cast("double")
    return (F.when(v > 1_000_000, F.concat(F.format_string("%.2f", v / 1_000_000), F.lit("M")))
            .when(v > 1000, F.concat(F.format_string("%.2f", v / 1000), F.lit("K")))
            .otherwise(F.format_string("%.2f", v)))


def age_text(event_ms: Column, as_of_ms: int | Column, zone: str = "UTC") -> Column:
    """'Ns ago' under a minute, 'Nm ago' under an hour, else 'HH:mm (U)' in UTC or 'HH:mm (L)' in another ``zone``."""
    as_of = as_of_ms if isinstance(as_of_ms, Column) else F.lit(as_of_ms)
    seconds = F.floor((as_of - event_ms) / F.lit(1000))
    minutes = F.floor(seconds / F.lit(60))
    return (F.when(seconds < 60, F.concat(seconds.cast("string"), F.lit("s ago")))
            .when(minutes < 60, F.concat(minutes.cast("string"), F.lit("m ago")))
            .otherwise(F.concat(hhmm_utc(event_ms), F.lit(" (U)")) if zone == "UTC" else F.concat(
                F.date_format(F.from_utc_timestamp(F.timestamp_millis(event_ms), zone), "HH:mm"), F.lit(" (L)"))))


def zone_time_text(time: Column, zone: str) -> Column:
    """'dd/MM/yyyy, HH:mm:ss (Local)' in ``zone``, or with '(UTC)' when that is the zone."""
    return F.concat(F.date_format(F.from_utc_timestamp(time, zone), "dd/MM/yyyy, HH:mm:ss"),
                    F.lit(" (UTC)" if zone == "UTC" else " (Local)"))
