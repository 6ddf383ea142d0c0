"""Point lookups served from the latest-value tables.

The live job keeps one row per ``kline:<symbol>:<interval>:latest`` and per
``alert:<symbol>:latest`` key.  A lookup returns the row for one key, and for
bars only while it has not expired (``expires_at`` after the lookup time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _check(value: str, name: str) -> None:
    if not value or not value.strip():
        raise ValueError(f"{name} must not be blank")


def latest_bar(latest: DataFrame, symbol: str, interval: str, now_ms: int | None = None) -> DataFrame:
    """The latest bar of ``symbol`` and ``interval`` from a latest-bar table, if unexpired."""
    _check(symbol, "symbol")
    _check(interval, "interval")
    key = f"kline:{symbol}:{interval}:latest"
    rows = latest.filter(F.col("store_key") == key)
    if "expires_at" in latest.columns:
        now = F.current_timestamp() if now_ms is None else F.timestamp_millis(F.lit(now_ms))
        rows = rows.filter(F.col("expires_at") > now)
    return rows


def latest_alert(latest: DataFrame, symbol: str) -> DataFrame:
    """The latest alert of ``symbol`` from a latest-alert table."""
    _check(symbol, "symbol")
    return latest.filter(F.col("store_key") == f"alert:{symbol}:latest")
