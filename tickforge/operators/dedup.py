"""Keep one row per key: the first by a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (which must be total).

    Planned as ``row_number() = 1``: Spark inserts a partial group limit before
    the shuffle, so each map task already sends at most one row per key, and
    the exchange hashes on the full key, which spreads a hot symbol over all
    partitions because trade ids differ.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("__first", rank).filter(F.col("__first") == 1).drop("__first")


def first_arrivals(ticks: DataFrame) -> DataFrame:
    """First arrival of each trade per (symbol, trade_id); redelivered copies dropped.

    Arrival order is (received_at, msg_id); msg_id is unique, so it is total.
    """
    return first_per_key(ticks, ["symbol", "trade_id"], ["received_at", "msg_id"])
