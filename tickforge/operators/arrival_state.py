"""Arrival-order flash-crash detector with per-symbol state.

The live detector keeps, per symbol, the set S of (trade time, price) entries
of ticks that arrived earlier.  For each tick in arrival order it adds the tick,
then removes every entry older than the tick's time minus the window; removed
entries never return, and entries newer than the tick stay.  An alert fires when
S holds at least two entries, its lowest price is positive and the rounded
range (max − min) / min exceeds the threshold.

A symbol's ticks are cut by arrival into parts that are walked side by side.  What a
part starts with is found first: an entry leaves when a later tick is more than the
window ahead of it, so of each part only the entries that outlast its own ticks
matter to the next ones, and the greatest trade time of a part tells which of the
older entries it ends.  These few rows are carried from part to part per symbol;
what is left after the last part is carried to the next micro-batch as a table.
"""

from __future__ import annotations

import heapq
import sys
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tickforge.operators.alerts import alert_id
from tickforge.session import stored

STATE_SCHEMA = StructType([
    StructField("symbol", StringType()), StructField("seq", LongType()),
    StructField("ts_ms", LongType()), StructField("price", DecimalType(18, 8))])

_OUT_SCHEMA = StructType([
    StructField("kind", StringType()), StructField("symbol", StringType()),
    StructField("seq", LongType()), StructField("ts_ms", LongType()),
    StructField("price", DecimalType(18, 8)), StructField("trade_id", StringType()),
    StructField("quantity", DecimalType(18, 8)), StructField("amount", DecimalType(37, 16)),
    StructField("change_rate", DecimalType(38, 8))])

_EIGHT = Decimal("0.00000001")

# The walk runs inside Python workers; ship this module's code with the task so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _walk(pdf: pd.DataFrame, window_ms: int, threshold: Decimal) -> pd.DataFrame:
    """The alerts of one part, which comes with the entries alive at its start."""
    state = pdf[pdf["__state"]]
    ticks = pdf[~pdf["__state"]].sort_values(["received_at", "msg_id"])
    symbol = pdf["symbol"].iloc[0]
    alive: dict[int, tuple[int, Decimal]] = {}
    by_time: list[tuple[int, int]] = []
    lows: list[tuple[Decimal, int]] = []
    highs: list[tuple[Decimal, int]] = []
    next_id = 0

    def add(ts: int, price: Decimal) -> None:
        nonlocal next_id
        alive[next_id] = (ts, price)
        heapq.heappush(by_time, (ts, next_id))
        heapq.heappush(lows, (price, next_id))
        heapq.heappush(highs, (-price, next_id))
        next_id += 1

    for ts, price in zip(state["ts_ms"].tolist(), state["price"].tolist()):
        add(int(ts), price)
    alerts = []
    for row in ticks.itertuples(index=False):
        ts = int(row.ts_ms)
        add(ts, row.price)
        while by_time and by_time[0][0] < ts - window_ms:
            alive.pop(heapq.heappop(by_time)[1], None)
        while lows[0][1] not in alive:
            heapq.heappop(lows)
        while highs[0][1] not in alive:
            heapq.heappop(highs)
        low, high = lows[0][0], -highs[0][0]
        if len(alive) >= 2 and low > 0:
            rate = ((high - low) / low).quantize(_EIGHT, rounding=ROUND_HALF_UP)
            if rate > threshold:
                alerts.append(("alert", symbol, None, ts, row.price, row.trade_id, row.quantity,
                               row.amount, rate))
    return pd.DataFrame(alerts, columns=[f.name for f in _OUT_SCHEMA.fields])


def _carry(pdf: pd.DataFrame, window_ms: int) -> pd.DataFrame:
    """The entries alive at the start of each of a symbol's parts, and after the last one (part null).

    ``pdf`` holds, per part, the entries that outlast it and the greatest trade time in it.
    """
    symbol, alive, found = pdf["symbol"].iloc[0], [], []
    pdf = pdf.sort_values(["part", "msg_id", "ts_ms"])
    for part, rows in pdf.groupby("part"):
        found += [(symbol, int(part), ts, price) for ts, price in alive]
        ends = rows["latest"].max() - window_ms
        alive = [entry for entry in alive if entry[0] >= ends]
        alive += [(int(ts), price) for ts, price in zip(rows["ts_ms"], rows["price"]) if price is not None]
    found += [(symbol, None, ts, price) for ts, price in alive]
    found = pd.DataFrame(found, columns=["symbol", "part", "ts_ms", "price"])
    return found.astype({"part": "Int64", "ts_ms": "int64"})


def _with_parts(ticks: DataFrame, rows_per_part: int) -> DataFrame:
    """Adds ``part``: slices of the symbol's span of arrival times, from 0, enough for ``rows_per_part`` each."""
    arrival = F.unix_millis("received_at")
    spans = ticks.groupBy("symbol").agg(
        F.min(arrival).alias("__from"), (F.max(arrival) - F.min(arrival) + 1).alias("__span"),
        F.ceil(F.count("*") / rows_per_part).alias("__parts"))
    place = (arrival - F.col("__from")) / F.col("__span") * F.col("__parts")
    return ticks.join(spans, "symbol").withColumn("part", F.floor(place).cast("long")).drop("__from", "__span", "__parts")


def outlasting(parts: DataFrame, window_ms: int) -> DataFrame:
    """The entries of each part that none of its own later ticks ends.

    The greatest trade time of a part, ``latest``, always belongs to one of them.
    """
    # From the last tick back, so that the running maximum takes each one once.
    later = Window.partitionBy("symbol", "part").orderBy(F.desc("received_at"), F.desc("msg_id")).rowsBetween(
        Window.unboundedPreceding, -1)
    marked = parts.select("symbol", "part", "msg_id", "ts_ms", "price", F.max("ts_ms").over(later).alias("after"))
    return marked.where(F.coalesce(F.col("ts_ms") >= F.col("after") - window_ms, F.lit(True))).select(
        "symbol", "part", "msg_id", "ts_ms", "price", F.col("ts_ms").alias("latest"))


def arrival_flash_crash(ticks: DataFrame, state: DataFrame | None, window_ms: int = 10_000,
                        threshold: str = "0.02", rows_per_part: int = 200_000) -> DataFrame:
    """Walks ``ticks`` (deduplicated, with received_at and msg_id) in arrival order after
    the carried ``state`` (STATE_SCHEMA rows).  Returns rows of kind 'alert'
    (one per alerting tick) and 'state' (the entries alive afterwards).  They are
    the same for any ``rows_per_part``."""
    limit = Decimal(threshold)
    cols = ["symbol", "part", "ts_ms", "price", "received_at", "msg_id", "trade_id", "quantity", "amount"]
    parts = _with_parts(ticks, rows_per_part).select(*cols)

    few = outlasting(parts, window_ms)
    if state is not None:
        few = few.unionByName(state.select(
            "symbol", F.lit(-1).cast("long").alias("part"), F.col("seq").alias("msg_id"), "ts_ms", "price",
            F.col("ts_ms").alias("latest")))
    carried = few.groupBy("symbol").applyInPandas(
        lambda pdf: _carry(pdf, window_ms), "symbol string, part long, ts_ms long, price decimal(18,8)")
    carried = stored(carried, "flash_entries")

    walked = parts.withColumn("__state", F.lit(False)).unionByName(
        carried.where("part is not null").withColumn("__state", F.lit(True)), allowMissingColumns=True)
    alerts = walked.groupBy("symbol", "part").applyInPandas(lambda pdf: _walk(pdf, window_ms, limit), schema=_OUT_SCHEMA)
    left = carried.where("part is null").select(
        F.lit("state").alias("kind"), "symbol", F.monotonically_increasing_id().alias("seq"), "ts_ms", "price")
    return alerts.unionByName(left, allowMissingColumns=True)


def flash_alert_rows(walked: DataFrame) -> DataFrame:
    """Alert rows of a walk in the alert layout."""
    return (walked.filter(F.col("kind") == "alert")
            .select(alert_id(F.lit("FLASH_CRASH"), F.col("symbol"), F.col("trade_id"), F.col("ts_ms")).alias("alert_id"),
                    F.lit("FLASH_CRASH").alias("alert_type"), "symbol", "trade_id",
                    F.col("ts_ms").alias("timestamp"), F.lit("CRITICAL").alias("severity"),
                    "price", "quantity", "amount", "change_rate"))


def state_rows(walked: DataFrame) -> DataFrame:
    return walked.filter(F.col("kind") == "state").select("symbol", "seq", "ts_ms", "price")
