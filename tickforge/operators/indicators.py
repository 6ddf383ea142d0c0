"""Chart indicators over bar series: moving averages and relative strength.

Exponential averages depend on every earlier bar, so a plain walk would hold a
whole series in one task.  Here a series is cut by time into parts of at most
``PART_BARS`` bars.  A part's own share of an average is a running sum of scaled
terms; what it takes over from the part before is one number.  Those numbers are
chained over one row per part, and each bar then adds its part's to its own sum.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.epoch import INTERVAL_MS, MINUTE_MS
from tickforge.session import stored

SERIES = ["symbol", "interval"]
# Scaled terms grow by up to (13/11)^PART_BARS, about 1e74: far within a double.
PART_BARS = 1024
MEAN_BARS = 20
RSI_BARS = 14
# Share of each average that stays from one bar to the next.
KEPT = {"ema_12": 11 / 13, "ema_26": 25 / 27, "rise": 13 / 14, "fall": 13 / 14}


def _part(part_bars: int) -> Column:
    """Number of a bar's part.  Bars start at multiples of their interval, so no part has more than ``part_bars``."""
    widths = F.create_map(*[F.lit(x) for pair in INTERVAL_MS.items() for x in pair])
    width = F.coalesce(F.try_element_at(widths, F.col("interval")), F.lit(MINUTE_MS)).cast("long")
    return F.floor(F.unix_millis("open_time") / (width * part_bars))


def _with_context(bars: DataFrame) -> DataFrame:
    """``bars`` with the number of bars before their part, and copies of the last 19 of those as context rows."""
    point = F.struct("open_time", "close_price")
    parts = bars.groupBy(*SERIES, "part").agg(
        F.count("*").alias("bars"),
        F.slice(F.reverse(F.array_sort(F.collect_list(point))), 1, MEAN_BARS - 1).alias("last"))
    earlier = Window.partitionBy(*SERIES).orderBy("part")
    parts = parts.select(
        *SERIES, "part",
        F.coalesce(F.sum("bars").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.slice(F.reverse(F.array_sort(F.flatten(F.collect_list("last").over(earlier.rowsBetween(1 - MEAN_BARS, -1))))),
                1, MEAN_BARS - 1).alias("context"))
    own = bars.join(parts.drop("context"), [*SERIES, "part"]).withColumn("own", F.lit(True))
    copies = parts.select(*SERIES, "part", "before", F.explode("context").alias("bar")).select(
        *SERIES, "part", "before", "bar.*", F.lit(False).alias("own"))
    return own.unionByName(copies)


def _terms(rows: DataFrame) -> DataFrame:
    """Per bar: its number in the series, the 20-bar mean, and for each average its scale and its own term."""
    in_part = Window.partitionBy(*SERIES, "part").orderBy("open_time")
    close = F.col("close_price").cast("double")
    numbered = rows.select(
        "*", close.alias("close"),
        (F.col("close_price") - F.lag("close_price").over(in_part)).cast("double").alias("change"),
        F.avg("close_price").over(in_part.rowsBetween(1 - MEAN_BARS, 0)).cast("double").alias("mean"),
        F.sum(F.col("own").cast("int")).over(in_part).alias("step")).where("own")
    number = F.col("before") + F.col("step")
    # The first 14 changes are averaged evenly: scaling starts at bar 15.
    settled = F.greatest(number, F.lit(RSI_BARS + 1)) - F.greatest("before", F.lit(RSI_BARS + 1))
    change = F.coalesce("change", F.lit(0.0))
    values = {"ema_12": F.col("close"), "ema_26": F.col("close"),
              "rise": F.greatest(change, F.lit(0.0)), "fall": F.greatest(-change, F.lit(0.0))}
    columns = []
    for name, kept in KEPT.items():
        scale = F.pow(F.lit(kept), F.col("step") if name.startswith("ema") else settled)
        weight = F.when(number == 1, 1.0).otherwise(1 - kept) if name.startswith("ema") else F.lit(1 - kept)
        columns += [scale.alias(f"{name}_scale"), (values[name] * weight / scale).alias(f"{name}_term")]
    return numbered.select(*SERIES, "part", "open_time", "close_price", number.alias("number"), "mean", *columns)


def _carried(terms: DataFrame) -> DataFrame:
    """Per part, the value of each average at the end of the part before."""
    parts = terms.groupBy(*SERIES, "part").agg(
        *[F.min(f"{name}_scale").alias(f"{name}_scale") for name in KEPT],
        *[F.sum(f"{name}_term").alias(f"{name}_sum") for name in KEPT])

    def chain(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        for name in KEPT:
            value, values = 0.0, []
            for scale, total in zip(rows[f"{name}_scale"], rows[f"{name}_sum"]):
                values.append(value)
                value = scale * (value + total)
            rows[name] = values
        return rows[[*SERIES, "part", *KEPT]]

    schema = parts.select(*SERIES, "part", *[F.lit(0.0).alias(name) for name in KEPT]).schema
    return parts.groupBy(*SERIES).applyInPandas(chain, schema)


def chart_indicators(bars: DataFrame, part_bars: int = PART_BARS) -> DataFrame:
    """sma_20, ema_12, ema_26, macd and rsi_14 for every bar of each (symbol, interval).

    ``bars`` has one row per (symbol, interval, open_time).  Bars follow each
    other in order of time; windows without a bar are passed over.  sma_20 is
    null before the 20th bar, rsi_14 before the 15th and while no price moved.
    """
    bars = stored(bars.select(*SERIES, "open_time", "close_price", _part(part_bars).alias("part")), "indicator_bars")
    terms = stored(_terms(_with_context(bars)), "indicator_terms")
    so_far = Window.partitionBy(*SERIES, "part").orderBy("open_time").rowsBetween(Window.unboundedPreceding, 0)
    rows = terms.join(_carried(terms), [*SERIES, "part"]).select(
        *SERIES, "open_time", "close_price", "number", "mean",
        *[(F.col(f"{name}_scale") * (F.col(name) + F.sum(f"{name}_term").over(so_far))).alias(name) for name in KEPT])
    moved = F.col("rise") + F.col("fall")
    return rows.select(
        *SERIES, "open_time", "close_price", F.when(F.col("number") >= MEAN_BARS, F.col("mean")).alias("sma_20"),
        "ema_12", "ema_26", (F.col("ema_12") - F.col("ema_26")).alias("macd"),
        F.when((F.col("number") > RSI_BARS) & (moved > 0), 100 * F.col("rise") / moved).alias("rsi_14"))
