"""OHLCV bars with VWAP over epoch-aligned windows.

A bar is one aggregation per (symbol, window): open and close come from
``min``/``max`` over a struct whose leading fields are the tick order and whose
last field is the price, so ties are resolved exactly by the order the caller
gives, and every aggregate is partial-aggregated before the shuffle.

For several widths from one read, ``partial_bars`` builds the finest bars while
keeping the ordering structs and the traded amount; ``rollup_partials`` then
combines them into any coarser multiple without touching the ticks again.
VWAP is always Σ(price × quantity) / Σ quantity of the ticks, rounded half up to
8 decimals, never an average of averages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.epoch import floor_ms
from tickforge.schemas import BAR_COLUMNS

VOLUME = "decimal(38,8)"
TURNOVER = "decimal(38,16)"


def order_struct(order: Sequence[Column], value: Column, name: str = "v") -> Column:
    """Struct of the ordering fields followed by the value to carry."""
    fields = [c.alias(f"k{i}") for i, c in enumerate(order)]
    return F.struct(*fields, value.alias(name))


def archive_tick_order(df: DataFrame) -> list[Column]:
    """Tick order of the archive: timestamp, then trade_id (shorter first, then
    text); price, quantity and the maker flag only break exact ties."""
    return [F.col("ts_ms"), F.length("trade_id"), F.col("trade_id"), F.col("price"),
            F.col("quantity"), F.col("is_buyer_maker")]


def arrival_tick_order(df: DataFrame) -> list[Column]:
    """Tick order of the message stream: trade time, then arrival."""
    return [F.col("ts_ms"), F.col("received_at"), F.col("msg_id")]


def vwap_expr(turnover: Column, volume: Column, fallback: Column) -> Column:
    """Σamount / Σvolume rounded half up to 8 decimals; ``fallback`` when volume is 0."""
    quotient = turnover.cast(TURNOVER) / volume.cast(VOLUME)  # decimal(38,8), HALF_UP
    return F.when(volume != 0, quotient).otherwise(fallback.cast(VOLUME))


def partial_bars(ticks: DataFrame, width_ms: int, order: Sequence[Column],
                 first_wins_close: bool = False, extra: Sequence[Column] = ()) -> DataFrame:
    """Finest-level bars that keep what a rollup needs.

    ``ticks`` needs symbol, ts_ms, price, quantity.  Output: symbol,
    bucket_ms, first (struct), last (struct), high, low, volume, turnover,
    trade_count, plus any ``extra`` aggregate columns.
    """
    price = F.col("price")
    first = F.min(order_struct(order, price)).alias("first")
    if first_wins_close:
        # Among ticks at the latest time the earliest in order wins: take the
        # smallest (−time, rest of the order).
        neg = [-order[0]] + list(order[1:])
        last = F.min(order_struct(neg, price)).alias("last")
    else:
        last = F.max(order_struct(order, price)).alias("last")
    return (ticks
            .withColumn("bucket_ms", floor_ms(F.col("ts_ms"), width_ms))
            .groupBy("symbol", "bucket_ms")
            .agg(first, last,
                 F.max(price).alias("high"), F.min(price).alias("low"),
                 F.sum("quantity").cast(VOLUME).alias("volume"),
                 F.sum(price * F.col("quantity")).cast(TURNOVER).alias("turnover"),
                 F.count(F.lit(1)).alias("trade_count"), *extra))


def rollup_partials(parts: DataFrame, width_ms: int, first_wins_close: bool = False) -> DataFrame:
    """Combine finer partial bars into ``width_ms`` partial bars (a multiple)."""
    last = F.min("last") if first_wins_close else F.max("last")
    return (parts
            .withColumn("bucket_ms", floor_ms(F.col("bucket_ms"), width_ms))
            .groupBy("symbol", "bucket_ms")
            .agg(F.min("first").alias("first"), last.alias("last"),
                 F.max("high").alias("high"), F.min("low").alias("low"),
                 F.sum("volume").cast(VOLUME).alias("volume"),
                 F.sum("turnover").cast(TURNOVER).alias("turnover"),
                 F.sum("trade_count").alias("trade_count")))


def finish_bars(parts: DataFrame, width_ms: int | Column, label: str | Column,
                keep: Sequence[str] = ()) -> DataFrame:
    """Partial bars to the bar table layout with interval ``label``; ``keep``
    names extra columns of ``parts`` to carry after the bar columns.  Width and
    label may be columns when one table holds several intervals."""
    width = width_ms if isinstance(width_ms, Column) else F.lit(width_ms)
    name = label if isinstance(label, Column) else F.lit(label)
    open_ = F.col("first.v")
    return parts.select(
        "symbol",
        name.alias("interval"),
        F.timestamp_millis("bucket_ms").alias("open_time"),
        F.timestamp_millis(F.col("bucket_ms") + width - F.lit(1)).alias("close_time"),
        open_.alias("open"), F.col("high"), F.col("low"), F.col("last.v").alias("close"),
        F.col("volume"),
        vwap_expr(F.col("turnover"), F.col("volume"), open_).alias("vwap"),
        F.col("trade_count"), "bucket_ms", *keep).select(*BAR_COLUMNS, *keep)


def ohlcv_bars(ticks: DataFrame, width_ms: int, label: str, order: Sequence[Column]) -> DataFrame:
    """Bars of one width straight from ticks (one aggregation)."""
    return finish_bars(partial_bars(ticks, width_ms, order), width_ms, label)


def expand_widths(parts: DataFrame, widths: Sequence[tuple[str, int]]) -> DataFrame:
    """One copy of each partial bar per width, re-bucketed, tagged with
    ``interval`` and ``__width``: a single branch that one aggregation can
    roll up to every width at once."""
    pairs = F.array(*[F.struct(F.lit(label).alias("interval"), F.lit(ms).alias("width"))
                      for label, ms in widths])
    return (parts.withColumn("__w", F.explode(pairs))
            .withColumn("interval", F.col("__w.interval"))
            .withColumn("__width", F.col("__w.width"))
            .withColumn("bucket_ms", F.col("bucket_ms") - F.pmod(F.col("bucket_ms"), F.col("__width")))
            .drop("__w"))


def rollup_expanded(expanded: DataFrame) -> DataFrame:
    """Roll expanded partial bars up per (interval, symbol, bucket) and finish them."""
    return finish_bars(merge_expanded(expanded), F.col("__width"), F.col("interval"))


def merge_expanded(expanded: DataFrame) -> DataFrame:
    """One partial bar per (interval, symbol, bucket)."""
    return (expanded.groupBy("interval", "__width", "symbol", "bucket_ms")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                   F.max("high").alias("high"), F.min("low").alias("low"),
                   F.sum("volume").cast(VOLUME).alias("volume"),
                   F.sum("turnover").cast(TURNOVER).alias("turnover"),
                   F.sum("trade_count").alias("trade_count")))


def multi_width_bars(ticks: DataFrame, widths: Sequence[tuple[str, int]],
                     order: Sequence[Column]) -> DataFrame:
    """Bars for several widths from one read of the ticks, as one table.

    The finest width is aggregated from the ticks; every row of that result is
    copied once per width and one more aggregation yields all widths, so the
    ticks are scanned and shuffled once.  Every width must be a multiple of the
    finest.
    """
    base_ms = min(ms for _, ms in widths)
    for label, ms in widths:
        if ms % base_ms:
            raise ValueError(f"{label} is not a multiple of the finest width")
    return rollup_expanded(expand_widths(partial_bars(ticks, base_ms, order), widths))


def rollup_stored_bars(bars: DataFrame, width_ms: int, label: str) -> DataFrame:
    """Roll stored bars (store column names) up to ``width_ms`` buckets.

    open/close are the first/last bar's by open_time; vwap is the volume-weighted
    mean of the bars' vwaps (the stored bars carry no turnover), rounded half up
    to 8 decimals, or open when the volume is 0.  ``bars`` counts the inputs.
    """
    t = F.unix_millis("open_time")
    grouped = (bars
               .withColumn("bucket_ms", floor_ms(t, width_ms))
               .withColumn("__t", t)
               .groupBy("symbol", "bucket_ms")
               .agg(F.min(F.struct(F.col("__t"), F.col("open_price").alias("v"))).alias("first"),
                    F.max(F.struct(F.col("__t"), F.col("close_price").alias("v"))).alias("last"),
                    F.max("high_price").alias("high"), F.min("low_price").alias("low"),
                    F.sum("volume").cast(VOLUME).alias("volume"),
                    F.sum(F.col("vwap") * F.col("volume")).cast(TURNOVER).alias("turnover"),
                    F.sum("trade_count").alias("trade_count"),
                    F.count(F.lit(1)).alias("bars")))
    open_ = F.col("first.v")
    return grouped.select(
        "symbol", F.lit(label).alias("interval"),
        F.timestamp_millis("bucket_ms").alias("open_time"),
        open_.alias("open"), "high", "low", F.col("last.v").alias("close"), "volume",
        vwap_expr(F.col("turnover"), F.col("volume"), open_).alias("vwap"),
        "trade_count", "bars")
