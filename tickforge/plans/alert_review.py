"""Looking back at stored alerts: bursts as incidents, and how prices moved after each alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickforge.functions.epoch import MINUTE_MS
from tickforge.operators.alerts import RATE
from tickforge.plans.archive import archive_ticks
from tickforge.sources.tables import read_table

QUIET_MS = 60_000
HORIZONS_MIN = (1, 5, 15)


def alert_incidents(spark: SparkSession, data_dir: str, quiet_ms: int = QUIET_MS) -> DataFrame:
    """One row per symbol and spell of alerts.

    An alert more than ``quiet_ms`` after the symbol's previous one starts a new
    incident.  Replays, alerts that agree in all but their id, count once in
    ``alerts`` and each time in ``stored``.
    """
    history = read_table(spark, data_dir, "alert_history")
    distinct = history.groupBy(*[name for name in history.columns if name != "alert_id"]).agg(F.count("*").alias("__stored"))
    # Sessions that touch are one, so alerts exactly this far apart stay together.
    spell = F.session_window(F.timestamp_millis("timestamp"), f"{quiet_ms} milliseconds")
    return distinct.groupBy("symbol", spell).agg(
        F.min("timestamp").alias("start_ms"), F.max("timestamp").alias("end_ms"), F.count("*").alias("alerts"),
        F.sum("__stored").alias("stored"), F.array_sort(F.collect_set("alert_type")).alias("alert_types"),
        F.max(F.col("severity") == "CRITICAL").alias("critical"),
        F.min("price").alias("low"), F.max("price").alias("high")).drop("session_window")


def alert_backtest(spark: SparkSession, data_dir: str, horizons_min: tuple[int, ...] = HORIZONS_MIN) -> DataFrame:
    """For every stored alert, the price before it and how it moved within each horizon after it."""
    return price_after(read_table(spark, data_dir, "alert_history"), archive_ticks(spark, data_dir), horizons_min)


def price_after(alerts: DataFrame, ticks: DataFrame, horizons_min: tuple[int, ...]) -> DataFrame:
    """Last price at or before each alert, and count, last, least and greatest price in the time after it.

    The time after an alert is made up of the rest of its minute, whole minutes and
    the start of a last one.  Running values from both ends of each (symbol, minute)
    give the outer parts, and a table with one row per symbol and minute gives the
    whole minutes and the last price before.  So the work grows with the ticks,
    however many of them a horizon holds.
    """
    tick = F.struct("ts_ms", F.length("trade_id").alias("size"), "trade_id", "price")
    minute = F.floor(F.col("ts_ms") / MINUTE_MS).alias("minute")
    # ``ahead`` is null for ticks; a moment is looked at itself (0) and at the end of each horizon.
    moments = alerts.select("symbol", F.col("timestamp").alias("moment")).distinct().withColumn(
        "ahead", F.explode(F.array(*map(F.lit, (0, *horizons_min)))))
    rows = ticks.select("symbol", "ts_ms", tick.alias("tick")).unionByName(
        moments.withColumn("ts_ms", F.col("moment") + F.col("ahead") * F.lit(MINUTE_MS)), allowMissingColumns=True).select("*", minute)

    by_minute = Window.partitionBy("symbol").orderBy("minute")
    whole = {f"whole_{n}": _merged("values", by_minute.rangeBetween(1, n - 1)) for n in horizons_min if n > 1}
    minutes = rows.groupBy("symbol", "minute").agg(_values().alias("values")).select(
        "symbol", "minute", F.max("values.last").over(by_minute.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
        *[values.alias(name) for name, values in whole.items()])

    in_minute = Window.partitionBy("symbol", "minute")
    until = in_minute.orderBy("ts_ms").rangeBetween(Window.unboundedPreceding, 0)
    beyond = in_minute.orderBy(F.desc("ts_ms")).rangeBetween(Window.unboundedPreceding, -1)
    looked = rows.withColumns({"until": _values(until), "beyond": _values(beyond)}).where("ahead is not null").join(
        minutes, ["symbol", "minute"])
    parts = F.when(F.col("ahead") == 0, F.array(*[
        F.struct(F.lit(n).alias("horizon_minutes"), values.alias("values"))
        for n in horizons_min for values in (F.col("beyond"), *([F.col(f"whole_{n}")] if n > 1 else []))])).otherwise(
            F.array(F.struct(F.col("ahead").alias("horizon_minutes"), F.col("until").alias("values"))))
    before = F.when(F.col("ahead") == 0, F.coalesce("until.last", "carried"))
    framed = looked.select("symbol", "moment", before.alias("before"), F.explode(parts).alias("part")).groupBy(
        "symbol", F.col("moment").alias("timestamp"), "part.horizon_minutes").agg(
            F.max("before")["price"].alias("base_price"), _merged("part.values").alias("after"))

    end = F.col("after.last.price")
    base = F.col("base_price")
    change = F.when(base != 0, F.round((end - base).cast("decimal(20,8)") / base.cast("decimal(18,8)"), 8).cast(RATE))
    return alerts.join(framed, ["symbol", "timestamp"]).select(
        "alert_id", "horizon_minutes", "alert_type", "symbol", "base_price", "after.ticks", end.alias("end_price"),
        "after.low", "after.high", change.alias("change"))


def _values(window: WindowSpec | None = None) -> Column:
    """Number of ticks, the last one, and the least and greatest price, in a group or over a ``window``."""
    return _struct(window, F.count("tick"), F.max("tick"), F.min("tick.price"), F.max("tick.price"))


def _merged(values: str, window: WindowSpec | None = None) -> Column:
    """Several ``_values`` as those of all their ticks."""
    return _struct(window, F.sum(f"{values}.ticks"), F.max(f"{values}.last"), F.min(f"{values}.low"), F.max(f"{values}.high"))


def _struct(window: WindowSpec | None, *found: Column) -> Column:
    return F.struct(*[(value.over(window) if window else value).alias(name)
                      for name, value in zip(("ticks", "last", "low", "high"), found)])
