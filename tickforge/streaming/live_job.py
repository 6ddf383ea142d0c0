"""The live market job: the tick job plus archive and watermarked live bars.

On top of ``TickJob`` (validation, quarantine, dedup, alerts) each micro-batch:

  * archives the new clean ticks, partitioned by UTC trade date;
  * tags every valid tick with the watermark M, the greatest trade time among
    valid ticks that arrived before it (carried across batches as one value),
    and drops a tick from an interval's bars when its window ended at or before
    M − 5 s, exactly as the live bars do; ticks too late for their one-minute bar
    are logged in the late-tick table;
  * writes the batch's partial bars (ordering structs, turnover) per
    (interval, open date, batch), then recomputes the bars of every touched
    (interval, open date) from all committed partials and overwrites just those
    partitions of the bar table, which is an idempotent keyed upsert;
  * publishes every bar once, when its window closes: the first valid tick 5 s or more
    past the window's end has arrived, after which no tick can change the bar.  It becomes
    a message of its interval's topic and the latest bar of its (symbol, interval), with
    an expiry.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions.epoch import INTERVAL_MS, MINUTE_MS, floor_ms, utc_date
from tickforge.operators.bars import merge_expanded, rollup_expanded
from tickforge.operators.latest import top_n_per_key
from tickforge.operators.watermark import with_arrival_watermark
from tickforge.plans.live import LIVE_WIDTHS, WATERMARK_DELAY_MS, late_ticks, live_partials, with_lateness
from tickforge.plans.store import bar_json, interval_ms_col
from tickforge.schemas import BARS, PUBLISHED_BARS, TICK_COLUMNS
from tickforge.sinks.archive import archive_rows, split_writable
from tickforge.sinks.versions import read_committed, read_last_before, write_batch, write_partitions
from tickforge.streaming.tick_job import TickJob


@dataclass
class LiveJob(TickJob):
    """Tick job with archive and live bars."""

    delay_ms: int = WATERMARK_DELAY_MS

    def process_parsed(self, parsed: DataFrame, batch_id: int) -> None:
        spark = parsed.sparkSession
        write_batch(parsed.filter(F.col("reason").isNotNull())
                    .select("msg_id", "received_at", "msg_key", "payload", "reason"),
                    self.path("rejects"), batch_id)
        valid = parsed.filter(F.col("reason").isNull()).select(*TICK_COLUMNS)
        self._write_valid(valid, batch_id)

        carried = read_last_before(spark, self.path("watermark"), batch_id)
        carry = carried.first()["max_ts"] if carried is not None else None
        marked = with_arrival_watermark(valid)
        if carry is not None:
            marked = marked.withColumn("max_before", F.greatest(F.col("max_before"), F.lit(carry)))
        clean = self._dedup(spark, marked, batch_id)
        batch_max = valid.agg(F.max("ts_ms").alias("m")).first()["m"]
        new_carry = max(v for v in (carry, batch_max) if v is not None) if (carry or batch_max) else None
        write_batch(spark.createDataFrame([(new_carry,)], "max_ts bigint"), self.path("watermark"), batch_id)

        self._archive(clean, batch_id)
        if self.alerts:
            self._alerts(spark, clean, batch_id)
        self._bars(spark, clean, batch_id)
        if new_carry is not None:
            clock = marked.where(F.col("ts_ms") > F.coalesce("max_before", F.lit(-1))).select("ts_ms", "received_at")
            self._publish(spark, clock, carry, new_carry, batch_id)

    def _archive(self, clean: DataFrame, batch_id: int) -> None:
        good, dead = split_writable(archive_rows(clean.select(*TICK_COLUMNS)))
        (good.withColumn("batch_id", F.lit(batch_id))
         .repartitionByRange("event_date", "symbol", "timestamp")
         .sortWithinPartitions("symbol", "timestamp")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch_id").parquet(self.path("archive")))
        write_batch(dead, self.path("archive_dead_letter"), batch_id)

    def _bars(self, spark: SparkSession, clean: DataFrame, batch_id: int) -> None:
        ticks = with_lateness(clean, self.delay_ms)
        write_batch(late_ticks(ticks), self.path("late_ticks"), batch_id)
        parts = merge_expanded(live_partials(ticks)).withColumn("open_date", utc_date(F.col("bucket_ms")))
        partials_path = self.path("bar_partials")
        # Bars are small: one task per (interval, day) folder keeps files few.
        partials = write_partitions(parts.withColumn("batch_id", F.lit(batch_id)).repartition("interval", "open_date"),
                                    partials_path, "interval", "open_date", "batch_id")
        mine = partials.filter(F.col("batch_id") == batch_id)
        touched = [(r["interval"], r["open_date"]) for r in
                   mine.select("interval", "open_date").distinct().collect()]
        if not touched:
            return
        cond = None
        for interval, day in touched:
            c = (F.col("interval") == interval) & (F.col("open_date") == F.lit(day))
            cond = c if cond is None else (cond | c)
        history = (partials.filter(cond & (F.col("batch_id") <= batch_id))
                   .drop("open_date", "batch_id"))
        (rollup_expanded(history).withColumn("open_date", utc_date(F.unix_millis("open_time")))
         .repartition("interval", "open_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("interval", "open_date").parquet(self.path("bars")))

    def _publish(self, spark: SparkSession, clock: DataFrame, carry: int | None, latest_ms: int, batch_id: int) -> None:
        """Publishes the bars whose windows close in this batch.

        ``clock`` holds the ticks that were later than all before them, ``carry``
        and ``latest_ms`` the greatest trade time before and after the batch.
        """
        due = F.unix_millis("open_time") + interval_ms_col() + F.lit(self.delay_ms)
        since = 0 if carry is None else carry
        longest = max(INTERVAL_MS[label] for label, _ in LIVE_WIDTHS) + self.delay_ms
        closed = (read_committed(spark, self.path("bars"), f"{BARS}, open_date date")
                  .where(F.col("open_date").between(utc_date(F.lit(max(0, since - longest))), utc_date(F.lit(latest_ms))))
                  .withColumn("due", due).where((F.col("due") > since) & (F.col("due") <= latest_ms)))
        # Windows are due at whole minutes and the delay, so the clock needs one row per minute: few enough for one task.
        # They are taken from the last back, so that the running minimum takes each row once.
        reached = floor_ms(F.col("ts_ms") - F.lit(self.delay_ms), MINUTE_MS) + F.lit(self.delay_ms)
        steps = clock.groupBy(reached.alias("due")).agg(F.min("received_at").alias("received_at"))
        order = Window.orderBy(F.desc("due")).rowsBetween(Window.unboundedPreceding, 0)
        times = steps.join(closed.select("due").distinct().withColumn("wanted", F.lit(True)), "due", "full").withColumn(
            "published_at", F.min("received_at").over(order)).where("wanted")
        bars = closed.join(times.select("due", "published_at"), "due").select(
            "symbol", "interval", "open_time", "published_at", F.col("open").alias("open_price"),
            F.col("high").alias("high_price"), F.col("low").alias("low_price"),
            F.col("close").alias("close_price"), "volume", "vwap", "trade_count")
        bars = write_batch(bars, self.path("closed_bars"), batch_id)
        write_batch(bars.select("symbol", "interval", "open_time", "published_at",
                                F.concat(F.lit("kline-"), F.col("interval")).alias("topic"),
                                bar_json(interval_ms_col()).alias("value")),
                    self.path("bars_topic"), batch_id)
        previous = read_last_before(spark, self.path("latest_bar"), batch_id)
        candidates = (bars.drop("published_at", "batch_id").withColumn("written_at", F.current_timestamp())
                      .withColumn("expires_at", F.col("written_at") + F.expr("INTERVAL 60 SECONDS")))
        if previous is not None:
            candidates = candidates.unionByName(previous.select(*candidates.columns))
        latest = top_n_per_key(candidates, ["symbol", "interval"], [F.col("open_time").desc()], 1)
        write_batch(latest.withColumn("store_key", F.concat(F.lit("kline:"), F.col("symbol"), F.lit(":"),
                                                            F.col("interval"), F.lit(":latest"))),
                    self.path("latest_bar"), batch_id)


def committed_bars(spark: SparkSession, job: LiveJob) -> DataFrame:
    return read_committed(spark, job.path("bars"), BARS)


def published_bars(spark: SparkSession, job: LiveJob) -> DataFrame:
    """Every closed bar as it was published: its topic, message and moment."""
    return read_committed(spark, job.path("bars_topic"), PUBLISHED_BARS)
