"""The streaming tick job: validate, quarantine, deduplicate, detect, store.

One ``foreachBatch`` query over the raw message stream.  For every micro-batch:

  1. parse and validate each message; rejects go to the quarantine table;
  2. keep the first arrival of each (symbol, trade_id) within the batch and drop
     keys that any earlier committed batch already passed (insert-only merge
     into the clean tick table), so copies are recognised however late;
  3. optionally raise alerts: large orders on the new clean ticks, and the
     arrival-order flash-crash walk, whose per-symbol state is carried from the
     previous batch; alerts are appended to the alert history, published as
     topic messages, and the latest alert per symbol is upserted.

Every output is written per batch id (see ``sinks.versions``), and the stream
checkpoint records which batches are done, so a restart resumes with the same
outputs as an uninterrupted run.  The source bounds the size of a micro-batch
(``maxFilesPerTrigger``, ``maxOffsetsPerTrigger``), and with it the ticks that the
sequential detector holds of one symbol.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.functions.epoch import utc_date
from tickforge.operators.alerts import large_orders
from tickforge.operators.arrival_state import arrival_flash_crash, flash_alert_rows, state_rows
from tickforge.operators.dedup import first_arrivals
from tickforge.plans.alerts import alert_json, latest_alerts
from tickforge.schemas import ALERT_COLUMNS, ALERTS, TICK_COLUMNS, TICKS
from tickforge.sinks.versions import read_committed, read_last_before, table_exists, write_batch, write_partitions
from tickforge.sources.messages import parse_messages
from tickforge.sources.tables import spread


@dataclass
class TickJob:
    """Paths and parameters of one deployment of the tick job."""

    out_dir: str
    alerts: bool = True
    large_order_threshold: int = 50000
    window_ms: int = 10_000
    crash_threshold: str = "0.02"

    def path(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{name}"

    def parse(self, batch: DataFrame) -> DataFrame:
        """Parse a micro-batch once; it is reused by every output of the batch."""
        parsed = parse_messages(spread(batch, "msg_id")).withColumn(
            "reason", F.when(F.spark_partition_id() >= 0, F.col("reason")))
        # Only rejected messages need their raw text downstream; caching the
        # payload of valid ones would hold every (up to 20 KB) message in memory.
        parsed = parsed.select(*TICK_COLUMNS, "msg_key", "reason",
                               F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"))
        return parsed.persist()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = self.parse(batch)
        try:
            self.process_parsed(parsed, batch_id)
        finally:
            parsed.unpersist()

    def process_parsed(self, parsed: DataFrame, batch_id: int) -> None:
        spark = parsed.sparkSession
        write_batch(parsed.filter(F.col("reason").isNotNull())
                    .select("msg_id", "received_at", "msg_key", "payload", "reason"),
                    self.path("rejects"), batch_id)
        valid = parsed.filter(F.col("reason").isNull()).select(*TICK_COLUMNS)
        self._write_valid(valid, batch_id)
        clean = self._dedup(spark, valid, batch_id)
        if self.alerts:
            self._alerts(spark, clean, batch_id)

    def _dedup(self, spark: SparkSession, valid: DataFrame, batch_id: int) -> DataFrame:
        """Insert-only merge of the batch's first arrivals into the clean tick table.

        The table is laid out by trade-id block (ids are numbered per symbol,
        so a batch's keys fall into few blocks; other ids share block -1) and
        then by batch.  Only the history blocks this batch touches are read, so
        the check grows with the batch, not with the whole key history.
        """
        path = self.path("ticks")
        fresh = first_arrivals(valid).withColumn("id_block", id_block(F.col("trade_id"))).persist()
        try:
            if table_exists(spark, path):
                blocks = [r["id_block"] for r in fresh.select("id_block").distinct().collect()]
                seen = (spark.read.schema(fresh.withColumn("batch_id", F.lit(batch_id)).schema).parquet(path)
                        .filter((F.col("batch_id") < batch_id) & F.col("id_block").isin(blocks))
                        .select("symbol", "trade_id", "id_block"))
                fresh = fresh.join(seen, ["symbol", "trade_id", "id_block"], "left_anti")
            # No repartition by block: a batch falls into few blocks, and
            # clustering on them would put the whole batch in a few tasks.
            return write_partitions(fresh.withColumn("batch_id", F.lit(batch_id)), path, "id_block", "batch_id").filter(
                F.col("batch_id") == batch_id)
        finally:
            fresh.unpersist()

    def _write_valid(self, valid: DataFrame, batch_id: int) -> None:
        """All valid ticks, repeats included, partitioned by UTC trade date; a
        retried batch overwrites only its own (date, batch) folders."""
        (valid.withColumn("trade_date", utc_date(F.col("ts_ms"))).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("trade_date", "batch_id").parquet(self.path("valid")))

    def _alerts(self, spark: SparkSession, clean: DataFrame, batch_id: int) -> None:
        state = read_last_before(spark, self.path("flash_state"), batch_id)
        walked = arrival_flash_crash(clean, state, self.window_ms, self.crash_threshold)
        walked = write_batch(walked, self.path("flash_walk"), batch_id)
        write_batch(state_rows(walked), self.path("flash_state"), batch_id)
        new_alerts = (large_orders(clean, self.large_order_threshold)
                      .unionByName(flash_alert_rows(walked)).select(*ALERT_COLUMNS))
        committed = write_batch(new_alerts, self.path("alerts"), batch_id)
        write_batch(committed.select(F.lit("alerts").alias("topic"), alert_json().alias("value")),
                    self.path("alerts_topic"), batch_id)
        previous = read_last_before(spark, self.path("latest_alert"), batch_id)
        candidates = committed.select("symbol", "alert_id", "alert_type", "timestamp", "severity",
                                      "price", "quantity", "amount")
        if previous is not None:
            candidates = candidates.unionByName(previous.select(*candidates.columns))
        write_batch(latest_alerts(candidates), self.path("latest_alert"), batch_id)


ID_BLOCK = 1_000_000


def id_block(trade_id: Column) -> Column:
    """Block of a numeric trade id (ids // 1 000 000); -1 for any other id."""
    numeric = trade_id.rlike("^[0-9]{1,18}$")
    return F.when(numeric, F.floor(trade_id.cast("bigint") / F.lit(ID_BLOCK))).otherwise(F.lit(-1)).cast("long")


def start(job: TickJob, messages: DataFrame, checkpoint_dir: str,
          trigger: dict | None = None) -> StreamingQuery:
    """Start the tick job on a streaming DataFrame of raw messages."""
    writer = (messages.writeStream.foreachBatch(job.process)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return writer.start()


def run_available(spark: SparkSession, job: TickJob, messages: DataFrame, checkpoint_dir: str) -> None:
    """Process everything available now, then stop (backfills, tests)."""
    query = start(job, messages, checkpoint_dir, {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def committed_ticks(spark: SparkSession, job: TickJob) -> DataFrame:
    return read_committed(spark, job.path("ticks"), TICKS)


def committed_alerts(spark: SparkSession, job: TickJob) -> DataFrame:
    return read_committed(spark, job.path("alerts"), ALERTS)
