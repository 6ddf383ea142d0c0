"""Archive history queries and maintenance: history ticks, retention, archive writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators.latest import top_n_per_key
from tickforge.plans.store import busiest_symbol
from tickforge.plans.ticks import dedup_ticks
from tickforge.session import run_dir, stored
from tickforge.sinks.archive import ARCHIVE_COLUMNS, archive_rows, retained, write_archive
from tickforge.sources.tables import read_table

HISTORY_CAP = 10_000


def history_ticks(spark: SparkSession, data_dir: str, symbol: str | None = None,
                  start_ms: int = 1_793_836_800_000, end_ms: int = 1_793_858_400_000,
                  cap: int = HISTORY_CAP) -> DataFrame:
    """Archived ticks of one symbol in an inclusive time range, oldest first,
    capped at ``cap`` rows (repeats returned as stored).

    The symbol and time predicates reach the parquet scan.  Without ``symbol``
    the busiest symbol is used; default range 2026-11-05 00:00–06:00 UTC.
    """
    archive = read_table(spark, data_dir, "tick_archive")
    symbol = symbol if symbol is not None else busiest_symbol(archive)
    if not symbol or not symbol.strip():
        raise ValueError("symbol must not be blank")
    if start_ms <= 0 or end_ms <= 0 or start_ms > end_ms:
        raise ValueError("need 0 < start_ms <= end_ms")
    rows = archive.filter((F.col("symbol") == symbol)
                          & (F.col("timestamp") >= F.timestamp_millis(F.lit(start_ms)))
                          & (F.col("timestamp") <= F.timestamp_millis(F.lit(end_ms))))
    order = [F.col("timestamp"), F.length("trade_id"), F.col("trade_id"), F.col("price"),
             F.col("quantity"), F.col("is_buyer_maker")]
    capped = rows.orderBy(*order).limit(cap)
    ranked = top_n_per_key(capped.withColumn("__all", F.lit(1)), ["__all"], order, cap, rank_col="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "symbol", "price", "quantity",
                         F.unix_millis("timestamp").alias("timestamp"), "trade_id",
                         (F.col("is_buyer_maker") == 1).alias("is_buyer_maker"))


def archive_retention(spark: SparkSession, data_dir: str, as_of_ms: int = 1_794_441_600_000,
                      days: int = 7) -> DataFrame:
    """Archive rows kept by a ``days`` retention at ``as_of_ms`` (default 2026-11-12 UTC)."""
    return retained(read_table(spark, data_dir, "tick_archive"), as_of_ms, days).select(*ARCHIVE_COLUMNS)


def tick_archive_write(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Archive the deduplicated ticks into a day-partitioned store and read it back.

    ``out_path`` defaults to a new folder below the shared working folder; a second
    run with the same path replaces the days it writes.  The ticks are stored once
    first: sampling for the sort, the archive and the dead letters all read them.
    """
    path = out_path or run_dir(spark, "tick_archive")
    rows = stored(archive_rows(dedup_ticks(spark, data_dir)), "archive_rows")
    write_archive(rows, path, dead_letter_path=path + "_dead_letter", mode="overwrite")
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS, "event_date")
