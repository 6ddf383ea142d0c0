"""Day-partitioned tick archive: write, retention, dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.epoch import DAY_MS, utc_date

ARCHIVE_COLUMNS = ["symbol", "price", "quantity", "timestamp", "trade_id", "is_buyer_maker"]


def archive_rows(ticks: DataFrame) -> DataFrame:
    """Typed ticks in archive layout: trade time as timestamp, maker flag as 0/1,
    and the UTC trade date as the partition column."""
    return ticks.select(
        "symbol", "price", "quantity", F.col("event_time").alias("timestamp"), "trade_id",
        F.col("is_buyer_maker").cast("tinyint").alias("is_buyer_maker"),
        utc_date(F.col("ts_ms")).alias("event_date"))


def split_writable(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows the archive accepts, dead letters with a reason)."""
    problem = (F.when(F.col("symbol").isNull() | (F.length("symbol") == 0), "missing_symbol")
               .when(F.col("trade_id").isNull(), "missing_trade_id")
               .when(F.col("price").isNull() | F.col("quantity").isNull(), "missing_value")
               .when(F.col("timestamp").isNull() | F.col("event_date").isNull(), "missing_time"))
    staged = rows.withColumn("dead_reason", problem)
    return (staged.filter(F.col("dead_reason").isNull()).drop("dead_reason"),
            staged.filter(F.col("dead_reason").isNotNull()))


def write_archive(rows: DataFrame, path: str, dead_letter_path: str | None = None,
                  mode: str = "append") -> None:
    """Write archive rows partitioned by event_date, sorted within each partition by
    (symbol, timestamp) so parquet min/max statistics skip row groups for
    symbol and time-range reads.  Unwritable rows go to the dead-letter table.

    Mode "append" adds to the days that are there; "overwrite" replaces exactly the
    days that ``rows`` has, so writing the same rows again changes nothing."""
    good, dead = split_writable(rows)
    # Range partitioning on (date, symbol, time) splits a busy day or symbol
    # over many tasks while each file still covers a narrow, sorted key range.
    # The sort begins with the date, or the writer would sort by date once more and lose the rest.
    (good.repartitionByRange("event_date", "symbol", "timestamp")
     .sortWithinPartitions("event_date", "symbol", "timestamp")
     .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))
    if dead_letter_path:
        (dead.write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy("dead_reason").parquet(dead_letter_path))


def retained(archive: DataFrame, as_of_ms: int, days: int = 7) -> DataFrame:
    """Rows that survive retention: a row expires when its time, truncated to the
    second, plus ``days`` is at or before ``as_of_ms``.

    The bare column is compared with a constant, so the filter reaches the scan."""
    first_kept_second = (as_of_ms - days * DAY_MS) // 1000 + 1
    return archive.filter(F.col("timestamp") >= F.timestamp_seconds(F.lit(first_kept_second)))


def retained_partitions(archive: DataFrame, as_of_ms: int, days: int = 7) -> DataFrame:
    """Retention over a day-partitioned archive: days that have fully expired are
    pruned by a partition filter (never read), and only the day that is partly
    expired is filtered row by row."""
    keep_after = as_of_ms - days * DAY_MS
    first_day = keep_after // DAY_MS
    return retained(archive.filter(F.col("event_date") >= F.date_from_unix_date(F.lit(first_day))),
                    as_of_ms, days)
