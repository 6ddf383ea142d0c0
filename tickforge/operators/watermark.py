"""Arrival-order watermark: the greatest event time seen before each record.

For every record, M is the greatest ``value`` among records that arrived
strictly earlier in (arrival time, tie) order, over the whole input.  A single
global running window would put every row in one task, so the prefix maximum is
computed level by level:

  1. within each fine arrival chunk (one second by default), a running max
     over the rows before the current one;
  2. per fine chunk, the max over all earlier fine chunks of the same coarse
     chunk (one hour by default), from a window over the small chunk table;
  3. per coarse chunk, the max over all earlier coarse chunks, from a window
     over the even smaller coarse table.

Steps 2 and 3 work on one row per chunk, so their size depends on the time
span, not on the row count; the per-chunk result is joined back on the chunk
key with a sort-merge join that reuses the rows' existing partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_arrival_watermark(df: DataFrame, arrival: str = "received_at", tie: str = "msg_id",
                           value: str = "ts_ms", out: str = "max_before",
                           fine_ms: int = 1000, coarse_ms: int = 3_600_000) -> DataFrame:
    """Add ``out`` = max(``value``) over rows strictly earlier in (arrival, tie) order."""
    if coarse_ms % fine_ms:
        raise ValueError("coarse_ms must be a multiple of fine_ms")
    arrival_ms = F.unix_millis(arrival)
    staged = (df.withColumn("__fine", F.floor(arrival_ms / F.lit(fine_ms)))
              .withColumn("__coarse", F.floor(arrival_ms / F.lit(coarse_ms))))
    before = Window.unboundedPreceding
    in_fine = F.max(value).over(Window.partitionBy("__fine").orderBy(arrival, tie).rowsBetween(before, -1))
    staged = staged.withColumn("__in_fine", in_fine)

    fine = staged.groupBy("__coarse", "__fine").agg(F.max(value).alias("__m"))
    fine = fine.withColumn("__prior_in_coarse", F.max("__m").over(
        Window.partitionBy("__coarse").orderBy("__fine").rowsBetween(before, -1)))
    coarse = fine.groupBy("__coarse").agg(F.max("__m").alias("__cm"))
    coarse = coarse.withColumn("__prior_coarse", F.max("__cm").over(
        Window.orderBy("__coarse").rowsBetween(before, -1))).drop("__cm")
    prior = (fine.join(coarse, "__coarse")
             .select("__fine", F.greatest("__prior_in_coarse", "__prior_coarse").alias("__prior")))
    # The rows are already hash-partitioned and sorted on __fine by the window
    # above, so a sort-merge join shuffles only the small per-chunk side; its
    # size grows with the time span, so it is never broadcast unchecked.
    return (staged.join(prior.hint("merge"), "__fine")
            .withColumn(out, F.greatest("__in_fine", "__prior"))
            .drop("__fine", "__coarse", "__in_fine", "__prior"))
