"""Keyed upsert into the bar store, rewriting only the touched partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.session import shared_dir

KEY = ["symbol", "interval", "open_time"]


def merge_bars(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keyed merge: every key of either side once; the new bar wins.

    One full outer join, so both sides are computed once.  Merging the same new
    bars again yields the same table.
    """
    values = [c for c in old.columns if c not in KEY]
    fresh = new.select(*KEY, *[F.col(c).alias(f"__new_{c}") for c in values], F.lit(True).alias("__new"))
    is_new = F.col("__new").isNotNull()
    return old.join(fresh, KEY, "full_outer").select(
        *KEY, *[F.when(is_new, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) for c in values],
        F.when(is_new, "ticks").otherwise("store").alias("source"))


def write_touched_partitions(merged: DataFrame, path: str) -> None:
    """Overwrite only the (interval, open date) partitions present in ``merged``.

    Dynamic partition overwrite replaces exactly the partitions the batch
    writes, so untouched days stay as they are and a retried write gives the
    same files' content.
    """
    (merged.withColumn("open_date", F.to_date("open_time"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("interval", "open_date").parquet(path))


def upsert_bars(new: DataFrame, path: str) -> None:
    """Upsert ``new`` bars (store layout, no ``source``) into the bar table at ``path``.

    Only the (interval, open date) partitions that ``new`` touches are read
    (partition pruning) and rewritten; all other partitions stay as they are.
    Running the same upsert twice leaves the same table.
    """
    spark = new.sparkSession
    shared_dir(spark)
    staged = new.withColumn("open_date", F.to_date("open_time"))
    touched = [(r["interval"], r["open_date"]) for r in
               staged.select("interval", "open_date").distinct().collect()]
    if not touched:
        return
    try:
        existing = spark.read.parquet(path)
    except Exception as exc:  # first write: no table yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        existing = None
    cond = None
    for interval, day in touched:
        c = (F.col("interval") == interval) & (F.col("open_date") == F.lit(day))
        cond = c if cond is None else (cond | c)
    fresh = staged.drop("open_date")
    if existing is not None:
        old = existing.filter(cond).drop("open_date", "source")
        merged = merge_bars(old.select(*fresh.columns), fresh)
    else:
        merged = fresh.withColumn("source", F.lit("ticks"))
    # Materialise before overwriting the partitions it was read from.
    merged = merged.checkpoint(eager=True)
    write_touched_partitions(merged, path)
