"""When the entries of a latest-value table were there: each until it was replaced or expired."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_end(entries: DataFrame, keys: Sequence[str], rank: Sequence[Column], life_ms: int = 60_000,
             chunk_ms: int = 3_600_000) -> DataFrame:
    """Adds ``end_ms``: when the next entry of the same ``keys`` was stored, ``life_ms`` after ``stored_ms`` at most.

    Of entries stored at the same time the first by ``rank`` stays.  A key with very
    many entries is cut into chunks of time; each chunk also gets the entries stored
    within ``life_ms`` after it, as no later one can matter to it.
    """
    if chunk_ms < life_ms:
        raise ValueError("chunk_ms must not be below life_ms")
    only = entries.withColumn("__rank", F.row_number().over(Window.partitionBy(*keys, "stored_ms").orderBy(*rank))).where(
        "__rank = 1").drop("__rank")
    chunk = F.floor(F.col("stored_ms") / F.lit(chunk_ms))
    own = F.struct(chunk.alias("chunk"), F.lit(True).alias("own"))
    seen_before = F.when(F.pmod("stored_ms", F.lit(chunk_ms)) < life_ms, F.struct((chunk - 1).alias("chunk"), F.lit(False).alias("own")))
    dealt = only.withColumn("__place", F.explode(F.array_compact(F.array(own, seen_before)))).withColumn("__chunk", F.col("__place.chunk"))
    following = F.lead("stored_ms").over(Window.partitionBy(*keys, "__chunk").orderBy("stored_ms"))
    return dealt.withColumn("end_ms", F.least(following, F.col("stored_ms") + life_ms)).where("__place.own").drop("__place", "__chunk")


def pushes(entries: DataFrame, every_ms: int = 1000) -> DataFrame:
    """The entries that were there at a multiple of ``every_ms``, with the first and last such time and their number.

    All times are timestamps; ``stored_at`` is that of ``stored_ms``.
    """
    first = F.ceil(F.col("stored_ms") / F.lit(every_ms)) * every_ms
    last = (F.ceil(F.col("end_ms") / F.lit(every_ms)) - 1) * every_ms
    return entries.withColumn("first_ms", first).withColumn("last_ms", last).where("first_ms <= last_ms").select(
        "*", F.timestamp_millis("stored_ms").alias("stored_at"), F.timestamp_millis("first_ms").alias("first_push"), F.timestamp_millis("last_ms").alias("last_push"),
        ((F.col("last_ms") - F.col("first_ms")) / every_ms + 1).cast("long").alias("pushes")).drop("first_ms", "last_ms")
