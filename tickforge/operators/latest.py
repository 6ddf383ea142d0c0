"""Latest-version and top-N selections per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows per key by ``order`` (a total order).

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so at most ``n`` rows per key leave each map task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    name = rank_col or "__rank"
    out = df.withColumn(name, rank).filter(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def current_versions(store: DataFrame) -> DataFrame:
    """Collapse the append-only bar store to the greatest id per (symbol, interval, open_time)."""
    return top_n_per_key(store, ["symbol", "interval", "open_time"], [F.col("id").desc()], 1)
