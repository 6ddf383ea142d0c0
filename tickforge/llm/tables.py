"""Reading documents and walking Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stands for a null document id inside the operators; below every real id.
NO_ID = -(2**63)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text) alone: null ids become ``NO_ID``, null texts empty."""
    return docs.select(
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(docs["text"], F.lit("")).alias("text"))


def public_id(column: str = "doc_id") -> F.Column:
    """The id as it was given: ``NO_ID`` turns back into null."""
    return F.when(F.col(column) != NO_ID, F.col(column)).alias(column)


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                 max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text (one row at least).

    At the end, Arrow's freed memory goes back to the system: Python workers live on
    from task to task and would keep it.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        yield from slices(batch, pc.binary_length(batch.column(column)), max_bytes)
    pa.default_memory_pool().release_unused()


def slices(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices whose ``sizes`` add up to about ``most`` (one row at least)."""
    part = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        yield batch.slice(start, stop - start)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Start of each run of ``counts`` items, and the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
