"""Read the stored tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table (parquet) from ``data_dir``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the files of one table that land in ``data_dir``.

    New files named like the table are picked up as they arrive; each file is
    read whole, in the order the file source lists them.
    """
    reader = (spark.readStream.schema(TABLES[name])
              .option("pathGlobFilter", f"{name}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(data_dir.rstrip("/"))


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a scan over all cores when it yields fewer splits than cores.

    Large inputs already arrive as many file splits and are left alone (no
    shuffle); a small input stored as one row group would otherwise run a
    CPU-heavy step such as JSON parsing in a single task.  Hashing on a unique
    ``key`` keeps the placement deterministic, so a retried task sees the same
    rows without the sort a round-robin split needs for that.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key) if key else df.repartition(cores)
    return df
