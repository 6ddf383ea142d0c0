"""Raw trade messages from a Kafka topic (needs the spark-sql-kafka connector).

The message log delivers one aggregate-trade JSON text per record, keyed by
symbol.  This maps a Kafka record to the raw message layout the jobs expect:
the broker timestamp is the arrival time, and (partition, offset) gives a
message id that increases with arrival within a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Offsets stay below 2^48 per partition, so partition * 2^48 + offset is unique.
_OFFSET_BITS = 48


def as_raw_messages(records: DataFrame) -> DataFrame:
    """Kafka records (key, value, partition, offset, timestamp) as raw messages."""
    msg_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
    return records.select(
        msg_id.alias("msg_id"), F.col("partition").alias("log_partition"),
        F.col("timestamp").alias("received_at"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"))


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                   starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Streaming raw messages from ``topic``."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    try:
        return as_raw_messages(reader.load())
    except Exception as exc:
        if "kafka" in str(exc).lower() and "find" in str(exc).lower():
            raise RuntimeError("the Kafka source needs the spark-sql-kafka package on the classpath") from exc
        raise
