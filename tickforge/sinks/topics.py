"""Topic messages: to Kafka when the connector is present, else to a table.

Message frames have ``topic``, an optional ``key`` and ``value`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(messages: DataFrame, bootstrap_servers: str | None = None, table_path: str | None = None) -> None:
    """Send each row to its topic (Kafka), or append it to a message table."""
    cols = [c for c in ("topic", "key", "value") if c in messages.columns]
    frame = messages.select(*cols)
    if bootstrap_servers:
        (frame.selectExpr("topic", *(["CAST(key AS STRING) AS key"] if "key" in cols else []),
                          "CAST(value AS BINARY) AS value")
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
    elif table_path:
        frame.write.mode("append").partitionBy("topic").parquet(table_path)
    else:
        raise ValueError("give bootstrap_servers or table_path")
