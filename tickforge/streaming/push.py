"""Once-a-second push of live values to dashboards.

A rate source ticks every second (it generates rows in-process and opens no
connection); each trigger re-evaluates the push envelopes against the latest
stored values at that moment and hands them to ``deliver``, which would send
them to connected dashboards.  The envelopes themselves are the batch jobs
``live_bar_messages`` and ``live_alert_messages``, so the stream and the
batch queries cannot disagree.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickforge.plans.alerts import live_alert_messages
from tickforge.plans.store import live_bar_messages


def start_bar_push(spark: SparkSession, bars: Callable[[], DataFrame], symbols: Callable[[], DataFrame],
                   deliver: Callable[[DataFrame, int], None], checkpoint_dir: str,
                   interval: str = "1 second") -> StreamingQuery:
    """Every ``interval``, build bar envelopes as of now and call ``deliver(envelopes, batch_id)``.

    ``bars`` and ``symbols`` return the current bar store and symbol list (read
    fresh on each trigger, so upserts become visible).  The latest-bar table of the
    live job will do for ``bars`` and is much smaller than the whole store.
    """
    return _start(spark, lambda: live_bar_messages(bars(), symbols(), int(time.time() * 1000)),
                  deliver, checkpoint_dir, interval)


def start_alert_push(spark: SparkSession, alerts: Callable[[], DataFrame], symbols: Callable[[], DataFrame],
                     deliver: Callable[[DataFrame, int], None], checkpoint_dir: str,
                     interval: str = "1 second") -> StreamingQuery:
    """Every ``interval``, the envelopes of the latest alerts; ``alerts`` returns the alert
    history or the latest-alert table."""
    return _start(spark, lambda: live_alert_messages(alerts(), symbols()), deliver, checkpoint_dir, interval)


def _start(spark: SparkSession, envelopes: Callable[[], DataFrame], deliver: Callable[[DataFrame, int], None],
           checkpoint_dir: str, interval: str) -> StreamingQuery:
    def push(_: DataFrame, batch_id: int) -> None:
        deliver(envelopes(), batch_id)

    return (spark.readStream.format("rate").option("rowsPerSecond", 1).load()
            .writeStream.foreachBatch(push)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(processingTime=interval).start())
