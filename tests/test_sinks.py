"""Archive and bar-store writers: layout, retention, idempotent merges."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tickforge.plans import history, store, ticks
from tickforge.sinks.archive import ARCHIVE_COLUMNS, archive_rows, retained_partitions, write_archive
from tickforge.sinks.bar_store import merge_bars, write_touched_partitions


def test_archive_write_retention_round_trip(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="archive-"), "ticks")
    rows = archive_rows(ticks.dedup_ticks(spark, sf001))
    write_archive(rows, path, dead_letter_path=path + "_dead")
    stored = spark.read.parquet(path)
    folders = [f for f in os.listdir(path) if not f.startswith(("_", "."))]
    assert folders and all(f.startswith("event_date=") for f in folders)
    got = {tuple(r) for r in stored.select(*ARCHIVE_COLUMNS).collect()}
    assert got == {tuple(r) for r in rows.select(*ARCHIVE_COLUMNS).collect()}
    as_of = 1_794_441_600_000
    kept = retained_partitions(stored, as_of, 7)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    want = [r for r in stored.collect()
            if (int(r.timestamp.timestamp()) * 1000) + 7 * 86_400_000 > as_of]
    assert kept.count() == len(want)


def test_archive_write_routes_bad_rows_to_dead_letter(spark):
    # Made-up rows: one good tick and one with a missing symbol.
    df = spark.createDataFrame(
        [("AAAUSDX", "1.5", "2", 1_793_577_600_000, "1", True), (None, "1.5", "2", 1_793_577_600_000, "2", False)],
        "symbol string, price string, quantity string, ts_ms bigint, trade_id string, is_buyer_maker boolean")
    df = (df.withColumn("price", F.col("price").cast("decimal(18,8)"))
          .withColumn("quantity", F.col("quantity").cast("decimal(18,8)"))
          .withColumn("event_time", F.timestamp_millis("ts_ms")))
    base = tempfile.mkdtemp(prefix="dead-")
    write_archive(archive_rows(df), os.path.join(base, "a"), os.path.join(base, "dead"))
    assert spark.read.parquet(os.path.join(base, "a")).count() == 1
    assert [r.dead_reason for r in spark.read.parquet(os.path.join(base, "dead")).collect()] == ["missing_symbol"]


def test_bar_merge_is_idempotent_and_rewrites_touched_partitions(spark, sf001):
    merged = store.kline_upsert_from_archive(spark, sf001)
    keys = merged.select("symbol", "interval", "open_time")
    assert keys.count() == keys.distinct().count()
    path = os.path.join(tempfile.mkdtemp(prefix="bars-"), "store")
    write_touched_partitions(merged, path)
    first = {tuple(r) for r in spark.read.parquet(path).collect()}
    again = merge_bars(spark.read.parquet(path).filter(F.col("source") == "store")
                       .drop("source", "open_date"),
                       spark.read.parquet(path).filter(F.col("source") == "ticks").drop("source", "open_date"))
    write_touched_partitions(again, path)
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == first


def test_tick_archive_write_reads_back_the_dedup_ticks(spark, sf001):
    back = history.tick_archive_write(spark, sf001)
    assert back.count() == ticks.dedup_ticks(spark, sf001).count()
    assert back.columns == ARCHIVE_COLUMNS + ["event_date"]


def test_archive_files_are_sorted_and_do_not_overlap(spark, sf001, tmp_path):
    path = str(tmp_path / "ticks")
    history.tick_archive_write(spark, sf001, path)
    rows = spark.read.parquet(path).select(
        F.col("event_date").alias("day"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"),
        F.col("symbol").alias("symbol"), F.col("timestamp").alias("time")).collect()
    files = {}
    for row in sorted(rows, key=lambda row: (row["day"], row["file"], row["at"])):
        files.setdefault((row["day"], row["file"]), []).append((row["symbol"].encode(), row["time"]))
    assert all(keys == sorted(keys) for keys in files.values())
    ranges = sorted((day, keys[0], keys[-1]) for (day, _), keys in files.items())
    assert all(one[0] != two[0] or one[2] <= two[1] for one, two in zip(ranges, ranges[1:]))


def test_tick_archive_written_twice_holds_each_tick_once(spark, sf001, tmp_path):
    path = str(tmp_path / "archive")
    first = history.tick_archive_write(spark, sf001, path).count()
    assert history.tick_archive_write(spark, sf001, path).count() == first == ticks.dedup_ticks(spark, sf001).count()


def test_kafka_records_map_to_raw_messages(spark):
    from tickforge.sources.kafka import as_raw_messages
    # Made-up Kafka records with the connector's column layout.
    recs = spark.createDataFrame(
        [(b"BTCUSDX", b'{"s":"BTCUSDX"}', 2, 7, None)],
        "key binary, value binary, partition int, offset long, timestamp timestamp")
    row = as_raw_messages(recs).first()
    assert row.msg_id == (2 << 48) + 7 and row.msg_key == "BTCUSDX" and row.payload == '{"s":"BTCUSDX"}'


def test_publish_to_message_table(spark, sf001):
    from tickforge.plans.alerts import publish_alert_json
    from tickforge.sinks.topics import publish
    path = os.path.join(tempfile.mkdtemp(prefix="topics-"), "messages")
    publish(publish_alert_json(spark, sf001), table_path=path)
    assert spark.read.parquet(path).filter(F.col("topic") == "alerts").count() > 0


def test_upsert_bars_rewrites_only_touched_partitions(spark, sf001):
    import time

    from tickforge.plans.live import replay_bars_from_messages
    from tickforge.sinks.bar_store import upsert_bars
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "bars")
    bars = (replay_bars_from_messages(spark, sf001)
            .select("symbol", "interval", "open_time", F.col("open").alias("open_price"),
                    F.col("high").alias("high_price"), F.col("low").alias("low_price"),
                    F.col("close").alias("close_price"), "volume", "vwap", "trade_count"))
    upsert_bars(bars, path)
    first = {tuple(r) for r in spark.read.parquet(path).drop("source").collect()}
    assert len(first) == bars.count()
    day = bars.select(F.min("open_time")).first()[0].date()
    files_before = {f: os.path.getmtime(os.path.join(dp, f)) for dp, _, fs in os.walk(path) for f in fs
                    if f.endswith(".parquet") and f"open_date={day}" not in dp}
    time.sleep(1)
    one_day = bars.filter(F.to_date("open_time") == F.lit(day)).withColumn("trade_count", F.col("trade_count") + 1)
    upsert_bars(one_day, path)
    upsert_bars(one_day, path)
    after = spark.read.parquet(path)
    assert after.count() == len(first)
    changed = after.filter(F.col("source") == "ticks").filter(F.to_date("open_time") == F.lit(day))
    assert changed.count() == one_day.count()
    files_after = {f: os.path.getmtime(os.path.join(dp, f)) for dp, _, fs in os.walk(path) for f in fs
                   if f.endswith(".parquet") and f"open_date={day}" not in dp}
    assert files_after == files_before


def test_archive_and_replay_upserts_compose(spark, sf001):
    from tickforge.plans.live import replay_into_store
    from tickforge.plans.store import upsert_archive_bars
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "bars")
    upsert_archive_bars(spark, sf001, path)
    n = spark.read.parquet(path).count()
    upsert_archive_bars(spark, sf001, path)
    assert spark.read.parquet(path).count() == n
    replay_into_store(spark, sf001, path)
    keys = spark.read.parquet(path).select("symbol", "interval", "open_time")
    assert keys.count() == keys.distinct().count() >= n
