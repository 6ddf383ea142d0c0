"""Streaming tick job: many micro-batches and a restart give the batch results."""

from __future__ import annotations

import bisect
import os
import tempfile
from datetime import UTC

import pytest
from pyspark.sql import functions as F

import models
from tickforge.plans import ticks
from tickforge.sources.tables import read_table, stream_table
from tickforge.streaming.tick_job import TickJob, committed_alerts, committed_ticks, run_available


def land_in_arrival_slices(spark, data_dir, landing, slices):
    """Write the message table as files cut by arrival time, oldest first."""
    raw = read_table(spark, data_dir, "trade_messages")
    bounds = raw.selectExpr("percentile_approx(unix_millis(received_at), array(%s))" %
                            ",".join(str((i + 1) / slices) for i in range(slices - 1))).first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(slices):
        part = raw
        if edges[i] is not None:
            part = part.filter(F.unix_millis("received_at") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.unix_millis("received_at") <= edges[i + 1])
        out = os.path.join(landing, f"slice-{i:03d}")
        part.coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


@pytest.fixture(scope="module")
def slices(spark, sf001):
    base = tempfile.mkdtemp(prefix="landing-")
    return base, land_in_arrival_slices(spark, sf001, base, 6)


def _stage(spark, paths, target):
    """Expose the given slices to the stream as files named like the table."""
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                name = f"trade_messages-{os.path.basename(p)}.parquet"
                os.link(os.path.join(p, f), os.path.join(target, name))


def test_stream_over_slices_with_restart_equals_batch(spark, sf001, slices):
    _, paths = slices
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    job = TickJob(out_dir=os.path.join(work, "out"))
    checkpoint = os.path.join(work, "checkpoint")
    _stage(spark, paths[:3], landing)
    run_available(spark, job, stream_table(spark, landing, "trade_messages", max_files_per_trigger=1), checkpoint)
    _stage(spark, paths[3:], landing)
    run_available(spark, job, stream_table(spark, landing, "trade_messages", max_files_per_trigger=1), checkpoint)

    got = {tuple(r) for r in committed_ticks(spark, job).collect()}
    want = {tuple(r) for r in ticks.dedup_ticks(spark, sf001).collect()}
    assert got == want

    raw = read_table(spark, sf001, "trade_messages").collect()
    valid = []
    for r in raw:
        reason, t = models.parse_message(r.payload)
        if reason is None:
            t.update(msg_id=r.msg_id, received_at=r.received_at)
            valid.append(t)
    kept = models.first_arrivals(valid)
    alerts = committed_alerts(spark, job).collect()
    crash = {(a.symbol, a.trade_id): a.change_rate for a in alerts if a.alert_type == "FLASH_CRASH"}
    assert crash == models.arrival_flash_crash(kept)
    large = {(a.symbol, a.trade_id) for a in alerts if a.alert_type == "LARGE_ORDER"}
    assert large == {(t["symbol"], t["trade_id"]) for t in kept if t["price"] * t["quantity"] > 50000}
    assert len({a.alert_id for a in alerts}) == len(alerts)
    latest = spark.read.parquet(job.path("latest_alert"))
    last = latest.filter(F.col("batch_id") == latest.agg(F.max("batch_id")).first()[0])
    assert last.count() == len({a.symbol for a in alerts})


def test_live_job_over_slices_equals_batch_live_bars(spark, sf001, slices):
    from tickforge.plans import live
    from tickforge.streaming.live_job import LiveJob, committed_bars, published_bars
    _, paths = slices
    work = tempfile.mkdtemp(prefix="live-")
    landing = os.path.join(work, "landing")
    job = LiveJob(out_dir=os.path.join(work, "out"), alerts=False)
    _stage(spark, paths, landing)
    run_available(spark, job, stream_table(spark, landing, "trade_messages", max_files_per_trigger=2),
                  os.path.join(work, "checkpoint"))
    got = {tuple(r) for r in committed_bars(spark, job).collect()}
    want = {tuple(r) for r in live.live_market_bars(spark, sf001).collect()}
    assert got == want
    late = spark.read.parquet(job.path("late_ticks"))
    wanted = live.late_tick_log(spark, sf001)
    assert {tuple(r) for r in late.select(*wanted.columns).collect()} == {tuple(r) for r in wanted.collect()}
    archived = spark.read.parquet(job.path("archive")).count()
    assert archived == ticks.dedup_ticks(spark, sf001).count()

    # A bar is published once, by the first valid tick 5 s past its window's end.
    clock = []
    for tick in sorted(ticks.normalize_trade_messages(spark, sf001).collect(), key=lambda t: (t.received_at, t.msg_id)):
        if not clock or tick.ts_ms > clock[-1][0]:
            clock.append((tick.ts_ms, tick.received_at))
    expected = {}
    for bar in want:
        end = (bar[3] - bar[2]).total_seconds()
        due = int(bar[2].replace(tzinfo=UTC).timestamp() + round(end)) * 1000 + 5000
        place = bisect.bisect_left(clock, due, key=lambda step: step[0])
        if place < len(clock):
            expected[bar[:3]] = clock[place][1]
    published = published_bars(spark, job).collect()
    assert {(r.symbol, r.interval, r.open_time): r.published_at for r in published} == {
        (symbol, interval, start): at for (symbol, interval, start), at in expected.items()}
    assert len(published) == len(expected)


def test_bar_push_trigger_delivers_envelopes(spark, sf001):
    import time

    from tickforge.plans.store import current_bars
    from tickforge.streaming.push import start_bar_push
    delivered = []
    query = start_bar_push(spark, lambda: current_bars(spark, sf001, "1m", "5m", "1h"),
                           lambda: read_table(spark, sf001, "symbol_list"),
                           lambda df, bid: delivered.append((bid, df.columns)),
                           os.path.join(tempfile.mkdtemp(prefix="push-"), "checkpoint"))
    try:
        deadline = time.time() + 60
        while len(delivered) < 2 and time.time() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    assert len(delivered) >= 2
    assert delivered[0][1] == ["symbol", "interval", "open_time", "message"]


def test_alert_push_trigger_delivers_the_latest_alerts(spark, sf001):
    import time

    from tickforge.plans.alerts import push_alert_messages
    from tickforge.streaming.push import start_alert_push
    delivered = []
    query = start_alert_push(spark, lambda: read_table(spark, sf001, "alert_history"),
                             lambda: read_table(spark, sf001, "symbol_list"),
                             lambda df, bid: delivered.append({tuple(r) for r in df.collect()}),
                             os.path.join(tempfile.mkdtemp(prefix="push-"), "checkpoint"))
    try:
        deadline = time.time() + 60
        while len(delivered) < 2 and time.time() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    assert len(delivered) >= 2
    assert delivered[0] == {tuple(r) for r in push_alert_messages(spark, sf001).collect()}


def test_one_large_batch_equals_the_plain_model(spark, sf001):
    work = tempfile.mkdtemp(prefix="whole-")
    job = TickJob(out_dir=os.path.join(work, "out"))
    run_available(spark, job, stream_table(spark, sf001, "trade_messages"), os.path.join(work, "checkpoint"))
    got = {tuple(r) for r in committed_ticks(spark, job).collect()}
    assert got == {tuple(r) for r in ticks.dedup_ticks(spark, sf001).collect()}
    raw = read_table(spark, sf001, "trade_messages").collect()
    valid = []
    for r in raw:
        reason, t = models.parse_message(r.payload)
        if reason is None:
            t.update(msg_id=r.msg_id, received_at=r.received_at)
            valid.append(t)
    crash = {(a.symbol, a.trade_id): a.change_rate for a in committed_alerts(spark, job).collect()
             if a.alert_type == "FLASH_CRASH"}
    assert crash == models.arrival_flash_crash(models.first_arrivals(valid))


def test_valid_ticks_table_partitioned_by_trade_date(spark, sf001):
    work = tempfile.mkdtemp(prefix="valid-")
    job = TickJob(out_dir=os.path.join(work, "out"), alerts=False)
    run_available(spark, job, stream_table(spark, sf001, "trade_messages"), os.path.join(work, "checkpoint"))
    folders = [f for f in os.listdir(job.path("valid")) if not f.startswith(("_", "."))]
    assert folders and all(f.startswith("trade_date=") for f in folders)
    got = spark.read.parquet(job.path("valid")).select("msg_id")
    assert got.count() == ticks.normalize_trade_messages(spark, sf001).count() == got.distinct().count()
