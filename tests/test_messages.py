"""Message-based jobs against plain-Python models of their rules."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

import models
from tickforge.plans import alerts, live, ticks
from tickforge.sources.tables import read_table


def order(t):
    """Tick order of the message stream: trade time, then arrival."""
    return (t["ts_ms"], t["received_at"], t["msg_id"])


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model_ticks(spark, data_dir):
    raw = read_table(spark, data_dir, "trade_messages").collect()
    out = []
    for r in raw:
        reason, t = models.parse_message(r.payload)
        if reason is None:
            t.update(msg_id=r.msg_id, received_at=r.received_at)
            out.append(t)
    return out


def test_valid_and_rejected_partition_the_messages(spark, data_dir):
    raw = read_table(spark, data_dir, "trade_messages")
    valid = ticks.normalize_trade_messages(spark, data_dir).select("msg_id")
    bad = ticks.rejected_trade_messages(spark, data_dir).select("msg_id")
    ids = {r.msg_id for r in raw.select("msg_id").collect()}
    v = [r.msg_id for r in valid.collect()]
    b = [r.msg_id for r in bad.collect()]
    assert len(v) + len(b) == len(ids)
    assert set(v) | set(b) == ids and not set(v) & set(b)


def test_reject_reasons_match_model(spark, data_dir):
    raw = {r.msg_id: r.payload for r in read_table(spark, data_dir, "trade_messages").collect()}
    for r in ticks.rejected_trade_messages(spark, data_dir).collect():
        assert r.reason == models.parse_message(raw[r.msg_id])[0], r.payload


def test_dedup_matches_model(spark, data_dir, model_ticks):
    want = {t["msg_id"] for t in models.first_arrivals(model_ticks)}
    got = [r.msg_id for r in ticks.dedup_ticks(spark, data_dir).select("msg_id").collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_dedup_is_idempotent(spark, data_dir):
    from tickforge.operators.dedup import first_arrivals
    once = ticks.dedup_ticks(spark, data_dir)
    assert first_arrivals(once).count() == once.count()


def test_large_orders_match_model(spark, data_dir, model_ticks):
    kept = models.first_arrivals(model_ticks)
    want = {(t["symbol"], t["trade_id"]) for t in kept if t["price"] * t["quantity"] > 50000}
    got = alerts.large_order_alerts(spark, data_dir).collect()
    assert {(r.symbol, r.trade_id) for r in got} == want
    assert len({r.alert_id for r in got}) == len(got)


def test_flash_crash_matches_model(spark, data_dir, model_ticks):
    want = models.flash_crash_frames(models.first_arrivals(model_ticks))
    got = {(r.symbol, r.trade_id): r.change_rate for r in alerts.flash_crash_alerts(spark, data_dir).collect()}
    assert got == want


def test_flash_crash_chunking_is_exact(spark, data_dir):
    from tickforge.operators.alerts import flash_crashes
    dedup = ticks.dedup_ticks(spark, data_dir)
    a = {tuple(r) for r in flash_crashes(dedup, ["received_at", "msg_id"], chunk_ms=20_000).collect()}
    b = {tuple(r) for r in flash_crashes(dedup, ["received_at", "msg_id"], chunk_ms=86_400_000).collect()}
    assert a == b


def test_late_tick_log_matches_model(spark, data_dir, model_ticks):
    marks = models.arrival_watermarks(model_ticks)
    want = {}
    for t in models.first_arrivals(model_ticks):
        m = marks[t["msg_id"]]
        if m is not None and t["ts_ms"] - t["ts_ms"] % 60000 + 60000 <= m - 5000:
            want[t["msg_id"]] = (m - 5000, m - t["ts_ms"])
    got = {r.msg_id: (r.watermark_ms, r.delay_ms) for r in live.late_tick_log(spark, data_dir).collect()}
    assert got == want


def test_late_drop_counts_total_equals_late_log(spark, data_dir):
    counts = live.late_drop_counts(spark, data_dir).collect()
    total_1m = sum(r.dropped for r in counts if r.interval == "1m")
    assert total_1m == live.late_tick_log(spark, data_dir).count()


def test_live_bars_match_model(spark, data_dir, model_ticks):
    marks = models.arrival_watermarks(model_ticks)
    kept = models.first_arrivals(model_ticks)
    got = {}
    for r in live.live_market_bars(spark, data_dir).collect():
        key = (r.interval, r.symbol, int(r.open_time.timestamp() * 1000))
        got[key] = (r.open, r.high, r.low, r.close, r.volume, r.vwap, r.trade_count)
    want = {}
    for label, width in (("1m", 60000), ("5m", 300000), ("1h", 3600000)):
        live_ticks = [t for t in kept if marks[t["msg_id"]] is None
                      or t["ts_ms"] - t["ts_ms"] % width + width > marks[t["msg_id"]] - 5000]
        for (sym, start), v in models.bars(live_ticks, width, order).items():
            want[(label, sym, start)] = v
    assert got == want


def test_replay_bars_match_model(spark, data_dir, model_ticks):
    kept = models.first_arrivals(model_ticks)
    want = {}
    for label, width in (("1m", 60000), ("5m", 300000), ("1h", 3600000)):
        for (sym, start), v in models.bars(kept, width, order).items():
            want[(label, sym, start)] = v
    got = {(r.interval, r.symbol, int(r.open_time.timestamp() * 1000)):
           (r.open, r.high, r.low, r.close, r.volume, r.vwap, r.trade_count)
           for r in live.replay_bars_from_messages(spark, data_dir).collect()}
    assert got == want


def test_tick_messages_parse_back(spark, data_dir):
    rows = ticks.publish_ticks_keyed(spark, data_dir).collect()
    valid = {r.msg_id: r for r in ticks.normalize_trade_messages(spark, data_dir).collect()}
    assert len(rows) == len(valid)
    for r in rows[:2000]:
        t = valid[r.msg_id]
        obj = json.loads(r.value)
        assert list(obj) == ["symbol", "price", "quantity", "timestamp", "trade_id", "is_buyer_maker"]
        assert r.key == t.symbol == obj["symbol"]
        assert Decimal(obj["price"]) == t.price and len(obj["price"].split(".")[1]) == 8
        assert Decimal(obj["quantity"]) == t.quantity
        assert obj["timestamp"] == t.ts_ms and obj["trade_id"] == t.trade_id
        assert obj["is_buyer_maker"] is t.is_buyer_maker
        assert " " not in r.value.replace(t.symbol, "").replace(t.trade_id, "")


def test_unlisted_symbol_ticks_match_model(spark, data_dir, model_ticks):
    listed = {r.symbol: r.status for r in read_table(spark, data_dir, "symbol_list").collect()}
    counts = {}
    for t in models.first_arrivals(model_ticks):
        if listed.get(t["symbol"]) != "TRADING":
            counts[t["symbol"]] = counts.get(t["symbol"], 0) + 1
    got = {r.symbol: (r.ticks, r.listed) for r in ticks.unlisted_symbol_ticks(spark, data_dir).collect()}
    assert got == {s: (n, s in listed) for s, n in counts.items()}


def test_latency_percentiles_within_rank_tolerance(spark, data_dir, model_ticks):
    import math
    from tickforge.plans import monitoring
    per_minute = {}
    for t in model_ticks:
        arrival = int(t["received_at"].timestamp() * 1000)
        per_minute.setdefault(arrival - arrival % 60000, []).append(arrival - t["ts_ms"])
    got = {int(r.minute_start.timestamp() * 1000): r for r in monitoring.latency_percentiles(spark, data_dir).collect()}
    assert set(got) == set(per_minute)
    for minute, lats in per_minute.items():
        lats.sort()
        r = got[minute]
        n = len(lats)
        assert r.ticks == n and r.max_ms == lats[-1]
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(lats) if x == v]
            assert ranks and min(abs(k - want) for k in ranks) <= slack, (minute, q, v)
