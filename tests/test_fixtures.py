"""Small hand-made cases for bars, dedup and the detectors, plus property tests.

Every tick here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import models
from tickforge.operators.alerts import flash_crashes, large_orders
from tickforge.operators.bars import arrival_tick_order, ohlcv_bars, partial_bars
from tickforge.operators.dedup import first_arrivals

T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
SCHEMA = ("msg_id bigint, received_at timestamp, symbol string, price decimal(18,8), "
          "quantity decimal(18,8), ts_ms bigint, trade_id string")


def utc_ms(t: dt.datetime) -> int:
    """Epoch ms of a timestamp returned by Spark (naive values are process-local time)."""
    return int(t.timestamp() * 1000)


def ticks_df(spark, rows):
    """rows: (price, quantity, ts_ms, trade_id[, arrival_ms]) for symbol BTCUSDT."""
    data = []
    for i, r in enumerate(rows):
        price, qty, ts, tid = r[:4]
        arrival = r[4] if len(r) > 4 else ts
        data.append((i + 1, T0 + dt.timedelta(milliseconds=arrival), "BTCUSDT", Decimal(str(price)),
                     Decimal(str(qty)), ts, tid))
    df = spark.createDataFrame(data, SCHEMA) if data else spark.createDataFrame([], SCHEMA)
    return (df.withColumn("event_time", F.timestamp_millis("ts_ms"))
            .withColumn("amount", F.col("price") * F.col("quantity")))


def one_bar(spark, rows, width=60_000):
    df = ticks_df(spark, rows)
    return ohlcv_bars(df, width, "1m", arrival_tick_order(df)).collect()


def test_bar_single_tick(spark):
    [b] = one_bar(spark, [(45000, 1.0, 1000, "t1")])
    assert b.open == b.high == b.low == b.close == Decimal("45000")
    assert b.volume == Decimal("1") and b.trade_count == 1 and b.vwap == Decimal("45000")


def test_bar_open_close_follow_time_not_arrival(spark):
    [b] = one_bar(spark, [(45200, 1, 2000, "a"), (45000, 1, 1000, "b"), (45100, 1, 3000, "c")])
    assert b.open == Decimal("45000") and b.close == Decimal("45100")


def test_bar_high_low_volume_vwap(spark):
    [b] = one_bar(spark, [(45000, 1.5, 1000, "a"), (45100, 2.5, 2000, "b"), (45200, 1.0, 3000, "c")])
    assert (b.high, b.low, b.volume) == (Decimal("45200"), Decimal("45000"), Decimal("5"))
    assert b.vwap == Decimal("45090")


def test_bar_ties_last_arrival_closes(spark):
    [b] = one_bar(spark, [(10, 1, 5000, "a", 1), (11, 1, 5000, "b", 2), (12, 1, 5000, "c", 3)])
    assert b.open == Decimal("10") and b.close == Decimal("12")


def test_first_wins_close_takes_first_of_latest_ties(spark):
    df = ticks_df(spark, [(10, 1, 5000, "a", 1), (11, 1, 5000, "b", 2), (9, 1, 4000, "c", 3)])
    [p] = partial_bars(df, 60_000, arrival_tick_order(df), first_wins_close=True).collect()
    assert p["last"]["v"] == Decimal("10") and p["first"]["v"] == Decimal("9")


def test_bar_boundary_tick_opens_next_window(spark):
    bars = one_bar(spark, [(1, 1, 59_999, "a"), (2, 1, 60_000, "b")])
    assert sorted((utc_ms(b.open_time), b.open) for b in bars) == [(0, Decimal("1")), (60_000, Decimal("2"))]


def test_bar_zero_volume_vwap_is_open(spark):
    [b] = one_bar(spark, [(7, 0, 1000, "a")])
    assert b.vwap == Decimal("7")


def test_empty_input_gives_no_bars(spark):
    assert one_bar(spark, []) == []


def test_dedup_cases(spark):
    assert first_arrivals(ticks_df(spark, [(1, 1, 1, "t1"), (1, 1, 2, "t2"), (1, 1, 3, "t3")])).count() == 3
    kept = first_arrivals(ticks_df(spark, [(1, 1, 1000, "t1"), (2, 1, 2000, "t1"), (3, 1, 3000, "t2")])).collect()
    assert sorted((r.trade_id, r.price) for r in kept) == [("t1", Decimal("1")), ("t2", Decimal("3"))]
    assert first_arrivals(ticks_df(spark, [(1, 1, 1, "t1")] * 3)).count() == 1
    assert first_arrivals(ticks_df(spark, [])).count() == 0


def test_large_order_threshold_is_strict(spark):
    df = ticks_df(spark, [(100, 600, 1, "a"), (100, 499, 2, "b"), (100, 500, 3, "c")])
    got = large_orders(df).collect()
    assert [(r.trade_id, r.severity, r.alert_type) for r in got] == [("a", "HIGH", "LARGE_ORDER")]


@pytest.mark.parametrize("rows,alerts", [
    ([(100, 1, 1000, "a"), (103, 1, 5000, "b")], {"b"}),
    ([(100, 1, 1000, "a"), (101, 1, 5000, "b")], set()),
    ([(100, 1, 1000, "a"), (105, 1, 16000, "b")], set()),
    ([(100, 1, 1000, "a"), (103, 1, 11000, "b")], {"b"}),          # exactly 10 000 ms old is inside
    ([(1, 1, 1000, "a"), (1.020000004, 1, 2000, "b")], set()),      # rounds to 0.02, not above
    ([(103, 1, 1000, "a"), (100, 1, 2000, "b")], {"b"}),            # drops alert too
])
def test_flash_crash_cases(spark, rows, alerts):
    got = flash_crashes(ticks_df(spark, rows), ["received_at", "msg_id"]).collect()
    assert {r.trade_id for r in got} == alerts
    assert all(r.severity == "CRITICAL" for r in got)


tick = st.tuples(
    st.decimals(min_value=Decimal("0.01"), max_value=Decimal("100000"), places=2),
    st.decimals(min_value=Decimal("0.001"), max_value=Decimal("100"), places=3),
    st.integers(min_value=1000, max_value=200_000),
    st.integers(min_value=0, max_value=8),
    st.integers(min_value=0, max_value=50))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(tick, min_size=1, max_size=40))
def test_property_bars_dedup_flash_match_models(spark, rows):
    data = [(p, q, ts, f"t{tid}", ts + lag) for p, q, ts, tid, lag in rows]
    df = ticks_df(spark, data)
    plain = [dict(symbol="BTCUSDT", price=Decimal(str(p)), quantity=Decimal(str(q)), ts_ms=ts,
                  trade_id=tid, msg_id=i + 1, received_at=T0 + dt.timedelta(milliseconds=arr))
             for i, (p, q, ts, tid, arr) in enumerate(data)]

    def order(t):
        return (t["ts_ms"], t["received_at"], t["msg_id"])

    want = models.bars(plain, 60_000, order)
    got = {("BTCUSDT", utc_ms(b.open_time)):
           (b.open, b.high, b.low, b.close, b.volume, b.vwap, b.trade_count)
           for b in ohlcv_bars(df, 60_000, "1m", arrival_tick_order(df)).collect()}
    assert got == want
    kept = first_arrivals(df)
    assert {r.msg_id for r in kept.collect()} == {t["msg_id"] for t in models.first_arrivals(plain)}
    crash = {r.trade_id: r.change_rate for r in
             flash_crashes(kept, ["received_at", "msg_id"], chunk_ms=20_000).collect()}
    want_crash = {k[1]: v for k, v in models.flash_crash_frames(models.first_arrivals(plain)).items()}
    assert crash == want_crash


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(tick, min_size=1, max_size=40), st.integers(min_value=0, max_value=40))
def test_property_arrival_walk_with_carried_state(spark, rows, cut):
    from tickforge.operators.arrival_state import arrival_flash_crash, flash_alert_rows, state_rows
    data = [(p, q, ts, f"t{i}", ts + lag) for i, (p, q, ts, _, lag) in enumerate(rows)]
    df = ticks_df(spark, data)
    plain = [dict(symbol="BTCUSDT", price=Decimal(str(p)), quantity=Decimal(str(q)), ts_ms=ts, trade_id=tid,
                  msg_id=i + 1, received_at=T0 + dt.timedelta(milliseconds=arr))
             for i, (p, q, ts, tid, arr) in enumerate(data)]
    order = sorted(plain, key=lambda t: (t["received_at"], t["msg_id"]))
    first_ids = {t["msg_id"] for t in order[:cut]}
    one = df.filter(F.col("msg_id").isin(list(first_ids) or [-1]))
    two = df.filter(~F.col("msg_id").isin(list(first_ids) or [-1]))
    walked1 = arrival_flash_crash(one, None).cache()
    walked2 = arrival_flash_crash(two, state_rows(walked1))
    got = {r.trade_id: r.change_rate for w in (walked1, walked2) for r in flash_alert_rows(w).collect()}
    want = {k[1]: v for k, v in models.arrival_flash_crash(plain).items()}
    assert got == want
