"""The push replay against a plain walk over the messages in order of arrival."""

from __future__ import annotations

import json

import models
import pytest

from tickforge.operators.expiry import pushes, with_end
from tickforge.plans.push_replay import dashboard_push_replay
from tickforge.sources.tables import read_table

WIDTHS = {"1m": 60_000, "5m": 300_000, "1h": 3_600_000}


def millis(time):
    return round(time.timestamp() * 1000)


def stored_entries(ticks, symbols):
    """{(type, symbol, interval): {stored_ms: (rank, alert type, entry time, price shown)}}, the best of each moment."""
    kept, marks, found = models.first_arrivals(ticks), models.arrival_watermarks(ticks), {}

    def store(key, when, *entry):
        at = found.setdefault(key, {})
        at[when] = max(at.get(when, entry), entry)

    crashes = models.arrival_flash_crash(kept)
    for tick in kept:
        if tick["symbol"] in symbols:
            key, when = ("alert", tick["symbol"], ""), millis(tick["received_at"])
            if tick["price"] * tick["quantity"] > 50_000:
                store(key, when, (tick["msg_id"], 0), "LARGE_ORDER", tick["ts_ms"], tick["price"])
            if (tick["symbol"], tick["trade_id"]) in crashes:
                store(key, when, (tick["msg_id"], 1), "FLASH_CRASH", tick["ts_ms"], tick["price"])
    steps, latest = [], -1
    for tick in sorted(ticks, key=lambda t: (t["received_at"], t["msg_id"])):
        if tick["ts_ms"] > latest:
            latest = tick["ts_ms"]
            steps.append((latest, millis(tick["received_at"])))
    for interval, width in WIDTHS.items():
        live = [t for t in kept if t["symbol"] in symbols and (
            marks[t["msg_id"]] is None or t["ts_ms"] - t["ts_ms"] % width + width > marks[t["msg_id"]] - 5000)]
        for (symbol, start), bar in models.bars(live, width, lambda t: (t["ts_ms"], t["received_at"], t["msg_id"])).items():
            when = next((arrival for ts, arrival in steps if ts >= start + width + 5000), None)
            if when is not None:
                store(("kline", symbol, interval), when, (start,), "", start, bar[3])
    return found


def test_replay_equals_a_walk_by_arrival(spark, odd_dir):
    ticks = []
    for row in read_table(spark, odd_dir, "trade_messages").collect():
        reason, tick = models.parse_message(row["payload"])
        if reason is None:
            ticks.append({**tick, "msg_id": row["msg_id"], "received_at": row["received_at"]})
    symbols = {row["symbol"] for row in read_table(spark, odd_dir, "symbol_list").where("push_enabled").collect()}
    expected = set()
    for (kind, symbol, interval), entries in stored_entries(ticks, symbols).items():
        times = sorted(entries)
        for when, following in zip(times, [*times[1:], float("inf")]):
            sent = [s for s in range(when // 1000, when // 1000 + 62) if when <= s * 1000 < min(following, when + 60_000)]
            if sent:
                _, alert_type, entry_time, price = entries[when]
                expected.add((kind, symbol, interval, when, alert_type or None, entry_time, sent[0], sent[-1], len(sent), price))
    found = set()
    rows = dashboard_push_replay(spark, odd_dir).collect()
    for row in rows:
        data = json.loads(row["message"], parse_float=models.Decimal)["data"]
        found.add((row["type"], row["symbol"], row["interval"], millis(row["stored_at"]), row["alert_type"], millis(row["entry_time"]),
                   millis(row["first_push"]) // 1000, millis(row["last_push"]) // 1000, row["pushes"],
                   data["close" if row["type"] == "kline" else "price"]))
    assert found == expected and len(rows) == len(expected)
    assert {row[0] for row in found} == {"kline", "alert"}


@pytest.mark.parametrize("chunk_ms", [60_000, 3_600_000])
def test_entries_end_when_replaced_or_expired(spark, chunk_ms):
    # Times made up for the test: replaced across a chunk's edge, expired, two at once, and one gone within a second.
    rows = [("A", 59_500, 1), ("A", 60_000, 2), ("A", 60_000, 3), ("A", 200_100, 4), ("A", 200_900, 5), ("B", 60_000, 6)]
    entries = with_end(spark.createDataFrame(rows, "symbol string, stored_ms long, n int"), ["symbol"], ["n"], chunk_ms=chunk_ms)
    assert {(row["n"], row["end_ms"]) for row in entries.collect()} == {
        (1, 60_000), (2, 120_000), (4, 200_900), (5, 260_900), (6, 120_000)}
    assert {(row["n"], row["pushes"]) for row in pushes(entries).collect()} == {(2, 60), (5, 60), (6, 60)}
