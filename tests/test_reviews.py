"""Incidents, backtest, lost trades and bar corrections against plain Python versions."""

from __future__ import annotations

import bisect
import random
from collections import defaultdict
from datetime import UTC
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tickforge.plans import live
from tickforge.plans.alert_review import alert_backtest, alert_incidents, price_after
from tickforge.plans.monitoring import missing_trade_ranges, number_gaps
from tickforge.plans.ticks import dedup_ticks
from tickforge.sources.tables import read_table


@pytest.fixture(scope="module")
def history(spark, odd_dir):
    return read_table(spark, odd_dir, "alert_history").collect()


def test_incidents(spark, odd_dir, history):
    stored = defaultdict(int)
    for row in history:
        stored[tuple(row)[1:]] += 1
    by_symbol = defaultdict(list)
    for values, copies in stored.items():
        alert = dict(zip(history[0].__fields__[1:], values))
        by_symbol[alert["symbol"]].append((alert["timestamp"], alert, copies))
    expected = set()
    for symbol, alerts in by_symbol.items():
        alerts.sort(key=lambda a: a[0])
        spell = []
        for entry in [*alerts, None]:
            if spell and (entry is None or entry[0] - spell[-1][0] > 60_000):
                prices = [a["price"] for _, a, _ in spell if a["price"] is not None]
                expected.add((symbol, spell[0][0], spell[-1][0], len(spell), sum(c for _, _, c in spell),
                              tuple(sorted({a["alert_type"] for _, a, _ in spell})),
                              any(a["severity"] == "CRITICAL" for _, a, _ in spell),
                              min(prices, default=None), max(prices, default=None)))
                spell = []
            spell.append(entry)
    found = alert_incidents(spark, odd_dir).collect()
    assert {(*row[:5], tuple(row[5]), *row[6:]) for row in found} == expected and len(found) == len(expected)


def test_a_minute_between_alerts_continues_an_incident(spark, tmp_path, odd_dir, history):
    first = history[0].asDict()
    rows = [{**first, "alert_id": str(i), "timestamp": at} for i, at in enumerate((10**12, 10**12 + 60_000, 10**12 + 120_001))]
    spark.createDataFrame(rows, read_table(spark, odd_dir, "alert_history").schema).write.parquet(f"{tmp_path}/alert_history.parquet")
    assert sorted(row.alerts for row in alert_incidents(spark, str(tmp_path)).collect()) == [1, 2]


def test_backtest(spark, odd_dir, history):
    ticks = defaultdict(set)
    for t in read_table(spark, odd_dir, "tick_archive").collect():
        at = round(t.timestamp.replace(tzinfo=UTC).timestamp() * 1000)
        ticks[t.symbol].add((at, len(t.trade_id), t.trade_id, t.price, t.quantity, t.is_buyer_maker))
    ticks = {symbol: sorted(some) for symbol, some in ticks.items()}
    expected = []
    for alert in history:
        mine = ticks.get(alert.symbol, [])
        start = bisect.bisect_left(mine, (alert.timestamp + 1,))
        base = mine[start - 1][3] if start else None
        for minutes in (1, 5, 15):
            after = [t[3] for t in mine[start:bisect.bisect_left(mine, (alert.timestamp + minutes * 60_000 + 1,))]]
            change = None
            if after and base:
                change = ((after[-1] - base) / base).quantize(Decimal("0.00000001"), ROUND_HALF_UP)
            expected.append((alert.alert_id, minutes, alert.alert_type, alert.symbol, base, len(after),
                             after[-1] if after else None, min(after, default=None), max(after, default=None), change))
    found = [tuple(row) for row in alert_backtest(spark, odd_dir).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_horizons_end_within_minutes(spark):
    # Made-up trades and alerts, many of them at or next to the edges of minutes.
    rng = random.Random(5)
    near = [minute * 60_000 + rng.choice([-1, 0, 1, rng.randrange(60_000)]) for minute in rng.choices(range(100, 125), k=300)]
    ticks = [(at, Decimal(rng.randrange(1, 99)), f"{i:03}") for i, at in enumerate(near[:200])]
    ticks.sort(key=lambda tick: (tick[0], tick[2]))
    expected = set()
    for at in near[200:]:
        before = [price for ts, price, _ in ticks if ts <= at]
        for minutes in (1, 2, 15):
            after = [price for ts, price, _ in ticks if at < ts <= at + minutes * 60_000]
            expected.add((str(at), minutes, before[-1] if before else None, len(after), after[-1] if after else None,
                          min(after, default=None), max(after, default=None)))
    found = price_after(
        spark.createDataFrame([(str(at), "LARGE_ORDER", "A", at) for at in set(near[200:])], "alert_id string, alert_type string, symbol string, timestamp long"),
        spark.createDataFrame([("A", *tick) for tick in ticks], "symbol string, ts_ms long, price decimal(18,8), trade_id string"), (1, 2, 15))
    rows = found.select("alert_id", "horizon_minutes", "base_price", "ticks", "end_price", "low", "high").collect()
    assert {tuple(row) for row in rows} == expected and len(rows) == len(expected)


@pytest.mark.parametrize("block", [1, 10, 10**6])
def test_number_gaps(spark, odd_dir, block):
    rows = dedup_ticks(spark, odd_dir).collect()
    present = defaultdict(dict)
    for row in sorted(rows, key=lambda r: (r.received_at, r.msg_id)):
        if row.trade_id.isascii() and row.trade_id.isdigit() and int(row.trade_id) < 2**63:
            present[row.symbol].setdefault(int(row.trade_id), row.event_time)
    expected = set()
    for symbol, times in present.items():
        numbers = sorted(times)
        expected |= {(symbol, a + 1, b - 1, b - a - 1, times[a], times[b]) for a, b in zip(numbers, numbers[1:]) if b > a + 1}
    found = number_gaps(dedup_ticks(spark, odd_dir), block).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_missing_ranges_name_listed_symbols(spark, odd_dir):
    listed = {row.symbol for row in read_table(spark, odd_dir, "symbol_list").collect()}
    found = missing_trade_ranges(spark, odd_dir).collect()
    assert found and all(row.listed == (row.symbol in listed) for row in found)


def test_corrections_turn_live_bars_into_full_ones(spark, odd_dir):
    bars = {tuple(row)[:3]: tuple(row) for row in live.live_market_bars(spark, odd_dir).collect()}
    full = {tuple(row)[:3]: tuple(row) for row in live.replay_bars_from_messages(spark, odd_dir).collect()}
    corrections = live.live_bar_corrections(spark, odd_dir).collect()
    for row in corrections:
        before = bars.get(row[:3])
        assert row.action == ("update" if before else "insert")
        assert row.late_ticks == row.trade_count - (before[10] if before else 0) > 0
        bars[row[:3]] = tuple(row)[:-2]
    assert corrections and bars == full
    corrected = spark.createDataFrame(list(bars.values()), live.replay_bars_from_messages(spark, odd_dir).schema)
    assert live.bar_corrections(corrected, live.replay_bars_from_messages(spark, odd_dir)).count() == 0
