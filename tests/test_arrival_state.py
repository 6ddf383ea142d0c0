"""The arrival-order detector gives the same alerts and state however a symbol's ticks are cut."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tickforge.operators.arrival_state import arrival_flash_crash


def plain_version(rows, state):
    """Alerting trades and the entries left, one symbol after another."""
    alerts, left = set(), []
    for symbol in {row[0] for row in rows} | {entry[0] for entry in state}:
        alive = [(ts, price) for name, ts, price in state if name == symbol]
        for row in sorted((r for r in rows if r[0] == symbol), key=lambda r: (r[3], r[4])):
            alive = [entry for entry in [*alive, (row[1], row[2])] if entry[0] >= row[1] - 10_000]
            low, high = min(p for _, p in alive), max(p for _, p in alive)
            if len(alive) > 1 and round((high - low) / low, 8) > Decimal("0.02"):
                alerts.add((symbol, row[5]))
        left += [(symbol, *entry) for entry in alive]
    return alerts, sorted(left)


@pytest.mark.parametrize("rows_per_part", [1, 9, 10**6])
def test_same_for_any_cut(spark, rows_per_part):
    rng = random.Random(3)
    # Made-up trades: many at once, some late, some ahead of the clock.
    rows = []
    for i in range(600):
        arrival = rng.randrange(0, 400_000, 250)
        ts = 10**12 + arrival + rng.choice([0, 0, 0, -30, -9000, -60_000, 25_000])
        rows.append((rng.choice(["AAA", "AAA", "AAA", "BBB"]), ts, Decimal(rng.randrange(990, 1012)),
                     datetime(2026, 11, 2) + timedelta(milliseconds=arrival), i, str(i), Decimal(1), Decimal(1)))
    ticks = spark.createDataFrame(rows, "symbol string, ts_ms long, price decimal(18,8), received_at timestamp, msg_id long, "
                                        "trade_id string, quantity decimal(18,8), amount decimal(37,16)")
    before = [("AAA", 10**12 - 5000, Decimal(1020)), ("CCC", 5, Decimal(7)), ("AAA", 10**12 + 200_000, Decimal(1015))]
    state = spark.createDataFrame([(s, i, ts, p) for i, (s, ts, p) in enumerate(before)],
                                  "symbol string, seq long, ts_ms long, price decimal(18,8)")
    walked = arrival_flash_crash(ticks, state, rows_per_part=rows_per_part).collect()
    alerts, left = plain_version(rows, before)
    assert {(row.symbol, row.trade_id) for row in walked if row.kind == "alert"} == alerts and alerts
    assert sorted((row.symbol, row.ts_ms, row.price) for row in walked if row.kind == "state") == left
