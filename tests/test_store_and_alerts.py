"""Bar-store, alert-history and CSV jobs against plain-Python models."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import models
from tickforge.plans import alerts, csv, store
from tickforge.sources.tables import read_table

AS_OF = 1_794_441_600_000


def ms(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def current(spark, data_dir):
    best = {}
    for r in read_table(spark, data_dir, "kline_store").collect():
        key = (r.symbol, r.interval, r.open_time)
        if key not in best or r.id > best[key].id:
            best[key] = r
    return best


def test_cooldown_matches_sequential_walk(spark, data_dir):
    flagged = store.vwap_divergence_alerts(spark, data_dir).collect()
    by_symbol = {}
    for r in flagged:
        by_symbol.setdefault(r.symbol, []).append(r.timestamp)
    want = {(s, t) for s, ts in by_symbol.items() for t in models.cooldown(ts)}
    got = [(r.symbol, r.timestamp) for r in store.vwap_divergence_cooldown(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_cooldown_handles_irregular_gaps(spark):
    from tickforge.operators.alerts import cooldown
    # Made-up alert times with gaps shorter than, equal to and longer than 60 s.
    times = [0, 30_000, 60_000, 90_000, 120_000, 200_000, 260_000, 320_000, 400_000]
    rows = [("S", dt.datetime(2026, 1, 1), "VWAP_BULLISH", "HIGH", t, Decimal("1.0"), Decimal("1.0"),
             Decimal("1.0")) for t in times]
    df = spark.createDataFrame(rows, "symbol string, open_time timestamp, alert_type string, severity string, "
                                     "timestamp bigint, mean_price decimal(38,10), vwap decimal(18,8), "
                                     "amount decimal(18,8)")
    got = sorted(r.timestamp for r in cooldown(df).collect())
    assert got == models.cooldown(times)


def test_latest_kline_upsert(spark, data_dir, current):
    want = {}
    for (sym, itv, t), r in current.items():
        if itv in ("1m", "5m", "1h") and ((sym, itv) not in want or t > want[(sym, itv)]):
            want[(sym, itv)] = t
    got = store.latest_kline_upsert(spark, data_dir).collect()
    assert {(r.symbol, r.interval): r.open_time for r in got} == want
    for r in got:
        assert r.store_key == f"kline:{r.symbol}:{r.interval}:latest"
        assert r.expires_at - r.written_at == dt.timedelta(seconds=60)


def test_market_digest(spark, data_dir, current):
    got = {r.symbol: r for r in store.market_digest(spark, data_dir).collect()}
    ones = {}
    for (sym, itv, t), r in current.items():
        if itv == "1m":
            ones.setdefault(sym, []).append(r)
    assert set(got) == set(ones)
    for sym, rows in ones.items():
        rows = sorted(rows, key=lambda r: r.open_time)[-30:]
        lines = [f"Time: {r.open_time.astimezone(dt.timezone.utc).strftime('%Y-%m-%dT%H:%M:%S')}.000Z, "
                 f"Close: {r.close_price:f}, Vol: {r.volume:f}, VWAP: {r.vwap:f}" for r in rows]
        assert got[sym].digest == "\n".join(lines) and got[sym].bars == len(rows)


def test_kline_json_and_push(spark, data_dir, current):
    lengths = {"1m": 60_000, "5m": 300_000, "1h": 3_600_000}
    rows = store.publish_kline_json(spark, data_dir).collect()
    assert len(rows) == sum(1 for k in current if k[1] in lengths)
    for r in rows[:500]:
        obj = json.loads(r.value, parse_float=Decimal)
        assert list(obj) == ["symbol", "interval", "openTime", "closeTime", "open", "high", "low",
                             "close", "volume", "vwap", "tradeCount"]
        assert obj["closeTime"] == obj["openTime"] + lengths[r.interval] - 1
        assert r.topic == "kline-" + r.interval and " " not in r.value.replace(r.symbol, "")
        for k in ("open", "high", "low", "close", "volume", "vwap"):
            assert re.search(f'"{k}":-?[0-9]+[.][0-9]{{8}}[,}}]', r.value), (k, r.value)
    pushed = {r.symbol for r in read_table(spark, data_dir, "symbol_list").collect() if r.push_enabled}
    as_of = AS_OF - 30_000
    want = {}
    for (sym, itv, t), r in current.items():
        if sym in pushed and itv in lengths and ms(t) + lengths[itv] <= as_of:
            if (sym, itv) not in want or t > want[(sym, itv)]:
                want[(sym, itv)] = t
    want = {k: t for k, t in want.items() if as_of < ms(t) + lengths[k[1]] + 60_000}
    got = store.push_messages(spark, data_dir).collect()
    assert {(r.symbol, r.interval): r.open_time for r in got} == want
    for r in got:
        msg = json.loads(r.message)
        assert list(msg) == ["type", "symbol", "interval", "data"] and msg["type"] == "kline"


def test_alert_feed(spark, data_dir):
    rows = [r for r in read_table(spark, data_dir, "alert_history").collect() if r.alert_type == "LARGE_ORDER"]
    rows.sort(key=lambda r: (-r.timestamp, r.alert_id))
    got = alerts.alert_feed(spark, data_dir).orderBy("rank").collect()
    assert [r.alert_id for r in got] == [r.alert_id for r in rows[:100]]
    for g in got:
        v = float(g.amount)
        text = (f"{v / 1e6:.2f}M" if v > 1e6 else f"{v / 1e3:.2f}K" if v > 1000 else f"{v:.2f}")
        assert g.amount_text == text
        s = (AS_OF - g.timestamp) // 1000
        if s < 60:
            assert g.age_text == f"{s}s ago"
        elif s // 60 < 60:
            assert g.age_text == f"{s // 60}m ago"
        else:
            t = dt.datetime.fromtimestamp(g.timestamp / 1000, dt.timezone.utc)
            assert g.age_text == t.strftime("%H:%M") + " (U)"


def test_alert_json_and_push(spark, data_dir):
    stored = {r.alert_id: r for r in read_table(spark, data_dir, "alert_history").collect()}
    rows = alerts.publish_alert_json(spark, data_dir).collect()
    assert len(rows) == len(stored)
    for r in rows[:1000]:
        obj = json.loads(r.value, parse_float=Decimal)
        a = stored[r.alert_id]
        assert list(obj) == ["alertId", "alertType", "symbol", "timestamp", "severity", "price", "quantity", "amount"]
        assert obj["amount"] == a.amount and obj["price"] == a.price and obj["timestamp"] == a.timestamp
    pushed = {r.symbol for r in read_table(spark, data_dir, "symbol_list").collect() if r.push_enabled}
    latest = {}
    for a in stored.values():
        if a.symbol in pushed:
            k = (a.timestamp, a.alert_id)
            if a.symbol not in latest or k > (latest[a.symbol].timestamp, latest[a.symbol].alert_id):
                latest[a.symbol] = a
    got = alerts.push_alert_messages(spark, data_dir).collect()
    assert {r.symbol: r.alert_id for r in got} == {s: a.alert_id for s, a in latest.items()}


def test_csv_parse_and_report(spark, data_dir):
    lines = read_table(spark, data_dir, "tick_csv_lines").collect()
    want = {}
    for r in lines:
        if r.line_no == 1 and "timestamp" in r.line:
            continue
        f = r.line.split(",")
        while f and f[-1] == "":
            f.pop()
        if len(f) < 5:
            continue
        f = [x.strip("".join(chr(c) for c in range(33))) for x in f]
        try:
            p, v = float(f[3]), float(f[4])
        except ValueError:
            continue
        if any(s.lower().lstrip("+-") in ("nan", "inf", "infinity") for s in (f[3], f[4])) or \
                not all(map(lambda x: abs(x) < float("inf"), (p, v))) or "_" in f[3] + f[4]:
            continue
        want[r.line_id] = (f[2], p, v)
    got = {r.line_id: (r.symbol, r.price, r.volume) for r in csv.csv_tick_parse(spark, data_dir).collect()}
    assert got == want
    report = {r.line for r in csv.csv_vwap_report(spark, data_dir).collect()}
    typed = csv.csv_vwap_by_symbol(spark, data_dir).collect()
    assert len(report) == len(typed)
    for t in typed:
        assert any(line.startswith(t.symbol + "\tTotal Volume: ") for line in report)


def test_csv_report_example(spark):
    # Example ticks from the batch VWAP report's documentation.
    rows = [("BTC/USDT", 64000.50, 1.5), ("BTC/USDT", 64100.00, 0.8), ("BTC/USDT", 64300.20, 2.0),
            ("BTC/USDT", 64250.00, 1.2)]
    df = spark.createDataFrame(rows, "symbol string, price double, volume double")
    lines = [r.line for r in csv.vwap_report_lines(csv.csv_vwap(df)).collect()]
    assert lines == ["BTC/USDT\tTotal Volume: 5.50, VWAP: 64178.3909"]


def test_archive_backfill_matches_model(spark, data_dir):
    rows = {tuple(r) for r in read_table(spark, data_dir, "tick_archive").collect()}
    ticks = [dict(symbol=r[0], price=r[1], quantity=r[2], ts_ms=ms(r[3]), trade_id=r[4], maker=r[5])
             for r in rows]

    def order(t):
        return (t["ts_ms"], len(t["trade_id"]), t["trade_id"], t["price"], t["quantity"], t["maker"])

    crash = models.flash_crash_frames(ticks, order=order)
    got = alerts.archive_alert_backfill(spark, data_dir).collect()
    got_crash = {(r.symbol, r.trade_id): r.change_rate for r in got if r.alert_type == "FLASH_CRASH"}
    assert got_crash == crash
    large = {(t["symbol"], t["trade_id"], t["ts_ms"]) for t in ticks if t["price"] * t["quantity"] > 50000}
    assert {(r.symbol, r.trade_id, r.timestamp) for r in got if r.alert_type == "LARGE_ORDER"} == large


def test_history_pages_tile_the_range(spark, data_dir):
    store_rows = read_table(spark, data_dir, "kline_store").collect()
    sym = store.busiest_symbol(read_table(spark, data_dir, "kline_store"))
    want = sorted((r for r in store_rows if r.symbol == sym and r.interval == "1m"
                   and 1_791_849_600_000 <= ms(r.open_time) <= 1_794_441_600_000),
                  key=lambda r: (r.open_time, r.id))
    pages = []
    for page in range(0, len(want) // 40 + 2):
        pages += [r.id for r in store.history_klines_page(spark, data_dir, page=page, size=40).collect()]
    assert pages == [r.id for r in want]
    with pytest.raises(ValueError):
        store.history_klines_page(spark, data_dir, symbol=" ")


@pytest.mark.parametrize("minutes", [15, 5, 7])
def test_recent_klines_equal_rollup_in_window(spark, data_dir, minutes):
    from tickforge.functions.epoch import interval_label
    from tickforge.operators.bars import rollup_stored_bars
    sym = store.busiest_symbol(read_table(spark, data_dir, "kline_store"))
    lookback = max(minutes * 200 * 60_000, 2 * 3_600_000)
    for as_of in (AS_OF, AS_OF - 7 * 86_400_000 + 60_000):
        got = [tuple(r) for r in store.recent_klines(spark, data_dir, minutes=minutes, as_of_ms=as_of).collect()]
        if minutes == 5:
            base = store.current_bars(spark, data_dir, "5m").select(
                "symbol", "open_time", F.col("open_price").alias("open"), F.col("high_price").alias("high"),
                F.col("low_price").alias("low"), F.col("close_price").alias("close"), "volume", "vwap",
                "trade_count")
        else:
            base = rollup_stored_bars(store.current_bars(spark, data_dir, "1m"), minutes * 60_000,
                                      interval_label(minutes)).drop("interval", "bars")
        want = sorted(tuple(r) for r in base.filter(F.col("symbol") == sym).collect()
                      if as_of - lookback <= ms(r.open_time) <= as_of)
        assert got == want


def test_csv_files_to_report_text(spark, tmp_path):
    from tickforge.sinks.text import write_lines
    from tickforge.sources.csv_lines import csv_lines_from_files, parse_csv_lines
    # Made-up tick files: a BOM header, CRLF ends, a short row, junk numbers.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(
        "﻿timestamp,tradeId,symbol,price,volume\r\n1,T1,BTC/USDT,64000.50,1.5\r\n"
        "2,T2,BTC/USDT,64100.00,0.8\r\n3,T3,BTC/USDT,N/A,1\r\n4,T4,ETH\r\n".encode())
    (tmp_path / "in" / "b.csv").write_text("5,T5,BTC/USDT,64300.20,2.0\n6,T6,BTC/USDT,64250.00,1.2,extra\n\n")
    lines = csv_lines_from_files(spark, str(tmp_path / "in"))
    assert lines.count() == 8 and lines.select("line_id").distinct().count() == 8
    parsed = parse_csv_lines(lines)
    assert parsed.count() == 4
    report = csv.vwap_report_lines(csv.csv_vwap(parsed))
    write_lines(report, str(tmp_path / "out"), files=1)
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert text == "BTC/USDT\tTotal Volume: 5.50, VWAP: 64178.3909\n"


def test_csv_lines_are_numbered_across_splits(spark, tmp_path):
    from tickforge.sources.csv_lines import csv_lines_from_files
    # Made-up lines of very different lengths, some blank, with and without carriage returns.
    texts = {name: [f"{i},{'x' * (i * 37 % 400)}" + "\r" * (i % 2) if i % 7 else "" for i in range(count)]
             for name, count in (("long.csv", 3000), ("short.csv", 1))}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "20000")
    try:
        rows = csv_lines_from_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set(setting, usual)
    found = {(row.file_name.rsplit("/", 1)[1], row.line_no): row.line for row in rows}
    assert found == {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}
    assert len(rows) == len({row.line_id for row in rows}) == 3001


def test_alert_history_gets_each_alert_of_the_archive_once(spark, sf001, tmp_path):
    path = str(tmp_path / "history")
    alerts.backfill_alert_history(spark, sf001, path)
    first = spark.read.parquet(path).collect()
    assert len({row.alert_id for row in first}) == len(first) == alerts.archive_alert_backfill(spark, sf001).count()
    # A history that lacks some of them, as after a stopped run.
    partial = str(tmp_path / "partial")
    spark.read.parquet(path).where("pmod(hash(alert_id), 3) > 0").write.parquet(partial)
    for _ in range(2):
        alerts.backfill_alert_history(spark, sf001, partial)
        assert sorted(map(tuple, spark.read.parquet(partial).collect()), key=str) == sorted(map(tuple, first), key=str)


def test_alert_times_in_a_chosen_zone(spark, sf001):
    from datetime import datetime
    from zoneinfo import ZoneInfo
    zone = ZoneInfo("Asia/Kolkata")
    rows = [r for r in alerts.alert_feed(spark, sf001, "", zone="Asia/Kolkata", as_of_ms=AS_OF + 86_400_000).collect()]
    assert rows and all(r.age_text == datetime.fromtimestamp(r.timestamp / 1000, zone).strftime("%H:%M (L)") for r in rows)


def test_widen_keeps_values_beyond_declared_precision(spark, sf001):
    from tickforge.functions.decimals import widen
    store_rows = read_table(spark, sf001, "kline_store").filter(F.col("volume") > 10**10)
    rows = store_rows.select("volume", widen(F.col("volume")).alias("w")).collect()
    assert rows and all(r.w == r.volume for r in rows)
    assert store_rows.select(widen(F.col("volume")).alias("w")).schema["w"].dataType.simpleString() == "decimal(38,8)"


def test_latest_lookups(spark, data_dir, current):
    from tickforge.plans.serving import latest_alert, latest_bar
    table = store.latest_kline_upsert(spark, data_dir, written_at_ms=AS_OF)
    sym, itv = next((k[0], k[1]) for k in current if k[1] == "1m")
    hit = latest_bar(table, sym, itv, now_ms=AS_OF + 59_000).collect()
    assert len(hit) == 1 and hit[0].symbol == sym and hit[0].interval == itv
    assert latest_bar(table, sym, itv, now_ms=AS_OF + 60_000).count() == 0
    alerts_table = alerts.latest_alert_per_symbol(spark, data_dir)
    some = alerts_table.first()
    assert [r.alert_id for r in latest_alert(alerts_table, some.symbol).collect()] == [some.alert_id]
    with pytest.raises(ValueError):
        latest_alert(alerts_table, "  ")
