"""The streaming jobs over batches without alerts and without valid messages (made-up trades)."""

from __future__ import annotations

import datetime

import pytest

from tickforge.plans.serving import latest_bar
from tickforge.schemas import TRADE_MESSAGES
from tickforge.sources.csv_lines import parse_csv_lines
from tickforge.streaming.live_job import LiveJob, committed_bars, published_bars
from tickforge.streaming.tick_job import TickJob, committed_alerts, committed_ticks

TRADE = '{"e":"aggTrade","s":"AAABBB","a":7,"p":"2.5","q":"4","T":1793577600000,"m":true}'


def batch(spark, *payloads):
    at = datetime.datetime(2026, 11, 2)
    return spark.createDataFrame([(i, 0, at, None, text) for i, text in enumerate(payloads)], TRADE_MESSAGES)


@pytest.mark.parametrize("kind", [TickJob, LiveJob])
def test_quiet_batches_pass(spark, tmp_path, kind):
    job = kind(out_dir=str(tmp_path / "out"))
    job.process(batch(spark, None, "no trade"), 0)
    assert committed_ticks(spark, job).count() == committed_alerts(spark, job).count() == 0
    job.process(batch(spark, TRADE, TRADE), 1)
    job.process(batch(spark, TRADE), 2)
    job.process(batch(spark, TRADE), 2)
    assert [r.trade_id for r in committed_ticks(spark, job).collect()] == ["7"]
    assert committed_alerts(spark, job).count() == 0
    if kind is LiveJob:
        assert sorted(r.interval for r in committed_bars(spark, job).collect()) == ["1h", "1m", "5m"]
        assert published_bars(spark, job).count() == 0
        later = TRADE.replace('"a":7', '"a":8').replace("1793577600000", "1793581300000")
        job.process(batch(spark, later), 3)
        job.process(batch(spark, later), 4)
        assert sorted(r.topic for r in published_bars(spark, job).collect()) == ["kline-1h", "kline-1m", "kline-5m"]
        latest = spark.read.parquet(job.path("latest_bar")).filter("batch_id = 3")
        assert {(r.expires_at - r.written_at).total_seconds() for r in latest.collect()} == {60.0}
        assert latest_bar(latest, "AAABBB", "1m").count() == 1
        assert latest_bar(latest, "AAABBB", "1m", now_ms=4_000_000_000_000).count() == 0


def test_number_with_a_control_character_skips_its_line_alone(spark):
    lines = [(1, "f", 2, "1,2,A/B,1.5\u0085,3"), (2, "f", 3, "1,2,A/B,1.5,3")]
    rows = parse_csv_lines(spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string"))
    assert 2 in [r.line_id for r in rows.collect()]
