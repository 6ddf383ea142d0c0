"""Physical-plan properties the jobs rely on for scale."""

from __future__ import annotations

import re

import pytest

from tickforge.operators import arrival_state
from tickforge.plans import alert_review, alerts, archive, history, live, push_replay, store, ticks


@pytest.fixture(scope="module")
def static_spark(spark):
    """Plans as planned statically (adaptive execution re-plans at run time)."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_multi_width_bars_scan_the_archive_once(static_spark, sf001):
    text = plan(archive.multi_interval_bars(static_spark, sf001))
    assert text.count("FileScan parquet") == 1 and text.count("Exchange hashpartitioning") == 3


def test_dedup_limits_each_key_before_the_shuffle(static_spark, sf001):
    text = plan(ticks.dedup_ticks(static_spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "hashpartitioning(symbol" in text


def test_history_reads_push_symbol_and_time_to_the_scan(static_spark, sf001):
    text = plan(history.history_ticks(static_spark, sf001, symbol="AAAUSDX"))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(timestamp), EqualTo(symbol,AAAUSDX)" in text
    assert "TakeOrderedAndProject" in text


def test_retention_filter_reaches_the_scan(static_spark, sf001):
    assert "GreaterThanOrEqual(timestamp" in plan(history.archive_retention(static_spark, sf001))


def test_bar_upsert_reads_archive_and_store_once_each(static_spark, sf001):
    assert plan(store.kline_upsert_from_archive(static_spark, sf001)).count("FileScan parquet") == 2


def test_flash_windows_share_one_exchange_and_one_scan(static_spark, sf001):
    text = plan(alerts.archive_alert_backfill(static_spark, sf001))
    assert text.count("FileScan parquet") == 1
    assert text.count("hashpartitioning(symbol#") >= 1 and "__chunk" in text


def test_watermark_joins_chunk_maxima_without_broadcasting_them(static_spark, sf001):
    text = plan(live.late_tick_log(static_spark, sf001))
    assert "SortMergeJoin [__fine" in text


def test_running_values_take_each_row_once(static_spark):
    # A frame that reaches to the end of its partition is summed up anew for every row.
    rows = static_spark.range(3).selectExpr(
        "'A' as symbol", "id as part", "id as msg_id", "id as ts_ms", "id as max_before", "id as minute",
        "cast(1 as decimal(18,8)) as price", "timestamp_millis(id) as received_at")
    for found in (arrival_state.outlasting(rows, 10_000), push_replay.closing_times(rows, rows)):
        text = plan(found).lower()
        assert "windowspecdefinition" in text and "unboundedfollowing" not in text


def test_backtest_slides_over_minutes_not_ticks(static_spark, sf001):
    frames = re.findall(r"rangeframe, (-?\d+), (-?\d+)", plan(alert_review.alert_backtest(static_spark, sf001)).lower())
    assert frames and all(int(last) - int(first) < 15 for first, last in frames)
