"""Bar-store jobs: current versions, rollups, checks, chart buffers and messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.decimals import widen
from tickforge.functions.epoch import INTERVAL_MS, check_minutes, interval_label, iso_utc_millis
from tickforge.functions.jsontext import json_decimal, json_integer, json_object, json_string
from tickforge.operators.alerts import cooldown, vwap_divergence
from tickforge.operators.bars import rollup_stored_bars
from tickforge.operators.latest import current_versions, top_n_per_key
from tickforge.sources.tables import read_table

STORE_BAR_COLUMNS = ["open_time", "open_price", "high_price", "low_price", "close_price",
                     "volume", "vwap", "trade_count"]
LIVE_INTERVALS = ("1m", "5m", "1h")


def kline_store_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every stored bar (greatest id per symbol, interval, open_time)."""
    return current_versions(read_table(spark, data_dir, "kline_store"))


def current_bars(spark: SparkSession, data_dir: str, *intervals: str) -> DataFrame:
    """Current stored bars of the given intervals.

    The interval filter is applied before the latest-version window, which is
    legal because the interval is part of the window key, so only the needed
    intervals are read past the scan filter.
    """
    store = read_table(spark, data_dir, "kline_store")
    if intervals:
        store = store.filter(F.col("interval").isin(*intervals))
    return current_versions(store)


def bars_rollup_from_1m(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Roll the current stored 1m bars up to N-minute bars without the ticks."""
    check_minutes(minutes)
    return rollup_stored_bars(current_bars(spark, data_dir, "1m"), minutes * 60_000,
                              interval_label(minutes))


def interval_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current 1h bar, the sums of the current 5m and 1m bars of that hour."""
    cur = current_bars(spark, data_dir, *LIVE_INTERVALS)
    hour = F.unix_millis("open_time") - F.pmod(F.unix_millis("open_time"), F.lit(INTERVAL_MS["1h"]))
    is5, is1 = F.col("interval") == "5m", F.col("interval") == "1m"
    zero = F.lit(0).cast("decimal(38,8)")
    sums = (cur.filter(F.col("interval").isin("5m", "1m"))
            .groupBy("symbol", F.timestamp_millis(hour).alias("open_time"))
            .agg(F.sum(F.when(is5, F.col("volume"))).cast("decimal(38,8)").alias("volume_5m"),
                 F.sum(F.when(is1, F.col("volume"))).cast("decimal(38,8)").alias("volume_1m"),
                 F.sum(F.when(is5, F.col("trade_count"))).alias("count_5m"),
                 F.sum(F.when(is1, F.col("trade_count"))).alias("count_1m"),
                 F.count(F.when(is5, 1)).alias("bars_5m"),
                 F.count(F.when(is1, 1)).alias("bars_1m")))
    hours = cur.filter(F.col("interval") == "1h").select(
        "symbol", "open_time", widen(F.col("volume")).alias("volume_1h"),
        F.col("trade_count").alias("count_1h"))
    out = hours.join(sums, ["symbol", "open_time"], "left").select(
        "symbol", "open_time", "volume_1h",
        F.coalesce("volume_5m", zero).alias("volume_5m"), F.coalesce("volume_1m", zero).alias("volume_1m"),
        "count_1h", F.coalesce("count_5m", F.lit(0)).cast("bigint").alias("count_5m"),
        F.coalesce("count_1m", F.lit(0)).cast("bigint").alias("count_1m"),
        F.coalesce("bars_5m", F.lit(0)).cast("bigint").alias("bars_5m"),
        F.coalesce("bars_1m", F.lit(0)).cast("bigint").alias("bars_1m"))
    complete = ((F.col("volume_1h") == F.col("volume_5m")) & (F.col("volume_5m") == F.col("volume_1m"))
                & (F.col("count_1h") == F.col("count_5m")) & (F.col("count_5m") == F.col("count_1m")))
    return out.withColumn("complete", complete)


def newest_bars_per_symbol(spark: SparkSession, data_dir: str, n: int = 501) -> DataFrame:
    """The newest ``n`` current 1m bars of every symbol, rank 1 = newest."""
    cur = current_bars(spark, data_dir, "1m")
    ranked = top_n_per_key(cur, ["symbol"], [F.col("open_time").desc()], n, rank_col="rank")
    return ranked.select("symbol", F.col("rank").cast("int").alias("rank"), *STORE_BAR_COLUMNS)


def market_digest(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Per symbol, a text digest of its last ``n`` 1m bars (oldest line first)."""
    cur = current_bars(spark, data_dir, "1m")
    last = top_n_per_key(cur, ["symbol"], [F.col("open_time").desc()], n)
    line = F.concat(F.lit("Time: "), iso_utc_millis(F.unix_millis("open_time")),
                    F.lit(", Close: "), F.col("close_price").cast("string"),
                    F.lit(", Vol: "), F.col("volume").cast("string"),
                    F.lit(", VWAP: "), F.coalesce(F.col("vwap").cast("string"), F.lit("N/A")))
    lines = F.array_sort(F.collect_list(F.struct(F.col("open_time").alias("t"), line.alias("l"))))
    return (last.groupBy("symbol")
            .agg(lines.alias("__lines"))
            .select("symbol", F.size("__lines").cast("int").alias("bars"),
                    F.array_join(F.transform("__lines", lambda x: x["l"]), "\n").alias("digest")))


def busiest_symbol(df: DataFrame) -> str:
    """The symbol with the most rows (ties to the smallest text); a tiny result."""
    row = (df.groupBy("symbol").count()
           .orderBy(F.col("count").desc(), F.col("symbol")).limit(1).collect())
    if not row:
        raise ValueError("table has no rows")
    return row[0]["symbol"]


def _check_range(symbol: str, start_ms: int, end_ms: int) -> None:
    if not symbol or not symbol.strip():
        raise ValueError("symbol must not be blank")
    if start_ms <= 0 or end_ms <= 0:
        raise ValueError("time bounds must be positive epoch milliseconds")


def history_klines_page(spark: SparkSession, data_dir: str, symbol: str | None = None,
                        interval: str = "1m", start_ms: int = 1_791_849_600_000,
                        end_ms: int = 1_794_441_600_000, page: int = 1, size: int = 500,
                        ) -> DataFrame:
    """One page of stored bars (all versions) for a symbol and interval in an
    inclusive open-time range, ordered by open_time then id.

    Without ``symbol`` the busiest symbol of the store is used.  ``size`` is
    capped at 5000.  Defaults: 2026-10-13 to 2026-11-12 UTC, page 1 (the second
    page), 500 rows.
    """
    store = read_table(spark, data_dir, "kline_store")
    symbol = symbol if symbol is not None else busiest_symbol(store)
    _check_range(symbol, start_ms, end_ms)
    if not interval or not interval.strip():
        raise ValueError("interval must not be blank")
    if size < 1 or page < 0:
        raise ValueError("page must be >= 0 and size >= 1")
    size = min(size, 5000)
    t = F.unix_millis("open_time")
    rows = store.filter((F.col("symbol") == symbol) & (F.col("interval") == interval)
                        & (F.col("open_time") >= F.timestamp_millis(F.lit(start_ms)))
                        & (F.col("open_time") <= F.timestamp_millis(F.lit(end_ms))))
    return (rows.orderBy("open_time", "id").offset(page * size).limit(size)
            .select("id", "symbol", "interval", t.alias("open_time"), "open_price", "high_price",
                    "low_price", "close_price", "volume", "vwap", "trade_count"))


def recent_klines(spark: SparkSession, data_dir: str, symbol: str | None = None,
                  minutes: int = 15, as_of_ms: int = 1_794_441_600_000) -> DataFrame:
    """Chart bars for any minute interval: native 1m/5m/1h bars, else 1m bars rolled up.

    Keeps bars with as_of − lookback ≤ open_time ≤ as_of, where lookback is
    max(N × 200 minutes, 2 hours).  Default as_of: 2026-11-12 00:00 UTC.
    """
    check_minutes(minutes)
    store = read_table(spark, data_dir, "kline_store")
    symbol = symbol if symbol is not None else busiest_symbol(store)
    lookback = max(minutes * 200 * 60_000, 2 * 3_600_000)
    native = {1: "1m", 5: "5m", 60: "1h"}.get(minutes)
    lo, hi = F.timestamp_millis(F.lit(as_of_ms - lookback)), F.timestamp_millis(F.lit(as_of_ms))
    mine = store.filter(F.col("symbol") == symbol)
    if native:
        bars = (current_versions(mine.filter(F.col("interval") == native))
                .select("symbol", "open_time", F.col("open_price").alias("open"),
                        F.col("high_price").alias("high"), F.col("low_price").alias("low"),
                        F.col("close_price").alias("close"),
                        widen(F.col("volume")).alias("volume"),
                        widen(F.col("vwap")).alias("vwap"), "trade_count"))
    else:
        width = minutes * 60_000
        # Only 1m bars of buckets that can start inside the window are needed,
        # all of each such bucket (a bucket starting at as_of runs past it).
        first_bucket = (as_of_ms - lookback) - ((as_of_ms - lookback) % width)
        end_bucket = as_of_ms - (as_of_ms % width) + width
        ones = current_versions(mine.filter(
            (F.col("interval") == "1m")
            & (F.col("open_time") >= F.timestamp_millis(F.lit(first_bucket)))
            & (F.col("open_time") < F.timestamp_millis(F.lit(end_bucket)))))
        bars = rollup_stored_bars(ones, width, interval_label(minutes)).select(
            "symbol", "open_time", "open", "high", "low", "close", "volume", "vwap", "trade_count")
    return bars.filter((F.col("open_time") >= lo) & (F.col("open_time") <= hi)).orderBy("open_time")


def bar_json(interval_ms: Column) -> Column:
    """Bar object of the per-interval bar topics (store columns in scope)."""
    open_ms = F.unix_millis("open_time")
    return json_object(
        ("symbol", json_string(F.col("symbol"))),
        ("interval", json_string(F.col("interval"))),
        ("openTime", json_integer(open_ms)),
        ("closeTime", json_integer(open_ms + interval_ms - F.lit(1))),
        ("open", json_decimal(F.col("open_price"))),
        ("high", json_decimal(F.col("high_price"))),
        ("low", json_decimal(F.col("low_price"))),
        ("close", json_decimal(F.col("close_price"))),
        ("volume", json_decimal(F.col("volume"))),
        ("vwap", json_decimal(F.col("vwap"))),
        ("tradeCount", json_integer(F.col("trade_count"))))


def interval_ms_col() -> Column:
    expr = None
    for label in LIVE_INTERVALS:
        expr = (F.when(F.col("interval") == label, F.lit(INTERVAL_MS[label])) if expr is None
                else expr.when(F.col("interval") == label, F.lit(INTERVAL_MS[label])))
    return expr


def publish_kline_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current 1m/5m/1h bars as JSON messages for the 'kline-<interval>' topics."""
    cur = current_bars(spark, data_dir, *LIVE_INTERVALS)
    return cur.select("symbol", "interval", "open_time",
                      F.concat(F.lit("kline-"), F.col("interval")).alias("topic"),
                      bar_json(interval_ms_col()).alias("value"))


def bar_envelope() -> Column:
    """Push envelope of a bar (store columns in scope)."""
    return json_object(("type", F.lit('"kline"')), ("symbol", json_string(F.col("symbol"))),
                       ("interval", json_string(F.col("interval"))), ("data", bar_json(interval_ms_col())))


def live_bar_messages(bars: DataFrame, symbols: DataFrame, as_of_ms: int | Column) -> DataFrame:
    """Push envelopes of the latest closed, unexpired bar per pushed symbol and interval."""
    as_of = as_of_ms if isinstance(as_of_ms, Column) else F.lit(as_of_ms)
    length = interval_ms_col()
    end = F.unix_millis("open_time") + length
    pushed = symbols.filter(F.col("push_enabled")).select("symbol").distinct()
    closed = (bars.join(pushed, "symbol", "left_semi")
              .filter(F.col("interval").isin(*LIVE_INTERVALS) & (end <= as_of)))
    latest = top_n_per_key(closed, ["symbol", "interval"], [F.col("open_time").desc()], 1)
    live = latest.filter(as_of < F.unix_millis("open_time") + length + F.lit(60_000))
    return live.select("symbol", "interval", "open_time", bar_envelope().alias("message"))


def push_messages(spark: SparkSession, data_dir: str, as_of_ms: int = 1_794_441_570_000) -> DataFrame:
    """Once-a-second push envelopes of live bars for dashboard symbols.

    Default as_of: 2026-11-11 23:59:30 UTC.
    """
    cur = current_bars(spark, data_dir, *LIVE_INTERVALS)
    return live_bar_messages(cur, read_table(spark, data_dir, "symbol_list"), as_of_ms)


def latest_kline_upsert(spark: SparkSession, data_dir: str, written_at_ms: int | None = None) -> DataFrame:
    """Latest current bar per (symbol, interval) keyed 'kline:S:I:latest', with a 60 s expiry."""
    cur = current_bars(spark, data_dir, *LIVE_INTERVALS)
    latest = top_n_per_key(cur, ["symbol", "interval"], [F.col("open_time").desc()], 1)
    written = F.current_timestamp() if written_at_ms is None else F.timestamp_millis(F.lit(written_at_ms))
    return latest.select(
        F.concat(F.lit("kline:"), F.col("symbol"), F.lit(":"), F.col("interval"), F.lit(":latest")).alias("store_key"),
        "symbol", "interval", *STORE_BAR_COLUMNS,
        written.alias("written_at"),
        (written + F.expr("INTERVAL 60 SECONDS")).alias("expires_at"))


def vwap_divergence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """VWAP_BULLISH alerts on current stored 1m bars."""
    return vwap_divergence(current_bars(spark, data_dir, "1m"))


def vwap_divergence_cooldown(spark: SparkSession, data_dir: str, gap_ms: int = 60_000) -> DataFrame:
    """VWAP divergence alerts thinned by a per-symbol cooldown."""
    return cooldown(vwap_divergence_alerts(spark, data_dir), gap_ms)


BAR_VALUE_COLUMNS = [("open", "open_price"), ("high", "high_price"), ("low", "low_price"),
                     ("close", "close_price"), ("volume", "volume"), ("vwap", "vwap"),
                     ("trade_count", "trade_count")]


def recomputed_store_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """1m, 5m, 1h and 1d bars from the tick archive, in store column names."""
    from tickforge.plans.archive import standard_bars
    bars = standard_bars(spark, data_dir)
    return bars.select("symbol", "interval", "open_time",
                       *[F.col(a).alias(b) for a, b in BAR_VALUE_COLUMNS])


def kline_upsert_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars recomputed from the archive upserted into the current bar store by key."""
    from tickforge.sinks.bar_store import merge_bars
    new = recomputed_store_bars(spark, data_dir)
    old = (kline_store_current(spark, data_dir)
           .select("symbol", "interval", "open_time",
                   *[F.col(b) for _, b in BAR_VALUE_COLUMNS])
           .withColumn("volume", widen(F.col("volume")))
           .withColumn("vwap", widen(F.col("vwap"))))
    return merge_bars(old, new)


def bar_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key where stored and recomputed bars disagree, or exist on one side only."""
    key = ["symbol", "interval", "open_time"]
    computed = recomputed_store_bars(spark, data_dir).select(
        *key, *[F.col(b).alias(f"c_{a}") for a, b in BAR_VALUE_COLUMNS], F.lit(True).alias("__c"))
    stored = kline_store_current(spark, data_dir).select(
        *key, *[F.col(b).alias(f"s_{a}") for a, b in BAR_VALUE_COLUMNS], F.lit(True).alias("__s"))
    joined = computed.join(stored, key, "full_outer")
    diffs = [F.when(~F.col(f"c_{a}").eqNullSafe(F.col(f"s_{a}")), F.lit(a)) for a, _ in BAR_VALUE_COLUMNS]
    mismatched = F.concat_ws(",", *diffs)
    status = (F.when(F.col("__s").isNull(), "missing_in_store")
              .when(F.col("__c").isNull(), "missing_in_ticks")
              .when(mismatched != "", "differs"))
    return (joined.withColumn("status", status)
            .filter(F.col("status").isNotNull())
            .select(*key, "status",
                    F.when(F.col("status") == "differs", mismatched).alias("mismatched")))


def upsert_archive_bars(spark: SparkSession, data_dir: str, store_path: str) -> None:
    """Recompute 1m/5m/1h/1d bars from the archive and upsert them into the bar
    table at ``store_path``, rewriting only the partitions they touch."""
    from tickforge.sinks.bar_store import upsert_bars
    upsert_bars(recomputed_store_bars(spark, data_dir), store_path)
