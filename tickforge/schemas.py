"""Fixed schemas of the stored tables and of the typed tick.

Schemas are never inferred: every reader passes one of these, so a changed
file cannot silently change a column type.
"""

from pyspark.sql.types import (BooleanType, ByteType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

PRICE = DecimalType(18, 8)
AMOUNT = DecimalType(37, 16)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRADE_MESSAGES = _struct(
    ("msg_id", LongType()), ("log_partition", IntegerType()),
    ("received_at", TimestampType()), ("msg_key", StringType()),
    ("payload", StringType()))

TICK_ARCHIVE = _struct(
    ("symbol", StringType()), ("price", PRICE), ("quantity", PRICE),
    ("timestamp", TimestampType()), ("trade_id", StringType()),
    ("is_buyer_maker", ByteType()))

KLINE_STORE = _struct(
    ("id", LongType()), ("symbol", StringType()), ("interval", StringType()),
    ("open_time", TimestampType()), ("open_price", PRICE), ("high_price", PRICE),
    ("low_price", PRICE), ("close_price", PRICE), ("volume", PRICE),
    ("vwap", PRICE), ("trade_count", LongType()))

ALERT_HISTORY = _struct(
    ("alert_id", StringType()), ("alert_type", StringType()),
    ("symbol", StringType()), ("timestamp", LongType()),
    ("severity", StringType()), ("price", PRICE), ("quantity", PRICE),
    ("amount", DecimalType(38, 16)))

SYMBOL_LIST = _struct(
    ("symbol", StringType()), ("base_asset", StringType()),
    ("quote_asset", StringType()), ("status", StringType()),
    ("price_decimals", IntegerType()), ("quantity_decimals", IntegerType()),
    ("push_enabled", BooleanType()), ("listed_at", TimestampType()))

TICK_CSV_LINES = _struct(
    ("line_id", LongType()), ("file_name", StringType()),
    ("line_no", IntegerType()), ("line", StringType()))

TABLES = {
    "trade_messages": TRADE_MESSAGES,
    "tick_archive": TICK_ARCHIVE,
    "kline_store": KLINE_STORE,
    "alert_history": ALERT_HISTORY,
    "symbol_list": SYMBOL_LIST,
    "tick_csv_lines": TICK_CSV_LINES,
}

# Typed tick produced by message normalisation, in output order.
TICK_COLUMNS = ["msg_id", "received_at", "symbol", "price", "quantity", "ts_ms",
                "event_time", "trade_id", "is_buyer_maker", "amount"]

# OHLCV bar produced from ticks, in output order.
BAR_COLUMNS = ["symbol", "interval", "open_time", "close_time", "open", "high",
               "low", "close", "volume", "vwap", "trade_count"]

# Alert produced by the trade detectors, in output order.
ALERT_COLUMNS = ["alert_id", "alert_type", "symbol", "trade_id", "timestamp",
                 "severity", "price", "quantity", "amount", "change_rate"]

# The same three with their types, to read stored rows.
TICKS = ("msg_id bigint, received_at timestamp, symbol string, price decimal(18,8), quantity decimal(18,8), ts_ms bigint, "
         "event_time timestamp, trade_id string, is_buyer_maker boolean, amount decimal(37,16)")
BARS = ("symbol string, interval string, open_time timestamp, close_time timestamp, open decimal(18,8), high decimal(18,8), "
        "low decimal(18,8), close decimal(18,8), volume decimal(38,8), vwap decimal(38,8), trade_count bigint")
ALERTS = ("alert_id string, alert_type string, symbol string, trade_id string, timestamp bigint, severity string, "
          "price decimal(18,8), quantity decimal(18,8), amount decimal(37,16), change_rate decimal(38,8)")

# Messages of the per-interval bar topics.
PUBLISHED_BARS = "symbol string, interval string, open_time timestamp, published_at timestamp, topic string, value string"
