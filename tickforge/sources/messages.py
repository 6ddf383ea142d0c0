"""Raw exchange trade messages to typed ticks, with a reject reason per message.

Each message payload should be one JSON aggregate-trade object.  Parsing uses
Spark's VARIANT type, so every field's JSON type (string, integer, decimal,
boolean, null) is known without a Python round trip, and the whole check is a
single projection that stays inside whole-stage code generation.

Rules, in the order they are checked (the first failure names the reason):

  null_payload   payload is null
  not_json       the text is not one JSON value
  not_object     JSON, but not an object
  missing_field  any of s, p, q, T, a, m is absent (a JSON null counts as present)
  bad_symbol     s is not a string that is non-empty after stripping white space
  bad_price      p is not a string or number reading as a finite decimal that,
                 rounded half up to 8 decimals, lies in (0, 10^10)
  bad_quantity   the same rule for q
  bad_timestamp  T is not a positive JSON integer or a string of digits
  bad_trade_id   a is not a non-blank string or an integer
  bad_flag       m is not JSON true or false
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.text import strip_unicode_space
from tickforge.schemas import TICK_COLUMNS

REQUIRED_FIELDS = ("s", "p", "q", "T", "a", "m")
REASONS = ("null_payload", "not_json", "not_object", "missing_field", "bad_symbol",
           "bad_price", "bad_quantity", "bad_timestamp", "bad_trade_id", "bad_flag")

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Largest epoch-ms value that Spark timestamps (microseconds in a long) can hold.
_MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def _decimal_field(name: str) -> Column:
    """A price-like field as decimal(18,8), or null when it breaks the rule."""
    vtype = F.col(f"__{name}_type")
    is_number = vtype.isin(*_INTEGER_TYPES) | vtype.startswith("DECIMAL") | vtype.isin("DOUBLE", "FLOAT")
    text = F.col(f"__{name}_text")
    value = F.when((vtype == "STRING") | is_number, text.try_cast("decimal(18,8)"))
    return F.when(value > 0, value)


def parse_messages(raw: DataFrame) -> DataFrame:
    """Add typed tick fields and ``reason`` (null for a valid trade) to raw messages.

    ``raw`` needs msg_id, received_at and payload; other columns pass through.
    Work is staged so that each payload is parsed once and each field's JSON
    value and type are looked up once.  Of a repeated key the last value
    counts; the session setting for that is switched on here.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores text after a complete value.  So the payload is parsed as
    # the first item of an array: its own hash comes second only if the payload is
    # exactly one value.
    staged = (raw
              .withColumn("__hash", F.xxhash64("payload"))
              .withColumn("__v", F.try_parse_json(F.concat(
                  F.lit("["), F.col("payload"), F.lit(","), F.col("__hash").cast("string"), F.lit("]"))))
              .withColumn("__single", F.coalesce(
                  F.try_variant_get("__v", "$[1]", "bigint") == F.col("__hash"), F.lit(False)))
              .withColumn("__object", F.expr("ltrim(' \t\n\r', payload)").startswith("{")))
    for name in REQUIRED_FIELDS:
        staged = (staged
                  .withColumn(f"__{name}_raw", F.expr(f"variant_get(__v, '$[0].{name}')"))
                  .withColumn(f"__{name}_type", F.expr(f"schema_of_variant(__{name}_raw)"))
                  .withColumn(f"__{name}_text", F.expr(f"cast(__{name}_raw as string)")))

    symbol = F.when(F.col("__s_type") == "STRING", strip_unicode_space(F.col("__s_text")))
    symbol = F.when(F.length(symbol) > 0, symbol)

    t_type = F.col("__T_type")
    t_text = strip_unicode_space(F.col("__T_text"))
    ts_ms = (F.when(t_type.isin(*_INTEGER_TYPES), F.col("__T_text").try_cast("bigint"))
             .when((t_type == "STRING") & t_text.rlike("^[0-9]+$"), t_text.try_cast("bigint")))
    ts_ms = F.when((ts_ms > 0) & (ts_ms <= _MAX_TIMESTAMP_MS), ts_ms)

    a_type = F.col("__a_type")
    # Numbers beyond 64 bits lose their written form in a variant; only these few are read again as text.
    written = F.from_json("payload", "a string")["a"]
    trade_id = (F.when(a_type == "STRING", strip_unicode_space(F.col("__a_text")))
                .when(a_type.isin(*_INTEGER_TYPES), F.col("__a_text"))
                .when((a_type.startswith("DECIMAL") | (a_type == "DOUBLE")) & written.rlike("^-?[0-9]+$"), written))
    trade_id = F.when(F.length(trade_id) > 0, trade_id)

    flag = F.when(F.col("__m_type") == "BOOLEAN", F.col("__m_text") == "true")

    missing = None
    for name in REQUIRED_FIELDS:
        absent = F.col(f"__{name}_raw").isNull()
        missing = absent if missing is None else (missing | absent)

    staged = (staged
              .withColumn("__symbol", symbol)
              .withColumn("__price", _decimal_field("p"))
              .withColumn("__quantity", _decimal_field("q"))
              .withColumn("__ts_ms", ts_ms)
              .withColumn("__trade_id", trade_id)
              .withColumn("__flag", flag))
    payload = F.col("payload")
    reason = (F.when(payload.isNull(), "null_payload")
              .when(~F.col("__single"), "not_json")
              .when(~F.col("__object"), "not_object")
              .when(missing, "missing_field")
              .when(F.col("__symbol").isNull(), "bad_symbol")
              .when(F.col("__price").isNull(), "bad_price")
              .when(F.col("__quantity").isNull(), "bad_quantity")
              .when(F.col("__ts_ms").isNull(), "bad_timestamp")
              .when(F.col("__trade_id").isNull(), "bad_trade_id")
              .when(F.col("__flag").isNull(), "bad_flag"))
    helpers = [c for c in staged.columns if c.startswith("__")]
    return (staged
            .withColumn("reason", reason)
            .withColumn("symbol", F.col("__symbol"))
            .withColumn("price", F.col("__price"))
            .withColumn("quantity", F.col("__quantity"))
            .withColumn("ts_ms", F.col("__ts_ms"))
            .withColumn("event_time", F.timestamp_millis(F.col("__ts_ms")))
            .withColumn("trade_id", F.col("__trade_id"))
            .withColumn("is_buyer_maker", F.col("__flag"))
            .withColumn("amount", F.col("__price") * F.col("__quantity"))
            .drop(*helpers))


def _split(raw: DataFrame) -> DataFrame:
    """Parsed messages ready to be split on ``reason``.

    The optimizer would push a filter on ``reason`` below the projection that
    computes it, copying the whole parse into the filter and running it twice
    per row.  A filter is never pushed through a nondeterministic projection,
    so ``reason`` is re-derived behind ``spark_partition_id() >= 0`` (always
    true, free to evaluate), which pins the split above the parse.
    """
    pinned = F.when(F.spark_partition_id() >= 0, F.col("reason"))
    return parse_messages(raw).withColumn("reason", pinned)


def valid_ticks(raw: DataFrame) -> DataFrame:
    """Typed ticks of every valid message, repeats included."""
    return _split(raw).filter(F.col("reason").isNull()).select(*TICK_COLUMNS)


def rejected_messages(raw: DataFrame) -> DataFrame:
    """Every invalid message with the first failed rule as ``reason``."""
    return (_split(raw).filter(F.col("reason").isNotNull())
            .select("msg_id", "received_at", "msg_key", "payload", "reason"))
