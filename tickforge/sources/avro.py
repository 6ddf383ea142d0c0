"""Binary Avro object containers of tick records.

The tick topic carries each tick as a self-describing Avro object container
(header with the writer schema, then data blocks).  Spark reads and writes
Avro through the external ``spark-avro`` package; when it is on the classpath,
``spark.read.format("avro")`` is the better reader for whole files.  Without
it, containers travel as binary columns (a message value, or the content of a
landed file from ``spark.read.format("binaryFile")``) and are encoded and
decoded here, one Arrow batch at a time inside the Spark tasks.

Supported: record schemas of primitive fields (null, boolean, int, long,
float, double, bytes, string) and unions of null with one primitive; codecs
``null`` and ``deflate``.
"""

from __future__ import annotations

import hashlib
import json
import struct
import sys
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

MAGIC = b"Obj\x01"

# Writer schema of a tick record: decimals travel as plain strings.
TICK_SCHEMA = {
    "type": "record", "name": "Tick", "namespace": "tickforge",
    "fields": [
        {"name": "symbol", "type": "string"},
        {"name": "price", "type": "string"},
        {"name": "quantity", "type": "string"},
        {"name": "timestamp", "type": "long"},
        {"name": "trade_id", "type": "string"},
        {"name": "is_buyer_maker", "type": "boolean"},
    ],
}

# A decoded batch is passed on when it has this many records.
BATCH_RECORDS = 10_000

DECODED_TICK = StructType([
    StructField("symbol", StringType()), StructField("price", StringType()),
    StructField("quantity", StringType()), StructField("timestamp", LongType()),
    StructField("trade_id", StringType()), StructField("is_buyer_maker", BooleanType())])


def _long(n: int) -> bytes:
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while n & ~0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _string(s: str) -> bytes:
    b = s.encode("utf-8")
    return _long(len(b)) + b


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    return (result >> 1) ^ -(result & 1), pos


def content_sync(records: list[bytes]) -> bytes:
    """A 16-byte sync marker derived from the records, so that re-encoding the
    same records (a retried task) yields the same bytes."""
    return hashlib.md5(b"".join(records)).digest()


def container(records: list[bytes], schema: dict, sync: bytes | None = None, codec: str = "null") -> bytes:
    """One object container holding the already-encoded ``records`` in one block."""
    sync = sync if sync is not None else content_sync(records)
    meta = {"avro.schema": json.dumps(schema, separators=(",", ":")).encode(), "avro.codec": codec.encode()}
    head = MAGIC + _long(len(meta)) + b"".join(_string(k) + _long(len(v)) + v for k, v in meta.items())
    head += _long(0) + sync
    if not records:
        return head
    data = b"".join(records)
    if codec == "deflate":
        data = zlib.compress(data)[2:-4]
    return head + _long(len(records)) + _long(len(data)) + data + sync


def tick_record(symbol: str, price: str, quantity: str, ts: int, trade_id: str, maker: bool) -> bytes:
    return (_string(symbol) + _string(price) + _string(quantity) + _long(int(ts)) + _string(trade_id)
            + (b"\x01" if maker else b"\x00"))


def _decode_value(kind, buf: bytes, pos: int):
    if isinstance(kind, list):
        branch, pos = _read_long(buf, pos)
        return _decode_value(kind[branch], buf, pos)
    if isinstance(kind, dict):
        kind = kind["type"]
    if kind == "null":
        return None, pos
    if kind == "boolean":
        return buf[pos] == 1, pos + 1
    if kind in ("int", "long"):
        return _read_long(buf, pos)
    if kind == "float":
        return struct.unpack("<f", buf[pos:pos + 4])[0], pos + 4
    if kind == "double":
        return struct.unpack("<d", buf[pos:pos + 8])[0], pos + 8
    if kind in ("string", "bytes"):
        n, pos = _read_long(buf, pos)
        raw = bytes(buf[pos:pos + n])
        return (raw.decode("utf-8") if kind == "string" else raw), pos + n
    raise ValueError(f"unsupported Avro type {kind!r}")


def decode_container(buf: bytes) -> list[dict] | None:
    """All records of one container as dicts, or None when it is not a valid container."""
    try:
        if buf is None or bytes(buf[:4]) != MAGIC:
            return None
        pos, meta = 4, {}
        while True:
            count, pos = _read_long(buf, pos)
            if count == 0:
                break
            if count < 0:
                _, pos = _read_long(buf, pos)
                count = -count
            for _ in range(count):
                key, pos = _decode_value("string", buf, pos)
                val, pos = _decode_value("bytes", buf, pos)
                meta[key] = val
        sync = bytes(buf[pos:pos + 16])
        pos += 16
        schema = json.loads(meta["avro.schema"])
        codec = meta.get("avro.codec", b"null").decode()
        fields = [(f["name"], f["type"]) for f in schema["fields"]]
        out = []
        while pos < len(buf):
            count, pos = _read_long(buf, pos)
            size, pos = _read_long(buf, pos)
            block = bytes(buf[pos:pos + size])
            pos += size
            if bytes(buf[pos:pos + 16]) != sync:
                return None
            pos += 16
            if codec == "deflate":
                block = zlib.decompress(block, -15)
            elif codec != "null":
                return None
            bpos = 0
            for _ in range(count):
                rec = {}
                for name, kind in fields:
                    rec[name], bpos = _decode_value(kind, block, bpos)
                out.append(rec)
        return out
    except (IndexError, KeyError, ValueError, UnicodeDecodeError, zlib.error, struct.error):
        return None


# The encoders and decoders run inside Python workers; ship this module's code
# with the task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode_tick_containers(ticks: DataFrame, codec: str = "null") -> DataFrame:
    """One container per tick (the tick-topic message value), keyed by symbol.

    ``ticks`` has the typed tick columns; output: msg_id, key, value (binary).
    """
    @F.pandas_udf(BinaryType())
    def encode(symbol: pd.Series, price: pd.Series, quantity: pd.Series, ts: pd.Series,
               trade_id: pd.Series, maker: pd.Series) -> pd.Series:
        return pd.Series([container([tick_record(s, p, q, t, i, m)], TICK_SCHEMA, codec=codec)
                          for s, p, q, t, i, m in zip(symbol, price, quantity, ts, trade_id, maker)])

    value = encode(F.col("symbol"), F.col("price").cast("string"), F.col("quantity").cast("string"),
                   F.col("ts_ms"), F.col("trade_id"), F.col("is_buyer_maker"))
    return ticks.select("msg_id", F.col("symbol").alias("key"), value.alias("value"))


def decode_tick_containers(containers: DataFrame, content: str = "content") -> DataFrame:
    """Typed ticks from binary containers (landed files or message values).

    Invalid containers are dropped.  A task holds the records of one large
    container at a time, or of as many small ones as fill a batch.
    Decimal strings are cast to decimal(18,8), the time to a timestamp.
    """
    others = [c for c in containers.columns if c != content]
    schema = StructType([*containers.select(*others).schema.fields, StructField("record_no", IntegerType()),
                         StructField("r", DECODED_TICK)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_type = to_arrow_type(DECODED_TICK)

        def decoded(batch: pa.RecordBatch, rows: list[int], numbers: list[int], records: list[dict]) -> pa.RecordBatch:
            kept = batch.select(others).take(pa.array(rows, pa.int64()))
            return pa.record_batch([*kept.columns, pa.array(numbers, pa.int32()), pa.array(records, record_type)],
                                   [*others, "record_no", "r"])

        for batch in batches:
            rows, numbers, records = [], [], []
            for row, blob in enumerate(batch.column(content)):
                found = decode_container(blob.as_py()) or []
                rows += [row] * len(found)
                numbers += range(len(found))
                records += found
                if len(records) >= BATCH_RECORDS:
                    yield decoded(batch, rows, numbers, records)
                    rows, numbers, records = [], [], []
            if records:
                yield decoded(batch, rows, numbers, records)

    return containers.select(*others, content).mapInArrow(decode, schema).select(
        *others, "record_no",
        F.col("r.symbol").alias("symbol"),
        F.col("r.price").try_cast("decimal(18,8)").alias("price"),
        F.col("r.quantity").try_cast("decimal(18,8)").alias("quantity"),
        F.col("r.timestamp").alias("ts_ms"),
        F.timestamp_millis(F.col("r.timestamp")).alias("event_time"),
        F.col("r.trade_id").alias("trade_id"),
        F.col("r.is_buyer_maker").alias("is_buyer_maker"))


def read_tick_container_files(spark, path: str) -> DataFrame:
    """Typed ticks from landed Avro container files under ``path``.

    Uses ``spark-avro`` when it is on the classpath; otherwise reads the files
    with the binary file source (one row per file) and decodes them here.
    """
    try:
        rows = spark.read.format("avro").load(path)
    except Exception as exc:
        if "avro" not in str(exc).lower():
            raise
        files = spark.read.format("binaryFile").load(path).select("path", "content")
        return decode_tick_containers(files)
    return rows.select(
        F.lit(None).cast("string").alias("path"), F.lit(None).cast("int").alias("record_no"), "symbol",
        F.col("price").try_cast("decimal(18,8)").alias("price"),
        F.col("quantity").try_cast("decimal(18,8)").alias("quantity"),
        F.col("timestamp").alias("ts_ms"), F.timestamp_millis("timestamp").alias("event_time"),
        "trade_id", "is_buyer_maker")
