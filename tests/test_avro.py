"""Avro tick containers: exact round trips and rejection of damaged containers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tickforge.plans import ticks
from tickforge.sources import avro
from tickforge.sources.avro import (TICK_SCHEMA, container, decode_container, decode_tick_containers,
                                    tick_record)


def test_encode_then_decode_gives_the_ticks(spark, sf001):
    valid = ticks.normalize_trade_messages(spark, sf001)
    msgs = ticks.encode_avro_ticks(spark, sf001)
    back = decode_tick_containers(msgs, content="value")
    cols = ["msg_id", "symbol", "price", "quantity", "ts_ms", "trade_id", "is_buyer_maker"]
    got = {tuple(r) for r in back.select(*cols).collect()}
    want = {tuple(r) for r in valid.select(*cols).collect()}
    assert got == want
    assert back.filter(F.col("record_no") != 0).count() == 0
    keyed = msgs.join(valid.select("msg_id", "symbol"), "msg_id")
    assert keyed.filter(F.col("key") != F.col("symbol")).count() == 0


def test_multi_record_deflate_container_round_trip():
    # Made-up ticks, including non-ASCII text and a large time.
    rows = [("ÄBCUSDX", "1.50000000", "2.00000000", 1793577600000, "17", True),
            ("X", "0.00000001", "99999.12345678", 2**62, "", False)]
    blob = container([tick_record(*r) for r in rows], TICK_SCHEMA, os.urandom(16), "deflate")
    recs = decode_container(blob)
    assert [tuple(r.values()) for r in recs] == rows


def test_damaged_containers_are_rejected():
    blob = container([tick_record("A", "1", "1", 1, "1", True)], TICK_SCHEMA, os.urandom(16))
    assert decode_container(blob[:-3]) is None
    assert decode_container(b"not avro") is None
    assert decode_container(None) is None
    assert decode_container(container([], TICK_SCHEMA, os.urandom(16))) == []


def test_container_files_on_disk_are_read_back(spark, tmp_path):
    from tickforge.sources.avro import read_tick_container_files
    # Made-up ticks written as two container files.
    (tmp_path / "a.avro").write_bytes(container([tick_record("AUSDX", "1.25000000", "3.00000000", 1000, "1", True)],
                                                TICK_SCHEMA))
    (tmp_path / "b.avro").write_bytes(container([tick_record("BUSDX", "2.50000000", "1.00000000", 2000, "7", False),
                                                 tick_record("BUSDX", "2.60000000", "1.00000000", 3000, "8", False)],
                                                TICK_SCHEMA, codec="deflate"))
    rows = read_tick_container_files(spark, str(tmp_path)).collect()
    assert sorted((r.symbol, r.trade_id, r.ts_ms, str(r.price)) for r in rows) == [
        ("AUSDX", "1", 1000, "1.25000000"), ("BUSDX", "7", 2000, "2.50000000"), ("BUSDX", "8", 3000, "2.60000000")]


def test_containers_of_one_batch_are_passed_on_bit_by_bit(spark, monkeypatch):
    monkeypatch.setattr(avro, "BATCH_RECORDS", 4)
    # Made-up ticks in containers of 0 to 9 records, one damaged and one missing.
    files = [(n, None if n == 3 else container([tick_record("A", "1", "1", i, str(i), True) for i in range(n)], TICK_SCHEMA)[:-1 if n == 5 else None])
             for n in range(10)]
    rows = spark.createDataFrame(files, "n int, content binary").coalesce(1)
    found = decode_tick_containers(rows).select("n", "record_no", "ts_ms").collect()
    assert sorted(map(tuple, found)) == [(n, i, i) for n in range(10) if n not in (3, 5) for i in range(n)]
