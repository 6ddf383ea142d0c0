"""Row-set comparison of Spark results with DuckDB or Python results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("trade_messages", "tick_archive", "kline_store", "alert_history", "symbol_list",
          "tick_csv_lines")


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1000))
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def _eq(a, b, rel):
    if a[0] == "f" or b[0] == "f":
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if {a[0], b[0]} == {"dec", "i"}:
        return Decimal(a[1]) == Decimal(b[1])
    return a == b


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    g = sorted((tuple(norm(v) for v in r) for r in got), key=repr)
    w = sorted((tuple(norm(v) for v in r) for r in want), key=repr)
    if len(g) != len(w):
        return False, f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_eq(x, y, rel) for x, y in zip(a, b)):
            return False, f"first difference:\n got  {a}\n want {b}"
    return True, ""
