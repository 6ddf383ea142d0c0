"""Plain-Python models of the jobs' rules, used as brute-force test oracles."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


class _Bad(Exception):
    pass


def _reject_constant(name):
    raise _Bad(name)


def _decimal(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        text = repr(value)
    elif isinstance(value, str):
        text = value.strip()
    else:
        return None
    try:
        d = Decimal(text)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    d = d.quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
    if d <= 0 or d >= Decimal(10) ** 10:
        return None
    return d


def parse_message(payload):
    """(reason, tick fields) for one payload; reason None means valid."""
    if payload is None:
        return "null_payload", None
    try:
        obj = json.loads(payload, parse_constant=_reject_constant)
    except (ValueError, _Bad):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if any(k not in obj for k in ("s", "p", "q", "T", "a", "m")):
        return "missing_field", None
    s = obj["s"]
    if not isinstance(s, str) or not s.strip(_SPACE):
        return "bad_symbol", None
    price = _decimal(obj["p"])
    if price is None:
        return "bad_price", None
    qty = _decimal(obj["q"])
    if qty is None:
        return "bad_quantity", None
    t = obj["T"]
    if isinstance(t, bool):
        ts = None
    elif isinstance(t, int):
        ts = t
    elif isinstance(t, str) and t.strip(_SPACE) and all("0" <= c <= "9" for c in t.strip(_SPACE)):
        ts = int(t.strip(_SPACE))
    else:
        ts = None
    if ts is None or ts <= 0:
        return "bad_timestamp", None
    a = obj["a"]
    if isinstance(a, bool):
        tid = None
    elif isinstance(a, int):
        tid = str(a)
    elif isinstance(a, str):
        tid = a.strip(_SPACE)
    else:
        tid = None
    if not tid:
        return "bad_trade_id", None
    m = obj["m"]
    if not isinstance(m, bool):
        return "bad_flag", None
    return None, dict(symbol=s.strip(_SPACE), price=price, quantity=qty, ts_ms=ts,
                      trade_id=tid, is_buyer_maker=m)


def round8(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)


def first_arrivals(ticks):
    """ticks: dicts with symbol, trade_id, received_at, msg_id."""
    seen, out = set(), []
    for t in sorted(ticks, key=lambda t: (t["received_at"], t["msg_id"])):
        key = (t["symbol"], t["trade_id"])
        if key not in seen:
            seen.add(key)
            out.append(t)
    return out


def flash_crash_frames(ticks, window_ms=10_000, threshold=Decimal("0.02"), order=None):
    """(symbol, trade_id) -> change_rate for ticks whose event-time frame alerts."""
    by_symbol = {}
    for t in ticks:
        by_symbol.setdefault(t["symbol"], []).append(t)
    out = {}
    for rows in by_symbol.values():
        rows.sort(key=order or (lambda t: (t["ts_ms"], t["received_at"], t["msg_id"])))
        for i, t in enumerate(rows):
            frame = [r["price"] for r in rows[: i + 1] if r["ts_ms"] >= t["ts_ms"] - window_ms]
            lo, hi = min(frame), max(frame)
            if len(frame) >= 2 and lo > 0:
                rate = round8((hi - lo) / lo)
                if rate > threshold:
                    out[(t["symbol"], t["trade_id"])] = rate
    return out


def arrival_flash_crash(ticks, window_ms=10_000, threshold=Decimal("0.02")):
    """Arrival-order state machine: per symbol a set of (ts, price) entries."""
    state, out = {}, {}
    for t in sorted(ticks, key=lambda t: (t["received_at"], t["msg_id"])):
        entries = state.setdefault(t["symbol"], [])
        entries.append((t["ts_ms"], t["price"]))
        entries[:] = [e for e in entries if e[0] >= t["ts_ms"] - window_ms]
        prices = [p for _, p in entries]
        lo, hi = min(prices), max(prices)
        if len(entries) >= 2 and lo > 0:
            rate = round8((hi - lo) / lo)
            if rate > threshold:
                out[(t["symbol"], t["trade_id"])] = rate
    return out


def arrival_watermarks(valid):
    """msg_id -> greatest ts_ms among valid ticks that arrived earlier (None first)."""
    m, out = None, {}
    for t in sorted(valid, key=lambda t: (t["received_at"], t["msg_id"])):
        out[t["msg_id"]] = m
        m = t["ts_ms"] if m is None else max(m, t["ts_ms"])
    return out


def bars(ticks, width_ms, order_key):
    """(symbol, open_ms) -> (open, high, low, close, volume, vwap, count)."""
    groups = {}
    for t in ticks:
        groups.setdefault((t["symbol"], t["ts_ms"] - t["ts_ms"] % width_ms), []).append(t)
    out = {}
    for key, rows in groups.items():
        rows.sort(key=order_key)
        vol = sum(r["quantity"] for r in rows)
        amount = sum(r["price"] * r["quantity"] for r in rows)
        vwap = round8(amount / vol) if vol else rows[0]["price"]
        out[key] = (rows[0]["price"], max(r["price"] for r in rows), min(r["price"] for r in rows),
                    rows[-1]["price"], vol, vwap, len(rows))
    return out


def cooldown(times, gap_ms=60_000):
    """Emitted times of one symbol's alerts walked in order."""
    out, last = [], None
    for t in sorted(times):
        if last is None or t - last > gap_ms:
            out.append(t)
            last = t
    return out
