"""A plain-Python statement of the ingest rules, used as the oracle in tests."""

import datetime as dt
import json
import math
import re
from decimal import Decimal

SHAPE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?\Z")


def parse_ts(s):
    m = SHAPE.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se, frac, off = m.groups()
    try:
        if int(y) < 1:
            return None
        micro = int((frac or "0").ljust(6, "0"))
        tz = dt.timezone.utc
        if off and off != "Z":
            sign = 1 if off[0] == "+" else -1
            tz = dt.timezone(sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6])))
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), micro, tzinfo=tz).astimezone(
            dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def classify(value):
    """(reason, symbol, price, volume, event_timestamp, decoded) for one record value."""
    try:
        obj = json.loads(value) if value is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return ("malformed", None, None, None, None, None)
    raw = {f: obj.get(f) for f in ("symbol", "price", "volume", "timestamp")}
    decoded = (
        raw["symbol"] if isinstance(raw["symbol"], str) else None,
        float(raw["price"]) if is_number(raw["price"]) else None,
        float(raw["volume"]) if is_number(raw["volume"]) else None,
        raw["timestamp"] if isinstance(raw["timestamp"], str) else None,
    )
    if any(v is None for v in raw.values()):
        return ("missing_field", None, None, None, None, decoded)
    if None in decoded:
        return ("bad_type", None, None, None, None, decoded)
    price, volume = decoded[1], decoded[2]
    if not (math.isfinite(price) and math.isfinite(volume)):
        return ("bad_number", None, None, None, None, decoded)
    ts = parse_ts(decoded[3])
    if ts is None:
        return ("bad_timestamp", None, None, None, None, decoded)
    symbol = decoded[0].upper()
    if len(symbol) > 10:
        return ("symbol_too_long", None, None, None, None, decoded)
    rounded = Decimal(f"{round(price, 2):.2f}") if abs(price) < 1e15 else None
    if rounded is None or abs(rounded) >= 100_000_000:
        return ("price_out_of_range", None, None, None, None, decoded)
    return (None, symbol, rounded, int(raw["volume"]), ts, decoded)


def load(messages, stored_keys):
    """Per distinct (partition, offset): (classification, outcome); plus the new rows by key."""
    records = {}
    for p, o, kts, value in messages:
        records.setdefault((p, o), (kts, value))
    seen = set(stored_keys)
    out, new = {}, {}
    for (p, o) in sorted(records):
        kts, value = records[(p, o)]
        c = classify(value)
        if c[0] is not None:
            out[(p, o)] = (c, "rejected")
            continue
        key = (c[1], c[4])
        if key in seen:
            out[(p, o)] = (c, "duplicate")
        else:
            seen.add(key)
            new[key] = (p, o, c, kts)
            out[(p, o)] = (c, "stored")
    return out, new
