"""Brute-force, row-at-a-time model of the ingestion rules and the join.

Written directly from the rules, in plain Python, to check the Spark jobs on
small inputs: one line or one arrival at a time, no cleverness.
"""

from __future__ import annotations

import decimal
import re
import unicodedata
from collections import defaultdict
from datetime import timedelta

BOM = "﻿"
NO_BREAK = {" ", " ", " "}
JAVA_SPACE_CONTROLS = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f")


def is_space(ch: str) -> bool:
    if ch in JAVA_SPACE_CONTROLS:
        return True
    return unicodedata.category(ch) in ("Zs", "Zl", "Zp") and ch not in NO_BREAK


def is_blank(value) -> bool:
    return value is None or all(is_space(ch) for ch in value)


def trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def clean(value) -> str:
    if value is None:
        return ""
    if value.startswith(BOM):
        value = value[1:]
    return trim(value)


def split(line: str) -> list[str]:
    """A comma ends a field when an even number of quotes stands before it."""
    ends = [i for i, ch in enumerate(line) if ch == "," and line.count('"', 0, i) % 2 == 0]
    return [trim(unquoted(line[a + 1 : b])) for a, b in zip([-1, *ends], [*ends, len(line)])]


def unquoted(field: str) -> str:
    """Quotes cut a field into outer and inner parts, in turn. Nothing between two inner
    parts means that a doubled quote stood there: one literal quote."""
    parts = field.split('"')
    return "".join(
        '"' if k % 2 == 0 and 0 < k < len(parts) - 1 and part == "" else part
        for k, part in enumerate(parts)
    )


def is_header(value, token: str) -> bool:
    return clean(value) != "" and split(clean(value))[0].lower() == token


def _ascii(s: str) -> str:
    return "".join(str(unicodedata.digit(c)) if unicodedata.category(c) == "Nd" else c for c in s)


_INT = re.compile(r"[+-]?[^\W_]+")


def parse_int(s: str):
    if not s or not re.fullmatch(r"[+-]?\d+", s):
        return None
    v = int(_ascii(s))
    return v if -(2**31) <= v <= 2**31 - 1 else None


def parse_amount(s: str):
    if not s or not re.fullmatch(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?", s):
        return None
    ctx = decimal.Context(prec=100000, Emax=10**9, Emin=-(10**9))
    d = decimal.Decimal(_ascii(s))
    if d.is_zero():
        return decimal.Decimal("0.00")
    if d.adjusted() > 20:
        return None
    if d.adjusted() < -5:
        return decimal.Decimal("0.00")
    q = d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP, context=ctx)
    if abs(q) >= 10**16:
        return None
    return q + decimal.Decimal("0.00")


def classify(record_type: str, value):
    """(status, typed values dict) of one line."""
    token = "id" if record_type == "customer" else "order_id"
    if is_blank(value):
        return "blank", {}
    if is_header(value, token):
        return "header", {}
    f = split(clean(value))
    if len(f) < 3:
        return "too_few_fields", {}
    if record_type == "customer":
        i = parse_int(f[0])
        if i is None:
            return "bad_value", {}
        return "ok", {"key_id": i, "name": f[1], "city": f[2]}
    o, c, a = parse_int(f[0]), parse_int(f[1]), parse_amount(f[2])
    if o is None or c is None or a is None:
        return "bad_value", {}
    return "ok", {"key_id": c, "order_id": o, "amount": a}


def visible(path: str) -> bool:
    name = path.rsplit("/", 1)[-1]
    return not (name.startswith("_") or name.startswith("."))


def counted(rows):
    """rows: dicts with file_path, landed_at, ... -> counted rows."""
    first = {}
    for r in rows:
        p = r["file_path"]
        if visible(p):
            first[p] = min(first.get(p, r["landed_at"]), r["landed_at"])
    return [r for r in rows if visible(r["file_path"]) and r["landed_at"] == first[r["file_path"]]]


def latest_value_join(customers, orders, ttl=timedelta(hours=6)):
    """customers: dicts id,name,city,file_path,line_no,landed_at; orders: dicts
    order_id,customer_id,amount,file_path,line_no,landed_at. Returns emitted tuples
    (order_id, customer_id, name, city, amount, emitted_at, trigger)."""
    arrivals = [(c["landed_at"], 0, c["file_path"], c["line_no"], c["id"], c) for c in customers]
    arrivals += [(o["landed_at"], 1, o["file_path"], o["line_no"], o["customer_id"], o) for o in orders]
    by_key = defaultdict(list)
    for a in arrivals:
        by_key[a[4]].append(a)
    out = []
    for key, items in by_key.items():
        items.sort(key=lambda a: (a[0], a[1], a[2].encode("utf-8"), a[3]))
        cslot = oslot = None
        for stamp, side, _, _, _, rec in items:
            if side == 0:
                cslot = (rec, stamp)
                if oslot is not None and (ttl is None or stamp - oslot[1] < ttl):
                    o = oslot[0]
                    out.append((o["order_id"], key, rec["name"], rec["city"], o["amount"], stamp, "customer"))
            else:
                oslot = (rec, stamp)
                if cslot is not None and (ttl is None or stamp - cslot[1] < ttl):
                    c = cslot[0]
                    out.append((rec["order_id"], key, c["name"], c["city"], rec["amount"], stamp, "order"))
    return out
