"""A line-by-line validator in plain Python, used as the tests' oracle.

It follows the rules one line at a time, in log order, with Python's own
JSON parser, and shares no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

REQUIRED = [
    "event_id", "user_id", "product_id", "product_name", "event_type",
    "timestamp", "price", "quantity", "category",
]
TEXT_FIELDS = ["event_id", "user_id", "product_id", "product_name", "event_type", "category"]
EVENT_TYPES = [
    "page_view", "product_view", "add_to_cart", "remove_from_cart",
    "purchase", "payment_approved", "shipping", "delivered",
]
TIME_SHAPE = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?Z"
)
JSON_SPACE = " \t\r\n"


def _reject_constant(name):
    raise ValueError(name)


def parse(raw: str):
    """The object of a well-formed line, or None."""
    body = raw[1:] if raw.startswith("﻿") else raw
    if not body.lstrip(JSON_SPACE).startswith("{"):
        return None
    try:
        value = json.loads(body, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def parse_time(value):
    if not isinstance(value, str):
        return None
    m = TIME_SHAPE.fullmatch(value)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    if y == 0 or h > 23 or mi > 59 or s > 59:
        return None
    try:
        frac = (m.group(7) or ".")[1:]
        micros = int((frac + "000000")[:6]) if frac else 0
        return dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None


def is_number(v) -> bool:
    return isinstance(v, (int, float))


def check_line(obj, catalog: dict) -> dict:
    """Row checks of one well-formed object."""
    missing = [k for k in REQUIRED if k not in obj]
    non_string = [k for k in TEXT_FIELDS if not isinstance(obj.get(k), str)]
    q = obj.get("quantity")
    quantity_ok = isinstance(q, int) and not isinstance(q, bool) and 0 < q < 2**63
    et = obj.get("event_type")
    t = parse_time(obj.get("timestamp"))
    pid = obj.get("product_id")
    known = isinstance(pid, str) and pid in catalog

    def text(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    name_mismatch = known and text("product_name") != catalog[pid][0]
    category_mismatch = known and text("category") != catalog[pid][1]
    return {
        "missing_fields": missing,
        "non_string_fields": non_string,
        "bad_price": not is_number(obj.get("price")),
        "bad_quantity": not quantity_ok,
        "bad_event_type": not (isinstance(et, str) and et in EVENT_TYPES),
        "event_time": t,
        "bad_timestamp": t is None,
        "unknown_product": not known,
        "name_mismatch": bool(name_mismatch),
        "category_mismatch": bool(category_mismatch),
        "event_id": obj.get("event_id") if isinstance(obj.get("event_id"), str) else None,
        "event_type": et if isinstance(et, str) else None,
    }


def validate(lines, catalog: dict) -> dict:
    """Validate lines given in log order as (source_file, line_no, raw).

    Returns per-line verdicts keyed by (source_file, line_no), the seven
    counters and the counts by type.
    """
    seen = set()
    previous = {}
    verdicts = {}
    counters = Counter()
    types = Counter()
    for source_file, line_no, raw in lines:
        counters["total_lines"] += 1
        obj = parse(raw)
        v = {"malformed": obj is None, "is_duplicate": False, "is_out_of_order": False}
        if obj is None:
            v["is_invalid"] = True
            counters["invalid_lines"] += 1
            verdicts[(source_file, line_no)] = v
            continue
        v.update(check_line(obj, catalog))
        eid = v["event_id"]
        if eid is not None:
            if eid in seen:
                v["is_duplicate"] = True
                counters["duplicate_ids"] += 1
            seen.add(eid)
        if not v["bad_event_type"]:
            types[v["event_type"]] += 1
        field = (
            (1 if v["missing_fields"] else 0)
            + len(v["non_string_fields"])
            + v["bad_price"] + v["bad_quantity"] + v["bad_event_type"]
        )
        catalog_score = v["unknown_product"] + v["name_mismatch"] + v["category_mismatch"]
        counters["field_violations"] += field
        counters["catalog_violations"] += catalog_score
        counters["invalid_timestamps"] += v["bad_timestamp"]
        v["is_invalid"] = bool(field or catalog_score or v["bad_timestamp"] or v["is_duplicate"])
        counters["invalid_lines"] += v["is_invalid"]
        verdicts[(source_file, line_no)] = v
    # Disorder is judged within each file in line_no order, apart from log
    # order (a line's landing time does not move it inside its file).
    for key in sorted(verdicts):
        v = verdicts[key]
        t = v.get("event_time")
        if t is not None:
            before = previous.get(key[0])
            if before is not None and t < before:
                v["is_out_of_order"] = True
                counters["out_of_order"] += 1
            previous[key[0]] = t
    return {"lines": verdicts, "counters": counters, "types": types}


def log_order_key(row):
    """Sort key of log order for (source_file, line_no, raw, landed_at)."""
    source_file, line_no, _, landed_at = row
    return (landed_at is None, landed_at or dt.datetime.min, source_file, line_no)


def landed(rows):
    """Rows of closed files (base name not starting with '_'), in log order."""
    kept = [r for r in rows if not r[0].rsplit("/", 1)[-1].startswith("_")]
    return [r[:3] for r in sorted(kept, key=log_order_key)]
