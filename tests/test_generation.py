"""Written event logs, line by line: generated days, live windows and exports."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter
from pathlib import Path

import pytest

import brute_force as B
from shoplake.operators.store import STORE_COLUMNS, back_date
from shoplake.plans.generation import append_live_window, write_history_day
from shoplake.sources import tables

WIRE_TIME = "%Y-%m-%dT%H:%M:%S.%fZ"
UUID4 = re.compile("[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")


@pytest.fixture(scope="module")
def lookups(spark, small_dir):
    catalog = tables.product_catalog(spark, small_dir)
    known = {r.product_id: r for r in catalog.collect()}
    return catalog, tables.event_types(spark, small_dir), known


def written_lines(folder) -> list[str]:
    files = sorted(Path(folder).glob("**/part-*"))
    return [line for f in files for line in f.read_text("utf-8").split("\n")[:-1]]


def check_events(events: list[dict], known: dict, users: int) -> None:
    """What every generated event keeps, and that each value is drawn."""
    names = {k: (r.product_name, r.category) for k, r in known.items()}
    for e in events:
        assert list(e) == B.REQUIRED
        verdict = B.check_line(e, names)
        event_time = verdict.pop("event_time")
        assert event_time and not any(
            v for k, v in verdict.items() if k not in ("event_id", "event_type")
        )
        assert UUID4.fullmatch(e["event_id"]) and re.fullmatch(r"[^.]*\.[0-9]{3}Z", e["timestamp"])
        assert e["price"] == known[e["product_id"]].price and e["quantity"] in (1, 2, 3)
    assert len({e["event_id"] for e in events}) == len(events)
    assert {e["user_id"] for e in events} == {f"user_{n:03d}" for n in range(1, users + 1)}
    assert {e["product_id"] for e in events} == {
        k for k, r in known.items() if r.price is not None and r.category is not None
    }
    for field, n in (("event_type", 8), ("quantity", 3)):
        counts = Counter(e[field] for e in events)
        assert len(counts) == n and min(counts.values()) > 0.7 * len(events) / n


def test_history_day(spark, lookups, tmp_path):
    catalog, types, known = lookups
    write = lambda **options: write_history_day(
        spark, catalog, types, f"{tmp_path}/day", day="2024-02-29", total=6000, users=20, **options
    )
    returned = write().count()
    lines = written_lines(f"{tmp_path}/day")
    assert returned == len(lines) == 6000
    events = [json.loads(line) for line in lines]
    check_events(events, known, 20)
    assert any(not line.isascii() for line in lines) and not any("\\u" in line for line in lines)
    hours = Counter(e["timestamp"][:13] for e in events)
    assert set(hours) == {f"2024-02-29T{h:02d}" for h in range(24)} and min(hours.values()) > 150
    assert [e["timestamp"] for e in events] != sorted(e["timestamp"] for e in events)
    write()
    assert sorted(written_lines(f"{tmp_path}/day")) == sorted(lines)
    write(seed=43)
    assert not set(written_lines(f"{tmp_path}/day")) & set(lines)
    for wrong in ({"day": "2024-02-30"}, {"day": "2024-2-03"}, {"total": 0}, {"users": 0}):
        with pytest.raises(ValueError):
            write_history_day(spark, catalog, types, f"{tmp_path}/none", **wrong)


def test_live_windows_are_appended(spark, lookups, tmp_path):
    catalog, types, known = lookups
    log, start = f"{tmp_path}/log", dt.datetime(2024, 3, 15, 12)
    append_live_window(spark, catalog, types, log, start=start, n=4000, users=10)
    first = {f.name: f.read_bytes() for f in Path(log).glob("part-*")}
    events = [json.loads(line) for line in written_lines(log)]
    check_events(events, known, 10)
    delays = Counter()
    for i, e in enumerate(events):
        arrival = start + dt.timedelta(milliseconds=1250 * i)
        delays[(arrival - dt.datetime.strptime(e["timestamp"], WIRE_TIME)).total_seconds()] += 1
    on_time = delays.pop(0.0)
    assert set(delays) == {float(s) for s in range(5, 46)} and 0.88 < on_time / 4000 < 0.92
    following = start + dt.timedelta(seconds=5000)
    assert append_live_window(spark, catalog, types, log, start=following, n=500).count() == 4500
    assert all(Path(log, name).read_bytes() == content for name, content in first.items())


def test_back_dated_share_and_range(spark, odd_dir):
    events = tables.shop_events(spark, odd_dir)
    moved = back_date(events, key_cols=STORE_COLUMNS)
    rows = moved.selectExpr(
        "unix_micros(event_time) - unix_micros(new_time) AS back", "event_time IS NULL AS none"
    ).collect()
    assert all(r.back is None for r in rows if r.none)
    delays = Counter(r.back for r in rows if not r.none)
    assert 0.88 < delays.pop(0) / sum(not r.none for r in rows) < 0.92
    assert set(delays) == {s * 1_000_000 for s in range(5, 46)}
    text = lambda df: sorted(map(str, df.collect()))
    assert text(moved) == text(back_date(events.repartition(5), key_cols=STORE_COLUMNS))
    assert text(moved) != text(back_date(events, key_cols=STORE_COLUMNS, seed=1))
    assert moved.distinct().count() == events.distinct().count()
