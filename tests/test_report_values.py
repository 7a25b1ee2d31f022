"""Reports over the log and the store, against plain Python over whole tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import brute_force as B
from shoplake.plans import log_audit, store_reports
from shoplake.sources import tables


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    """Every landed line with its verdict, its object, and its landing time."""
    folder = small_dir if request.param == "small" else odd_dir
    log = [(r.source_file, r.line_no, r.raw, r.landed_at) for r in tables.event_log(spark, folder).collect()]
    catalog = {
        r.product_id: (r.product_name, r.category) for r in tables.product_catalog(spark, folder).collect()
    }
    verdicts = B.validate(B.landed(log), catalog)["lines"]
    landed_at = {r[:2]: r[3] for r in log}
    lines = [
        (source_file, verdicts[source_file, line_no], B.parse(raw), landed_at[source_file, line_no])
        for source_file, line_no, raw in B.landed(log)
    ]
    return folder, lines


def test_landing_lag(spark, case):
    folder, lines = case
    files = defaultdict(list)
    for source_file, verdict, _, landed_at in lines:
        files[source_file].append((verdict.get("event_time"), landed_at))
    want = {}
    for name, rows in files.items():
        times = [t for t, _ in rows if t]
        landed = max((at for _, at in rows if at), default=None)
        if times:
            lag = (landed - max(times)).total_seconds() if landed else None
            want[name] = (landed, len(rows), len(times), min(times), max(times), lag)
    got = {r.source_file: tuple(r)[1:] for r in log_audit.landing_lag_by_file(spark, folder).collect()}
    assert got == want


def test_late_share_and_quality_per_day(spark, case):
    folder, lines = case
    late, timed, days = Counter(), Counter(), defaultdict(Counter)
    for _, verdict, _, landed_at in lines:
        if time := verdict.get("event_time"):
            timed[time.date()] += 1
            late[time.date()] += verdict["is_out_of_order"]
        day = days[landed_at.date() if landed_at else None]
        day["total"] += 1
        day["invalid"] += verdict["is_invalid"]
        day["late"] += verdict["is_out_of_order"]
    got = log_audit.late_event_share_by_day(spark, folder).collect()
    assert {tuple(r) for r in got} == {(d, n, late[d], late[d] / n) for d, n in timed.items()}
    got = {
        (r.landed_date, r.total_lines, r.invalid_lines, r.out_of_order, r.invalid_share)
        for r in log_audit.daily_quality_trend(spark, folder).collect()
    }
    assert got == {
        (d, c["total"], c["invalid"], c["late"], c["invalid"] / c["total"]) for d, c in days.items()
    }


def test_valid_events_per_user_and_product(spark, case):
    folder, lines = case
    users, products = defaultdict(list), defaultdict(list)
    for _, verdict, event, _ in lines:
        if not verdict["is_invalid"]:
            time = verdict["event_time"]
            users[event["user_id"]].append((time, event["event_type"], event["quantity"]))
            products[time.date(), event["product_id"], event["event_type"]].append(event["quantity"])
    want = set()
    for user, rows in users.items():
        bought = [q for _, kind, q in rows if kind == "purchase"]
        times = [t for t, _, _ in rows]
        want.add((user, len(rows), len(bought), sum(bought), min(times), max(times)))
    assert {tuple(r) for r in log_audit.log_events_per_user(spark, folder).collect()} == want
    got = {tuple(r) for r in log_audit.daily_product_type_counts(spark, folder).collect()}
    assert got == {(*key, len(q), sum(q)) for key, q in products.items()}


def test_estimates_are_close(spark, odd_dir):
    rows = tables.shop_events(spark, odd_dir).collect()
    types = {r.event_type for r in tables.event_types(spark, odd_dir).collect()}
    users, lags = defaultdict(set), defaultdict(list)
    for r in rows:
        if r.event_time and r.user_id is not None:
            users[r.event_time.date()].add(r.user_id)
        if r.event_time and r.event_type in types:
            lags[r.event_type].append((r.received_at - r.event_time).total_seconds())
    for r in store_reports.approx_distinct_users_per_day(spark, odd_dir).collect():
        assert r.n_users_est == pytest.approx(len(users.pop(r.day)), rel=0.05, abs=1)
    for r in store_reports.approx_lag_percentiles(spark, odd_dir).collect():
        ordered = sorted(lags.pop(r.event_type))
        assert r.n_rows == len(ordered)
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(v < value for v in ordered) / len(ordered)
            upto = sum(v <= value for v in ordered) / len(ordered)
            assert below - 0.01 <= share <= upto + 0.01
    assert not users and not lags
