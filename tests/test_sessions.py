"""Sessionization: hand-built edge cases and a plain-Python check on whole
tables for several pauses."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplake.operators.sessions import session_summary
from shoplake.plans import store_reports as R

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, 23, 50, tzinfo=UTC)


def at(**delta):
    return T0 + dt.timedelta(**delta)


# Made-up events for the test: ties, a gap of exactly 30 minutes, a gap just
# over it, a session that crosses midnight and bucket edges, and rows
# without a user or a time.
EVENTS = [
    ("a", at(), "page_view"),
    ("a", at(), "add_to_cart"),
    ("a", at(minutes=30), "purchase"),
    ("a", at(minutes=60, microseconds=1), "page_view"),
    ("a", at(minutes=60, microseconds=1), "page_view"),
    ("a", at(hours=5), "add_to_cart"),
    ("b", at(minutes=7), "product_view"),
    (None, at(), "page_view"),
    ("c", None, "page_view"),
]


def us(t):
    return int(t.timestamp()) * 1_000_000 + t.microsecond


EXPECTED = {
    ("a", 1): (us(at()), us(at(minutes=30)), 3, 1, 1),
    ("a", 2): (us(at(minutes=60, microseconds=1)), us(at(minutes=60, microseconds=1)), 2, 0, 0),
    ("a", 3): (us(at(hours=5)), us(at(hours=5)), 1, 1, 0),
    ("b", 1): (us(at(minutes=7)), us(at(minutes=7)), 1, 0, 0),
}


def test_edge_cases(spark):
    df = spark.createDataFrame(
        EVENTS, "user_id string, event_time timestamp, event_type string"
    )
    summary = session_summary(df)
    got = summary.select(
        "user_id",
        "session_no",
        F.unix_micros("session_start").alias("start"),
        F.unix_micros("session_end").alias("end"),
        "n_events",
        "n_cart_adds",
        "n_purchases",
    ).collect()
    as_dict = {(r[0], r[1]): tuple(r[2:]) for r in got}
    assert as_dict == EXPECTED


def plain_sessions(rows, gap_micros=30 * 60 * 1_000_000):
    """Session number of each (user, time) by a straight scan per user."""
    by_user = defaultdict(list)
    for user, t in rows:
        if user is not None and t is not None:
            by_user[user].append(t)
    counts = defaultdict(int)
    for user, times in by_user.items():
        times.sort()
        number, previous = 0, None
        for t in times:
            if previous is None or t - previous > gap_micros:
                number += 1
            counts[(user, number)] += 1
            previous = t
    return dict(counts)


@pytest.mark.parametrize("gap_seconds", [1, 60, 1800, 10**9])
def test_whole_table_matches_plain_scan(spark, gap_seconds):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    events = R.current_events(spark, folder)
    rows = [
        (r.user_id, r.t)
        for r in events.select("user_id", F.unix_micros("event_time").alias("t")).collect()
    ]
    got = {
        (r.user_id, r.session_no): r.n_events
        for r in session_summary(events, gap_seconds).collect()
    }
    assert got == plain_sessions(rows, gap_seconds * 1_000_000)
