"""Producer pauses against their reference SQL, for several bucket sizes."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplake.operators.sequence import previous_in_group
from shoplake.plans import log_audit


def duck_rows(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW event_log AS SELECT * FROM '{folder}/event_log.parquet'")
    sql = f"SELECT folder, previous_file, epoch_us(previous_landed_at), source_file, epoch_us(landed_at), round(gap_seconds, 6) FROM ({log_audit.LANDING_GAPS_SQL})"
    return sorted(con.execute(sql).fetchall())


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("bucket_seconds", [60, 3600, 10**9])
def test_landing_gaps_match_sql(spark, table_set, bucket_seconds):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    got = log_audit.landing_gaps(spark, folder, bucket_seconds=bucket_seconds).select(
        "folder",
        "previous_file",
        F.unix_micros("previous_landed_at"),
        "source_file",
        F.unix_micros("landed_at"),
        F.round("gap_seconds", 6),
    )
    assert sorted(tuple(r) for r in got.collect()) == duck_rows(folder)


# Made-up files for the test: two landing at the same instant (ordered by
# path), one without a landing time, a folder with a single file, and pairs
# on both sides of a bucket edge.
FILES = [
    ("f", "f/b.jsonl", 1_000_000),
    ("f", "f/a.jsonl", 1_000_000),
    ("f", "f/c.jsonl", 3_599_000_000),
    ("f", "f/d.jsonl", 3_601_000_000),
    ("f", "f/e.jsonl", None),
    ("g", "g/x.jsonl", 5_000_000),
]

PREVIOUS = {
    "f/a.jsonl": (None, None),
    "f/b.jsonl": ("f/a.jsonl", 1_000_000),
    "f/c.jsonl": ("f/b.jsonl", 1_000_000),
    "f/d.jsonl": ("f/c.jsonl", 3_599_000_000),
    "g/x.jsonl": (None, None),
}


@pytest.mark.parametrize("bucket_seconds", [1, 3600, 10**9])
def test_previous_in_group_edge_cases(spark, bucket_seconds):
    df = spark.createDataFrame(FILES, "folder string, source_file string, t long")
    df = df.withColumn("landed_at", F.timestamp_micros("t"))
    got = previous_in_group(df, "folder", "landed_at", "source_file", bucket_seconds)
    rows = got.select(
        "source_file", "previous_tie", F.unix_micros("previous_time")
    ).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == PREVIOUS
