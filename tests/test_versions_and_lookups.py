"""Numbered table versions, numbering of lookup tables, and report details."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shoplake.functions.lookup import dimension
from shoplake.operators.store import STORE_COLUMNS, latest_per_id
from shoplake.operators.synth import indexed
from shoplake.plans.store_reports import compact_merges, daily_funnel, merged_events, upsert_latest
from shoplake.sources import tables


def test_lookup_is_numbered_over_several_tasks(spark):
    table = spark.range(0, 5000, 1, 7).selectExpr("format_string('p%05d', id) AS product_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered, n = indexed(table, "product_id")
        rows = sorted((r["_idx"], r["product_id"]) for r in numbered.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert n == 5000 and rows == [(i, f"p{i:05d}") for i in range(5000)]


def test_repeated_key_is_refused(spark):
    table = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "k string")
    with pytest.raises(ValueError, match="repeated"):
        dimension(table, "k")
    dimension(table.where("k IS NULL"), "k")


def test_merge_after_a_killed_merge(spark, small_dir, tmp_path):
    events = tables.shop_events(spark, small_dir)
    target = str(tmp_path / "current")
    first = sorted(map(str, upsert_latest(events, target).collect()))
    os.makedirs(f"{target}/v=2")  # what a killed merge leaves
    assert sorted(map(str, upsert_latest(events, target).collect())) == first


def test_merges_write_only_their_own_rows(spark, odd_dir, tmp_path):
    events = tables.shop_events(spark, odd_dir)
    target = str(tmp_path / "current")
    texts = lambda df: sorted(map(str, df.collect()))
    parts = [events.where(f"pmod(hash(received_at), 3) = {k}") for k in range(3)]
    for k in (2, 0, 1):
        merged = upsert_latest(parts[k], target)
    assert texts(merged) == texts(latest_per_id(events))
    assert spark.read.parquet(f"{target}/v=3").count() == parts[1].select("event_id").distinct().count()
    assert texts(compact_merges(spark, target)) == texts(merged)
    # Earlier folders are not needed any more, and later merges come on top.
    assert all("/v=4/" in file for file in merged_events(spark, target).inputFiles())
    assert texts(upsert_latest(parts[0], target)) == texts(merged)


def test_funnel_rate_counts_viewers_only(spark, tmp_path):
    folder, at = str(tmp_path), dt.datetime(2024, 3, 5, 12)
    made_up = [("1", "a", "page_view"), ("2", "a", "purchase"), ("3", "b", "purchase")]
    base = dict.fromkeys(STORE_COLUMNS)
    rows = [
        base | {"event_id": e, "user_id": u, "event_type": t, "event_time": at, "received_at": at}
        for e, u, t in made_up
    ]
    schema = tables.shop_events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).schema
    spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema).write.parquet(
        f"{folder}/shop_events.parquet"
    )
    types = [("page_view", 0), ("purchase", 4)]
    spark.createDataFrame(types, "event_type string, position int").write.parquet(
        f"{folder}/event_types.parquet"
    )
    found = {r.event_type: (r.n_users, r.step_rate) for r in daily_funnel(spark, folder).collect()}
    assert found == {"page_view": (1, 1.0), "purchase": (2, 1.0)}
