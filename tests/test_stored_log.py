"""Stored clean events and quarantine: always what the whole log would give."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.operators.line_checks import check_lines
from shoplake.operators.report import flag_lines
from shoplake.operators.sequence import repeated_ids
from shoplake.plans import stored_log as S
from shoplake.plans.log_audit import lines_of, quarantined, typed_events
from shoplake.plans.staging import stage
from shoplake.sources import tables

KEY = ("source_file", "line_no")


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(params=["small", "odd"])
def log(request, spark, small_dir, odd_dir, tmp_path):
    """The log's lines, its lookups, and a function judging lines as a whole."""
    folder = small_dir if request.param == "small" else odd_dir
    types = tables.event_types(spark, folder)
    runs = iter(range(100))

    def judged(lines, catalog):
        checked = stage(check_lines(lines, catalog, types), f"{tmp_path}/judged-{next(runs)}")
        flagged = flag_lines(checked, repeated_ids(checked))
        return typed_events(flagged), quarantined(flagged)

    return lines_of(spark, folder), tables.product_catalog(spark, folder), types, judged


def test_replay_after_the_catalog_grew(spark, log, tmp_path):
    lines, catalog, types, judged = log
    root = f"{tmp_path}/log"
    before, quarantine = judged(lines, catalog.where(~F.col("product_id").endswith("0")))
    S.store_changes(root, before, quarantine)
    moved = S.replay_quarantine(spark, root, catalog, types)
    events, left = judged(lines, catalog)
    assert not moved.isEmpty()
    assert rows(before.unionByName(moved)) == rows(events) == rows(S.stored_events(spark, root))
    assert rows(S.stored_quarantine(spark, root)) == rows(left)
    assert S.replay_quarantine(spark, root, catalog, types).isEmpty()
    assert S.finished_versions(spark, f"{root}/changes")[0] == [1, 2]


def test_killed_replay_leaves_the_tables_as_they_were(spark, log, tmp_path):
    lines, catalog, types, judged = log
    root = f"{tmp_path}/log"
    before, quarantine = judged(lines, catalog.where(~F.col("product_id").endswith("0")))
    S.store_changes(root, before, quarantine)
    # A run that was killed after writing two of its parts.
    before.limit(5).write.parquet(f"{root}/events/v=2")
    quarantine.limit(5).write.parquet(f"{root}/quarantine/v=2")
    assert rows(S.stored_events(spark, root)) == rows(before)
    S.replay_quarantine(spark, root, catalog, types)
    events, left = judged(lines, catalog)
    assert rows(S.stored_events(spark, root)) == rows(events)
    assert rows(S.stored_quarantine(spark, root)) == rows(left)


def test_files_that_came_again(spark, log, tmp_path):
    lines, catalog, types, judged = log
    root = f"{tmp_path}/log"
    S.store_changes(root, *judged(lines, catalog))
    former = {(r.source_file, r.line_no): r.event_id for r in S.stored_events(spark, root).collect()}
    replaced = lines.where(F.col("source_file").startswith("history/"))
    # Made up for the test: some lines are blank now, and some end the file early.
    gone = F.col("source_file").startswith("history/") & (F.col("line_no") % 3 == 0)
    cut = F.col("source_file").startswith("history/") & (F.col("line_no") > 40) & (F.col("line_no") % 2 == 0)
    now = lines.where(~cut).withColumn("raw", F.when(gone, "").otherwise(F.col("raw")))
    now = stage(now, f"{tmp_path}/now")
    changes = S.replace_files(spark, root, now, replaced, catalog, types)
    events, quarantine = judged(now, catalog)
    present = {(r.source_file, r.line_no): r.event_id for r in events.collect()}
    want = {("removed", *k, former[k]) for k in former.keys() - present.keys()}
    want |= {("added", *k, present[k]) for k in present.keys() - former.keys()}
    assert want and {tuple(r) for r in changes.collect()} == want
    assert rows(S.stored_events(spark, root)) == rows(events)
    assert rows(S.stored_quarantine(spark, root)) == rows(quarantine)
    assert S.replace_files(spark, root, now, replaced, catalog, types).isEmpty()


def test_next_line_with_an_id_takes_over(spark, small_dir, tmp_path):
    """Lines made up for the test: the second file repeats an id of the first."""
    folder = small_dir
    catalog, types = tables.product_catalog(spark, folder), tables.event_types(spark, folder)
    good = next(
        r.raw for r in lines_of(spark, folder).join(
            S.typed_events(flag(spark, folder, tmp_path)).select(*KEY), list(KEY), "left_semi"
        ).take(1)
    )
    schema = "source_file string, line_no long, raw string, landed_at timestamp"
    lines = spark.createDataFrame([("a", 1, good, None), ("b", 1, good, None)], schema)
    checked = stage(check_lines(lines, catalog, types), f"{tmp_path}/two")
    flagged = flag_lines(checked, repeated_ids(checked))
    root = f"{tmp_path}/log"
    S.store_changes(root, typed_events(flagged), quarantined(flagged))
    now = spark.createDataFrame([("a", 1, "", None), ("b", 1, good, None)], schema)
    changes = S.replace_files(spark, root, now, now.where("source_file = 'a'"), catalog, types)
    assert {r[:3] for r in changes.collect()} == {("removed", "a", 1), ("added", "b", 1)}


def test_replaced_files_are_listed_once(spark, small_dir, tmp_path):
    """The list may come from a scan of the whole log. Lines are made up for the test."""
    catalog, types = tables.product_catalog(spark, small_dir), tables.event_types(spark, small_dir)
    schema = "source_file string, line_no long, raw string, landed_at timestamp"
    lines = spark.createDataFrame([("a", 1, "", None), ("b", 1, "[]", None)], schema)
    checked = stage(check_lines(lines, catalog, types), f"{tmp_path}/two")
    flagged = flag_lines(checked, repeated_ids(checked))
    root = f"{tmp_path}/log"
    S.store_changes(root, typed_events(flagged), quarantined(flagged))
    listed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        listed.add(1)
        return name

    now = spark.createDataFrame([("a", 1, "{}", None), ("b", 1, "[]", None)], schema)
    replaced = now.where("source_file = 'a'").select(counted("source_file").alias("source_file"))
    S.replace_files(spark, root, now, replaced, catalog, types).collect()
    assert listed.value == 1
    assert {(r.source_file, r.raw) for r in S.stored_quarantine(spark, root).collect()} == {("a", "{}"), ("b", "[]")}


def flag(spark, folder, tmp_path):
    checked = check_lines(lines_of(spark, folder), tables.product_catalog(spark, folder),
                          tables.event_types(spark, folder))
    checked = stage(checked, f"{tmp_path}/flag")
    return flag_lines(checked, repeated_ids(checked))


def test_nothing_stored(spark, tmp_path):
    with pytest.raises(ValueError):
        S.stored_events(spark, f"{tmp_path}/none")
