"""Folders of many small files: lines are read once and their text stays in place."""

from __future__ import annotations

import os
import time

from shoplake.plans import log_audit
from shoplake.session import prepare_session
from shoplake.streaming.commits import commit_batch_tables, committed_batches
from test_golden_log import GOLDEN, write_tables


def counted(df, counter):
    """``df``, counting its rows whenever they are computed."""

    def count(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema)


def test_tables_of_a_batch_are_written_side_by_side(spark, tmp_path):
    def waiting(own, other):
        def meet(batches):
            (tmp_path / own).touch()
            until = time.time() + 60
            while not os.path.exists(tmp_path / other) and time.time() < until:
                time.sleep(0.05)
            for batch in batches:
                if os.path.exists(tmp_path / other):
                    yield batch

        return spark.range(0, 3, 1, 1).mapInArrow(meet, "id long")

    out = str(tmp_path / "out")
    for _ in range(2):  # A batch that comes again is written once.
        commit_batch_tables({"a": waiting("a", "b"), "b": waiting("b", "a")}, out, 0)
    assert [committed_batches(spark, out, t).count() for t in "ab"] == [3, 3]


def test_one_task_lists_many_files(spark):
    prepare_session(spark)
    tasks = int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism"))
    assert tasks <= 2 * spark.sparkContext.defaultParallelism


def test_id_clusters_parse_lines_once(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "tables"), {"raw/a.json": [*GOLDEN, GOLDEN[0]]})
    found = log_audit.duplicate_id_clusters(spark, folder)
    assert found.count() > 0
    assert not [path for path in found.inputFiles() if "event_log" in path]
