"""Validating files by path: order by path, one file alone, and what is written."""

from __future__ import annotations

import os

import pytest

import brute_force as B
from shoplake.plans import log_audit
from shoplake.sources import tables


@pytest.fixture(scope="module")
def zone(spark, small_dir, tmp_path_factory):
    """The landed files as text files, written in reverse order of their paths."""
    root = tmp_path_factory.mktemp("zone")
    log = tables.event_log(spark, small_dir).orderBy("source_file", "line_no").collect()
    files = {}
    for r in log:
        files.setdefault(r.source_file, []).append(r.raw)
    for name in sorted(files, reverse=True):
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{raw}\n" for raw in files[name]), encoding="utf-8", newline="")
    catalog = tables.product_catalog(spark, small_dir)
    known = {r.product_id: (r.product_name, r.category) for r in catalog.collect()}
    return str(root), files, catalog, tables.event_types(spark, small_dir), known


def validated(spark, zone, path, output=None, **options):
    _, _, catalog, types, _ = zone
    return log_audit.validate_path(spark, path, catalog, types, output, **options).first().asDict()


def test_folder_in_path_order(spark, zone, tmp_path):
    root, files, _, _, known = zone
    closed = sorted(f for f in files if not os.path.basename(f).startswith("_"))
    want = B.validate([(f, i + 1, raw) for f in closed for i, raw in enumerate(files[f])], known)
    got = validated(spark, zone, root, str(tmp_path / "out"))
    ok = got.pop("ok")
    assert got == {k: want["counters"][k] for k in got} and ok == (got["invalid_lines"] == 0)
    counts = spark.read.parquet(f"{tmp_path}/out/type_counts").collect()
    assert {r.event_type: r.n for r in counts} == dict(want["types"])
    problems = spark.read.parquet(f"{tmp_path}/out/first_problems").orderBy("position").collect()
    assert [r.position for r in problems] == list(range(1, 11))
    first = next(k for k, v in want["lines"].items() if v["malformed"] or v["is_invalid"])
    assert (problems[0].source_file, problems[0].line_no) == first


def test_small_splits_change_nothing(spark, zone):
    whole = validated(spark, zone, zone[0])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        assert validated(spark, zone, zone[0], bucket_lines=7) == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_single_file(spark, zone):
    root, files, _, _, known = zone
    name = max((f for f in files if f.startswith("history/")), key=lambda f: len(files[f]))
    want = B.validate([(name, i + 1, raw) for i, raw in enumerate(files[name])], known)
    got = validated(spark, zone, f"{root}/{name}")
    assert {k: got[k] for k in got if k != "ok"} == {k: want["counters"][k] for k in got if k != "ok"}


def test_missing_path_and_empty_folder(spark, zone, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        validated(spark, zone, f"{tmp_path}/missing")
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "none.json").touch()
    got = validated(spark, zone, f"{tmp_path}/empty")
    assert got.pop("ok") is True and set(got.values()) == {0}
