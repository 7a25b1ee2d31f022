"""Every log check against the plain-Python validator on whole tables.

The odd table set holds nulls, repeated rows and repeated keys; the small
scale set is a clean-looking sample of the real shape.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import brute_force as B
from shoplake.plans import log_audit
from shoplake.sources import tables


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    log = tables.event_log(spark, folder).collect()
    catalog = {
        r.product_id: (r.product_name, r.category)
        for r in tables.product_catalog(spark, folder).collect()
    }
    lines = B.landed([(r.source_file, r.line_no, r.raw, r.landed_at) for r in log])
    expected = B.validate(lines, catalog)
    expected["raw"] = lines
    return folder, expected


def test_counters(spark, case):
    folder, expected = case
    got = log_audit.validate_event_log(spark, folder).first().asDict()
    want = {k: expected["counters"][k] for k in got if k != "ok"}
    want["ok"] = want["invalid_lines"] == 0
    assert got == want


def test_line_flags(spark, case):
    folder, expected = case
    got = {
        (r.source_file, r.line_no): r.is_invalid
        for r in log_audit.invalid_line_flags(spark, folder).collect()
    }
    assert got == {k: v["is_invalid"] for k, v in expected["lines"].items()}


def test_type_counts(spark, case):
    folder, expected = case
    got = {r.event_type: r.n for r in log_audit.event_type_counts(spark, folder).collect()}
    assert got == dict(expected["types"])


def test_duplicates_and_disorder(spark, case):
    folder, expected = case
    lines = expected["lines"]
    dups = {(r.source_file, r.line_no) for r in log_audit.duplicate_event_ids(spark, folder).collect()}
    assert dups == {k for k, v in lines.items() if v["is_duplicate"]}
    want = {k for k, v in lines.items() if v["is_out_of_order"]}
    for bucket in (3, 64, 1 << 16):
        got = log_audit.out_of_order_lines(spark, folder, bucket_lines=bucket).collect()
        assert {(r.source_file, r.line_no) for r in got} == want


def test_clean_and_quarantine_partition_the_log(spark, case):
    folder, expected = case
    lines = expected["lines"]
    clean = log_audit.typed_clean_events(spark, folder).collect()
    quarantine = log_audit.quarantine_invalid_lines(spark, folder).collect()
    assert {(r.source_file, r.line_no) for r in clean} == {
        k for k, v in lines.items() if not v["is_invalid"]
    }
    assert {(r.source_file, r.line_no) for r in quarantine} == {
        k for k, v in lines.items() if v["is_invalid"]
    }
    for r in clean:
        assert r.event_time == lines[(r.source_file, r.line_no)]["event_time"]
    for r in quarantine:
        v = lines[(r.source_file, r.line_no)]
        assert r.reasons
        assert (r.reasons == ["malformed_json"]) == v["malformed"]
        assert ("duplicate_id" in r.reasons) == v["is_duplicate"]


def test_each_file_on_its_own(spark, case):
    folder, _ = case
    log = tables.event_log(spark, folder).collect()
    catalog = {
        r.product_id: (r.product_name, r.category)
        for r in tables.product_catalog(spark, folder).collect()
    }
    by_file = {}
    for row in B.landed([(r.source_file, r.line_no, r.raw, r.landed_at) for r in log]):
        by_file.setdefault(row[0], []).append(row)
    got = {r.source_file: r for r in log_audit.validate_each_file(spark, folder).collect()}
    assert set(got) == set(by_file)
    for name, rows in by_file.items():
        want = B.validate(rows, catalog)["counters"]
        assert got[name].invalid_lines == want["invalid_lines"]
        assert got[name].duplicate_ids == want["duplicate_ids"]
        assert got[name].out_of_order == want["out_of_order"]


# Which line flag of the plain validator each quarantine reason stands for.
REASON_FLAGS = {
    "malformed_json": "malformed",
    "missing_fields": "missing_fields",
    "non_string_field": "non_string_fields",
    "bad_price": "bad_price",
    "bad_quantity": "bad_quantity",
    "unknown_event_type": "bad_event_type",
    "duplicate_id": "is_duplicate",
    "invalid_timestamp": "bad_timestamp",
    "name_mismatch": "name_mismatch",
    "category_mismatch": "category_mismatch",
    "unknown_product": "unknown_product",
}


def test_reason_counts(spark, case):
    folder, expected = case
    lines = list(expected["lines"].values())
    want = {}
    for reason, flag in REASON_FLAGS.items():
        n = sum(1 for v in lines if v.get(flag))
        if n:
            want[reason] = (n, n / len(lines))
    got = {
        r.reason: (r.n_lines, r.share)
        for r in log_audit.invalid_reason_counts(spark, folder).collect()
    }
    assert got == want


def parsed_lines(expected):
    """Verdict and JSON object of every well-formed line."""
    return [
        (expected["lines"][name, line_no], B.parse(raw))
        for name, line_no, raw in expected["raw"]
        if not expected["lines"][name, line_no]["malformed"]
    ]


def text(obj, key):
    return obj.get(key) if isinstance(obj.get(key), str) else None


def test_counts_per_file(spark, case):
    folder, expected = case
    types, total, invalid = Counter(), Counter(), Counter()
    for name, line_no, _ in expected["raw"]:
        v = expected["lines"][name, line_no]
        total[name] += 1
        invalid[name] += v["is_invalid"]
        if not v["malformed"] and not v["bad_event_type"]:
            types[name, v["event_type"]] += 1
    got = log_audit.type_counts_per_file(spark, folder).collect()
    assert {(r.source_file, r.event_type): r.n for r in got} == types
    worst = sorted(total, key=lambda name: (-invalid[name], name))[:20]
    got = log_audit.worst_files_top20(spark, folder).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [
        (i, name, total[name], invalid[name]) for i, name in enumerate(worst, 1)
    ]


def test_lookup_reports(spark, case):
    folder, expected = case
    rows = parsed_lines(expected)
    unknown = Counter(text(o, "product_id") for v, o in rows if v["unknown_product"])
    got = {r.product_id: r.n_lines for r in log_audit.unknown_product_ids(spark, folder).collect()}
    assert got == unknown
    drift = defaultdict(lambda: [0, 0, 0])
    for v, o in rows:
        if not v["unknown_product"]:
            for i, n in enumerate((1, v["name_mismatch"], v["category_mismatch"])):
                drift[o["product_id"]][i] += n
    got = log_audit.catalog_drift_by_product(spark, folder).collect()
    assert {r[0]: list(r[1:]) for r in got} == drift
    variants = Counter(v["event_type"] for v, _ in rows if v["bad_event_type"] and v["event_type"] is not None)
    got = {r.event_type: r.n_lines for r in log_audit.event_type_variants(spark, folder).collect()}
    assert got == variants


def test_repeated_ids_and_lines(spark, case):
    folder, expected = case
    by_id, by_raw = defaultdict(list), defaultdict(list)
    for name, line_no, raw in expected["raw"]:
        by_raw[raw].append(name)
        if event_id := expected["lines"][name, line_no].get("event_id"):
            by_id[event_id].append((raw, name, line_no))
    want = {
        (i, len(x), len({r for r, _, _ in x}), len({n for _, n, _ in x}), *x[0][1:])
        for i, x in by_id.items()
        if len(x) > 1
    }
    assert {tuple(r) for r in log_audit.duplicate_id_clusters(spark, folder).collect()} == want
    want = {(raw, len(x), len(set(x))) for raw, x in by_raw.items() if len(x) > 1}
    assert {tuple(r) for r in log_audit.repeated_raw_lines(spark, folder).collect()} == want


def test_rerun_replaces_clean_events(spark, case, tmp_path):
    folder, expected = case
    for _ in range(2):
        log_audit.typed_clean_events(spark, folder, str(tmp_path / "events"))
    clean = sum(not expected["lines"][name, line_no]["is_invalid"] for name, line_no, _ in expected["raw"])
    assert spark.read.parquet(str(tmp_path / "events")).count() == clean


def test_files_validated_by_path(spark, small_dir, tmp_path):
    catalog, types = tables.product_catalog(spark, small_dir), tables.event_types(spark, small_dir)
    log = tables.event_log(spark, small_dir).where("raw is not null").orderBy("source_file", "line_no")
    raw = [r.raw for r in log.collect()]
    (tmp_path / "day.jsonl").write_text("".join(f"{line}\n" for line in raw), newline="")
    expected = B.validate(
        [("day.jsonl", i, line) for i, line in enumerate(raw, 1)],
        {r.product_id: (r.product_name, r.category) for r in catalog.collect()},
    )["counters"]
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")  # several splits
    try:
        for path in (tmp_path, tmp_path / "day.jsonl"):
            got = log_audit.validate_path(spark, str(path), catalog, types).first().asDict()
            assert {k: v for k, v in got.items() if k != "ok"} == {k: expected[k] for k in got if k != "ok"}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        log_audit.validate_path(spark, str(tmp_path / "missing"), catalog, types)
