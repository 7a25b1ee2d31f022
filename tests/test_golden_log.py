"""A sixteen-line dirty log with every counter traced by hand, plus lines
that only a strict parser rejects. The lines are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.plans import log_audit

CATALOG = [
    ("prod_001", "Notebook", 3500.0, "informatica"),
    ("prod_002", "Smartphone", 2200.0, "telefonia"),
    ("prod_003", "Fone Bluetooth", 199.9, "audio"),
    ("prod_004", "Teclado Mecânico", 350.0, "perifericos"),
    ("prod_005", "Mouse Gamer", 180.0, "perifericos"),
    ("prod_006", "Monitor", 1200.0, "informatica"),
]
TYPES = [
    "page_view", "product_view", "add_to_cart", "remove_from_cart",
    "purchase", "payment_approved", "shipping", "delivered",
]


def event(eid='"e1"', **over):
    fields = {
        "event_id": eid,
        "user_id": '"user_001"',
        "product_id": '"prod_006"',
        "product_name": '"Monitor"',
        "event_type": '"page_view"',
        "timestamp": '"2024-01-01T00:00:10.000Z"',
        "price": "1200.0",
        "quantity": "1",
        "category": '"informatica"',
    }
    fields.update(over)
    return "{" + ",".join(f'"{k}":{v}' for k, v in fields.items() if v is not None) + "}"


GOLDEN = [
    event(),
    event('"e2"', product_id='"prod_004"', product_name='"Teclado Mecânico"',
          event_type='"purchase"', timestamp='"2024-01-01T00:00:40.000Z"', price="350",
          quantity="2", category='"perifericos"'),
    event('"e3"', user_id='""', event_type='"purchase"',
          timestamp='"2024-01-01T00:00:20.000Z"', price="-1.5", quantity="3"),
    event('"e4"', event_type='"shipping"', timestamp='"2024-01-01T00:00:30.000Z"',
          price="true", quantity="99", category='"informatica","extra":1'),
    '{"event_id":"e5","user_id":',
    "",
    event(timestamp='"2024-01-01T00:00:30.000Z"'),
    "{}",
    event('"e9"', event_type=None, timestamp='"2024-01-01T00:00:25.000Z"'),
    event('"e10"', user_id="null", event_type='"purchase"',
          timestamp='"2024-01-01T00:00:50.000Z"', price='"1200"', quantity="1.0"),
    event('"e11"', event_type='"refund"', timestamp='"2024-01-01T00:00:51.000Z"', quantity="0"),
    event('"e12"', event_type='"delivered"', timestamp='"2024-01-01T00:00:01.000+00:00"'),
    event('"e13"', product_id='"prod_999"', product_name='"Tablet"',
          event_type='"add_to_cart"', timestamp='"2024-01-01T00:00:52.000Z"', category='"outros"'),
    event('"e14"', product_id='"prod_004"', product_name='"Teclado Mecanico"',
          event_type='"purchase"', timestamp='"2024-01-01T00:00:53.000Z"', price="350.0",
          category='"audio"'),
    event("15", event_type='"purchase"', timestamp='"2024-01-01T00:00:54Z"', quantity="true"),
    event('"e13"', event_type='"purchase"', timestamp='"2024-01-01T00:00:55.000Z"'),
]

LANDED = dt.datetime(2024, 1, 1, 0, 1, 0)


def write_tables(spark, folder, files):
    """``files``: {source_file: [raw lines]} landed in the given order."""
    rows = []
    for i, (name, lines) in enumerate(files.items()):
        landed = None if name.rsplit("/", 1)[-1].startswith("_") else LANDED + dt.timedelta(seconds=i)
        rows += [(name, n, raw, landed) for n, raw in enumerate(lines, start=1)]
    spark.createDataFrame(
        rows, "source_file string, line_no bigint, raw string, landed_at timestamp"
    ).write.mode("overwrite").parquet(f"{folder}/event_log.parquet")
    spark.createDataFrame(
        CATALOG, "product_id string, product_name string, price double, category string"
    ).write.mode("overwrite").parquet(f"{folder}/product_catalog.parquet")
    spark.createDataFrame(
        list(zip(TYPES, range(8))), "event_type string, position int"
    ).write.mode("overwrite").parquet(f"{folder}/event_types.parquet")
    return folder


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(
        spark, str(tmp_path_factory.mktemp("golden")), {"live/events-1.json": GOLDEN}
    )


def test_counters(spark, golden):
    row = log_audit.validate_event_log(spark, golden).first().asDict()
    assert row == {
        "total_lines": 16,
        "invalid_lines": 12,
        "duplicate_ids": 2,
        "field_violations": 20,
        "invalid_timestamps": 2,
        "catalog_violations": 4,
        "out_of_order": 2,
        "ok": False,
    }


def test_counts_by_type(spark, golden):
    rows = log_audit.event_type_counts(spark, golden).collect()
    assert [tuple(r) for r in rows] == [
        ("add_to_cart", 1), ("delivered", 1), ("page_view", 2), ("purchase", 6), ("shipping", 1)
    ]


def test_first_ten_problems(spark, golden):
    rows = log_audit.first_ten_problems(spark, golden).collect()
    assert [(r.line_no, r.code) for r in rows] == [
        (5, "malformed_json"), (6, "malformed_json"), (7, "duplicate_id"),
        (8, "missing_fields"), (8, "invalid_timestamp"), (8, "unknown_product"),
        (9, "missing_fields"), (12, "invalid_timestamp"), (13, "unknown_product"),
        (14, "name_mismatch"),
    ]
    assert [r.position for r in rows] == list(range(1, 11))
    assert rows[2].detail == "e1"
    assert rows[6].detail == "event_type"


def test_full_problem_log_has_two_more(spark, golden):
    rows = log_audit.problem_log(spark, golden).collect()
    assert [(r.line_no, r.code) for r in rows[10:]] == [
        (14, "category_mismatch"), (16, "duplicate_id")
    ]
    assert rows[10].detail == "prod_004"


def test_per_line_flags(spark, golden):
    flags = {r.line_no: r.is_invalid for r in log_audit.invalid_line_flags(spark, golden).collect()}
    assert [n for n in sorted(flags) if not flags[n]] == [1, 2, 3, 4]
    ooo = {r.line_no: r.previous_time for r in log_audit.out_of_order_lines(spark, golden).collect()}
    assert set(ooo) == {3, 9}
    assert ooo[9] == dt.datetime(2024, 1, 1, 0, 0, 30)


def test_empty_log_passes(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"live/empty.json": []})
    row = log_audit.validate_event_log(spark, folder).first()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, 0, True)


# Lines that a lenient parser would accept (made up for the test).
STRICT = {
    '{"a":1} x': True,
    '{"a":1}{"a":2}': True,
    '{"a":1}]': True,
    '{"a":1},': True,
    "[1, 2]": True,
    "null": True,
    "42": True,
    '"ping"': True,
    '{"a": NaN}': True,
    '{"a": Infinity}': True,
    "{'a': 1}": True,
    '{"a": 1,}': True,
    "   ": True,
    ' {"a": 1} ': False,
    '{"a": 1, "a": 2}': False,
    '{"a": 123456789012345678901234567890}': False,
}


def test_strict_parsing(spark, tmp_path):
    lines = list(STRICT)
    folder = write_tables(spark, str(tmp_path), {"live/strict.json": lines})
    got = {r.line_no: r.malformed for r in log_audit.parse_event_lines(spark, folder).collect()}
    assert {lines[n - 1]: m for n, m in got.items()} == STRICT


def test_repeated_key_keeps_last_value(spark, tmp_path):
    line = event('"x1"', event_type='"refund","event_type":"purchase"')
    folder = write_tables(spark, str(tmp_path), {"live/a.json": [line]})
    rows = log_audit.typed_clean_events(spark, folder).collect()
    assert [r.event_type for r in rows] == ["purchase"]


def test_quantity_and_timestamp_edges(spark, tmp_path):
    lines = [
        event('"q1"', quantity="18446744073709551616"),
        event('"q2"', quantity='"2"'),
        event('"t1"', timestamp='"2024-02-30T00:00:00Z"'),
        event('"t2"', timestamp='"2024-3-5T10:00:00Z"'),
        event('"t3"', timestamp='"2024-03-05 10:00:00.123456789Z"'),
        event('"t4"', timestamp="1709632800"),
        event('"t5"', timestamp='"10:00:00Z"'),
    ]
    folder = write_tables(spark, str(tmp_path), {"live/e.json": lines})
    q = {r.line_no: r.bad_quantity for r in log_audit.check_quantity(spark, folder).collect()}
    assert q[1] and q[2] and not q[3]
    t = {r.line_no: r for r in log_audit.check_timestamps(spark, folder).collect()}
    assert [t[n].bad_timestamp for n in range(3, 8)] == [True, True, False, True, True]
    assert t[5].event_time == dt.datetime(2024, 3, 5, 10, 0, 0, 123456)


def test_unfinished_files_are_ignored(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path), {"live/a.json": [event()], "live/_b.json.tmp": ['{"cut']}
    )
    row = log_audit.validate_event_log(spark, folder).first()
    assert (row.total_lines, row.ok) == (1, True)


def test_catalog_with_repeated_key_is_rejected(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"live/a.json": [event()]})
    spark.createDataFrame(
        CATALOG + [CATALOG[0]], "product_id string, product_name string, price double, category string"
    ).write.mode("overwrite").parquet(f"{folder}/product_catalog.parquet")
    with pytest.raises(ValueError):
        log_audit.validate_event_log(spark, folder)
