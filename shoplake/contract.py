"""The shop-event field contract and the report vocabulary.

The validator checks every landed JSON line against these names. They are
defaults: every check takes the catalog and the event-type domain as
DataFrames, so the same operators audit any event table with this shape.
"""

from __future__ import annotations

# The nine keys every event line must carry, in the order the report lists
# missing ones.
REQUIRED_FIELDS = (
    "event_id",
    "user_id",
    "product_id",
    "product_name",
    "event_type",
    "timestamp",
    "price",
    "quantity",
    "category",
)

# The six keys whose value must be a JSON string (the timestamp has its own
# check).
STRING_FIELDS = (
    "event_id",
    "user_id",
    "product_id",
    "product_name",
    "event_type",
    "category",
)


# Quarantine reason codes, in the order a reasons list names them.
REASON_CODES = (
    "malformed_json",
    "missing_fields",
    "non_string_field",
    "bad_price",
    "bad_quantity",
    "unknown_event_type",
    "duplicate_id",
    "invalid_timestamp",
    "name_mismatch",
    "category_mismatch",
    "unknown_product",
)

# Reportable problems: (rule_order, code). The string, price, quantity and
# event-type checks are counted but never reported by message.
PROBLEM_RULES = (
    (1, "malformed_json"),
    (2, "missing_fields"),
    (3, "duplicate_id"),
    (4, "invalid_timestamp"),
    (5, "name_mismatch"),
    (6, "category_mismatch"),
    (7, "unknown_product"),
)

# Wire format of an event time: UTC, millisecond precision, literal Z.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Column order of the seven quality counters plus the verdict.
COUNTER_COLUMNS = (
    "total_lines",
    "invalid_lines",
    "duplicate_ids",
    "field_violations",
    "invalid_timestamps",
    "catalog_violations",
    "out_of_order",
)

# Typed event columns of the clean events layer.
TYPED_EVENT_COLUMNS = (
    "source_file",
    "line_no",
    "event_id",
    "user_id",
    "product_id",
    "product_name",
    "event_type",
    "event_time",
    "event_date",
    "price",
    "quantity",
    "category",
)

# The nine keys of a wire-format event line, in output order.
WIRE_COLUMNS = REQUIRED_FIELDS
