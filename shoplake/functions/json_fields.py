"""Column functions for reading untrusted JSON lines.

A line is parsed into a VARIANT, which keeps the JSON token type of every
value: a missing key reads as SQL NULL, a JSON ``null`` as type ``VOID``, an
integer token as ``BIGINT``, a token with a fraction as ``DECIMAL``, an
exponent or a huge number as ``DOUBLE``. That is what the field checks need;
a typed reader (``from_json``) would coerce ``1`` to ``"1"`` and lose the
difference between a missing key and ``null``.

A line is well-formed only when it is exactly one JSON object. Spark's parser
stops after the first complete value and ignores what follows, so the line is
parsed inside two wrappers with different closing brackets, ``{"v": ...}``
and ``[...]``: trailing text that closes one wrapper early breaks the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"

# JSON white space before the opening brace of an object.
OBJECT_START = r"^[ \t\r\n]*\{"

# Variant type names of a JSON number.
NUMBER_KINDS = ("BIGINT", "DOUBLE", "FLOAT")


def strip_byte_order_mark(raw: Column) -> Column:
    """Drop one leading U+FEFF."""
    return F.regexp_replace(raw, "^" + BYTE_ORDER_MARK, "")


def parse_object(raw: Column) -> tuple[Column, Column]:
    """Parse a line as exactly one JSON object.

    Returns ``(doc, malformed)``: ``doc`` is the object as a VARIANT (NULL
    when malformed), ``malformed`` is never NULL.
    """
    body = strip_byte_order_mark(raw)
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    sequence_length = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    well_formed = (
        F.is_valid_utf8(raw)
        & body.rlike(OBJECT_START)
        & wrapped.isNotNull()
        & F.coalesce(sequence_length == 1, F.lit(False))
    )
    well_formed = F.coalesce(well_formed, F.lit(False))
    doc = F.when(well_formed, F.try_variant_get(wrapped, "$.v", "variant"))
    return doc, ~well_formed


def field(doc: Column, name: str) -> Column:
    """The value of key ``name`` as a VARIANT; NULL when the key is absent."""
    return F.try_variant_get(doc, f'$["{name}"]', "variant")


def kind(value: Column) -> Column:
    """The JSON type of a VARIANT value: ``STRING``, ``BIGINT``, ``VOID``...

    NULL when the value itself is NULL (an absent key).
    """
    return F.schema_of_variant(value)


def is_string(kind_col: Column) -> Column:
    return F.coalesce(kind_col == "STRING", F.lit(False))


def is_number(kind_col: Column) -> Column:
    """A JSON number token of any size or shape."""
    return F.coalesce(
        kind_col.isin(*NUMBER_KINDS) | kind_col.startswith("DECIMAL"), F.lit(False)
    )


def is_boolean(kind_col: Column) -> Column:
    return F.coalesce(kind_col == "BOOLEAN", F.lit(False))


def as_string(value: Column, kind_col: Column) -> Column:
    """The text of a JSON string value; NULL for any other type."""
    return F.when(is_string(kind_col), F.variant_get(value, "$", "string"))


def key_count(doc: Column) -> Column:
    """Number of distinct keys of a JSON object (repeated keys count once)."""
    return F.size(F.try_variant_get(doc, "$", "map<string,variant>"))


def json_type(kind_col: Column) -> Column:
    """The name JSON gives a value's type: ``string``, ``number``, ``boolean``,
    ``null``, ``object`` or ``array``."""
    return (
        F.when(is_string(kind_col), "string")
        .when(is_number(kind_col), "number")
        .when(is_boolean(kind_col), "boolean")
        .when(kind_col == "VOID", "null")
        .when(kind_col.startswith("OBJECT"), "object")
        .when(kind_col.startswith("ARRAY"), "array")
    )
