"""Row checks of landed event lines.

``check_lines`` turns landed lines into one wide row per line holding every
per-line verdict: well-formedness, missing keys, JSON types, the event-type
domain, the timestamp and the catalog. All of it is row-local: the catalog
and the domain are small, size-checked broadcast lookups, so this stage runs
without a shuffle and scales with the number of scan tasks.

Checks that compare lines with each other (repeated event ids, disorder in a
file) are in :mod:`shoplake.operators.sequence`.

Every check is false (never NULL) on a malformed line: a malformed line
counts only as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.contract import REQUIRED_FIELDS, STRING_FIELDS
from shoplake.functions import json_fields as J
from shoplake.functions.lookup import dimension
from shoplake.functions.timestamps import parse_utc_time


def _names_where(flags: dict[str, Column]) -> Column:
    """Array of the names whose flag is true, in the given order."""
    return F.array_compact(
        F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()])
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``doc`` (the object as VARIANT), ``malformed`` and ``n_keys``."""
    doc, malformed = J.parse_object(F.col("raw"))
    return lines.withColumns({"doc": doc, "malformed": malformed}).withColumn(
        "n_keys", J.key_count(F.col("doc")).cast("int")
    )


def field_checks(parsed: DataFrame) -> DataFrame:
    """Add the per-field verdicts and typed values of well-formed lines.

    Added columns: ``missing_fields`` (array), ``required_violation`` (0/1),
    ``non_string`` and ``non_string_fields``, ``bad_price``,
    ``bad_quantity``, ``bad_timestamp``, ``event_time`` and the typed
    values ``event_id`` ... ``category``, ``price``, ``quantity``,
    ``timestamp_text``.
    """
    values = {name: J.field(F.col("doc"), name) for name in REQUIRED_FIELDS}
    # Two projections, not one per column: every call re-analyses the plan.
    df = parsed.withColumns({f"_v_{name}": values[name] for name in REQUIRED_FIELDS})
    df = df.withColumns(
        {f"_k_{name}": J.kind(F.col(f"_v_{name}")) for name in REQUIRED_FIELDS}
    )

    def k(name: str) -> Column:
        return F.col(f"_k_{name}")

    def v(name: str) -> Column:
        return F.col(f"_v_{name}")

    ok = ~F.col("malformed")
    missing = {name: k(name).isNull() for name in REQUIRED_FIELDS}
    not_string = {name: ~J.is_string(k(name)) for name in STRING_FIELDS}
    quantity = F.try_variant_get(v("quantity"), "$", "bigint")
    quantity_ok = F.coalesce((k("quantity") == "BIGINT") & (quantity > 0), F.lit(False))
    price_ok = J.is_number(k("price")) | J.is_boolean(k("price"))
    timestamp_text = J.as_string(v("timestamp"), k("timestamp"))
    event_time = parse_utc_time(timestamp_text)

    df = df.select(
        *[c for c in parsed.columns if c != "doc"],
        F.when(ok, _names_where(missing)).otherwise(
            F.array().cast("array<string>")
        ).alias("missing_fields"),
        *[
            F.when(ok, J.as_string(v(name), k(name))).alias(name)
            for name in STRING_FIELDS
        ],
        F.when(ok, _names_where(not_string)).otherwise(
            F.array().cast("array<string>")
        ).alias("non_string_fields"),
        (ok & ~price_ok).alias("bad_price"),
        F.when(ok & price_ok, F.try_variant_get(v("price"), "$", "double")).alias(
            "price"
        ),
        (ok & ~quantity_ok).alias("bad_quantity"),
        F.when(ok & quantity_ok, quantity).alias("quantity"),
        F.when(ok, timestamp_text).alias("timestamp_text"),
        F.when(ok, event_time).alias("event_time"),
        (ok & event_time.isNull()).alias("bad_timestamp"),
    )
    return df.withColumn(
        "required_violation", (F.size("missing_fields") > 0).cast("int")
    ).withColumn("non_string", F.size("non_string_fields").cast("int"))


def event_type_check(checked: DataFrame, event_types: DataFrame) -> DataFrame:
    """Add ``bad_event_type`` by an exact lookup in the allowed types."""
    types = dimension(event_types, "event_type").select(
        F.col("event_type").alias("_allowed_type")
    )
    joined = checked.join(types, F.col("event_type") == F.col("_allowed_type"), "left")
    return joined.select(
        *checked.columns,
        (~F.col("malformed") & F.col("_allowed_type").isNull()).alias("bad_event_type"),
    )


def catalog_checks(checked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``unknown_product``, ``name_mismatch`` and ``category_mismatch``
    by an exact lookup in the catalog."""
    products = dimension(catalog, "product_id").select(
        F.col("product_id").alias("_catalog_id"),
        F.col("product_name").alias("_catalog_name"),
        F.col("category").alias("_catalog_category"),
    )
    joined = checked.join(products, F.col("product_id") == F.col("_catalog_id"), "left")
    ok, known = ~F.col("malformed"), F.col("_catalog_id").isNotNull()
    return joined.select(
        *checked.columns,
        (ok & ~known).alias("unknown_product"),
        (ok & known & ~F.col("product_name").eqNullSafe(F.col("_catalog_name"))).alias(
            "name_mismatch"
        ),
        (
            ok & known & ~F.col("category").eqNullSafe(F.col("_catalog_category"))
        ).alias("category_mismatch"),
    )


def check_lines(lines: DataFrame, catalog: DataFrame, event_types: DataFrame) -> DataFrame:
    """Every row-local check of landed lines (one row per line)."""
    checked = field_checks(parse_lines(lines))
    return catalog_checks(event_type_check(checked, event_types), catalog)
