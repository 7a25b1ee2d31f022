"""Operators over the typed event store (``shop_events``).

The store holds one row per received event record: repeats are possible, an
event id can be stored again with other content, and any column but the id
and the receipt time may be null. All operators here are grouped
aggregates or size-checked lookups, so hot keys (one user holding a tenth of
the rows) are absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.draws import draw_int, draw_unit
from shoplake.functions.lookup import dimension

STORE_COLUMNS = (
    "event_id",
    "user_id",
    "product_id",
    "product_name",
    "event_type",
    "event_time",
    "price",
    "quantity",
    "category",
    "received_at",
)


def enrich_with_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events of known products with name, price and category from the catalog.

    Inner lookup on the exact ``product_id``; rows of unknown, padded,
    upper-case or null ids are dropped, repeated rows stay repeated.
    """
    products = dimension(catalog, "product_id").select(
        "product_id",
        F.col("product_name").alias("_name"),
        F.col("price").alias("_price"),
        F.col("category").alias("_category"),
    )
    joined = events.join(products, "product_id", "inner")
    replaced = {"product_name": "_name", "price": "_price", "category": "_category"}
    return joined.select(
        *[F.col(replaced.get(c, c)).alias(c) for c in STORE_COLUMNS]
    )


def back_date(
    events: DataFrame,
    time_col: str = "event_time",
    *,
    fraction: float = 0.10,
    min_seconds: int = 5,
    max_seconds: int = 45,
    seed: int = 42,
    key_cols: tuple[str, ...] | None = None,
    out_col: str = "new_time",
) -> DataFrame:
    """Move about ``fraction`` of the times back by whole seconds.

    Whether a row moves, and how far (``min_seconds`` to ``max_seconds``,
    both included), is drawn from a hash of the seed and the row's values, so
    exact repeated rows move alike, the same seed always gives the same
    output, and a stream gives the same result as a table whatever its batch
    sizes. A null time stays null.
    """
    keys = [F.col(c) for c in (key_cols or events.columns)]
    moves = draw_unit(seed, "late", *keys) < F.lit(float(fraction))
    shift = draw_int(seed, "delay", min_seconds, max_seconds, *keys)
    t = F.col(time_col)
    return events.withColumn(
        out_col,
        F.when(moves, F.timestamp_add("SECOND", -shift, t)).otherwise(t),
    )


def store_row_checks(
    events: DataFrame, catalog: DataFrame, event_types: DataFrame
) -> DataFrame:
    """Validator rules applied to typed store rows, one row per store row."""
    types = dimension(event_types, "event_type").select(
        F.col("event_type").alias("_allowed_type")
    )
    products = dimension(catalog, "product_id").select(
        F.col("product_id").alias("_catalog_id"),
        F.col("product_name").alias("_catalog_name"),
        F.col("category").alias("_catalog_category"),
    )
    joined = events.join(
        types, F.col("event_type") == F.col("_allowed_type"), "left"
    ).join(products, F.col("product_id") == F.col("_catalog_id"), "left")
    required = [c for c in STORE_COLUMNS if c != "received_at"]
    known = F.col("_catalog_id").isNotNull()
    flags = {
        "missing_field": F.greatest(*[F.col(c).isNull() for c in required]),
        "bad_quantity": F.coalesce(F.col("quantity") < 1, F.lit(True)),
        "bad_event_type": F.col("_allowed_type").isNull(),
        "unknown_product": ~known,
        "name_mismatch": known & ~F.col("product_name").eqNullSafe(F.col("_catalog_name")),
        "category_mismatch": known
        & ~F.col("category").eqNullSafe(F.col("_catalog_category")),
    }
    return joined.select(
        "event_id",
        "received_at",
        *[flag.alias(name) for name, flag in flags.items()],
        F.greatest(*flags.values()).alias("is_invalid"),
    )


def distinct_records(events: DataFrame) -> DataFrame:
    """One row per distinct record with ``n_copies``.

    Grouping treats nulls as equal and NaN as equal to NaN.
    """
    return events.groupBy(*STORE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def conflicting_ids(events: DataFrame) -> DataFrame:
    """Event ids stored with more than one distinct content."""
    versions = distinct_records(events)
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("n_versions") > 1)
    )


def latest_per_id(events: DataFrame) -> DataFrame:
    """The most recently received version of each event id.

    Ties on ``received_at`` are broken by the other columns, so the result
    is a pure function of the set of rows: merging the same rows again, or
    in any split into batches, gives the same table.
    """
    ordered = [c for c in STORE_COLUMNS if c != "event_id"]
    latest = F.max(
        F.struct(
            F.col("received_at"),
            *[F.col(c) for c in ordered if c != "received_at"],
        )
    ).alias("latest")
    reduced = events.groupBy("event_id").agg(latest)
    return reduced.select(
        "event_id",
        *[F.col(f"latest.{c}").alias(c) for c in STORE_COLUMNS if c != "event_id"],
    ).select(*STORE_COLUMNS)


def lateness_bucket(gap_micros: Column) -> Column:
    """Bucket label of a receipt gap in microseconds (NULL gap: unknown)."""
    second = 1_000_000
    return (
        F.when(gap_micros.isNull(), "unknown")
        .when(gap_micros < 0, "ahead")
        .when(gap_micros < 5 * second, "0-5s")
        .when(gap_micros <= 45 * second, "5-45s")
        .when(gap_micros < 3600 * second, "45s-1h")
        .otherwise("1h+")
    )


def receipt_gap_micros() -> Column:
    return F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_time"))


def allowed_types(events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Rows whose ``event_type`` is exactly an allowed label."""
    types = dimension(event_types, "event_type").select("event_type")
    return events.join(types, "event_type", "left_semi")
