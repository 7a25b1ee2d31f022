"""Synthetic shop events for load tests.

Events are independent: user, product, type, quantity and time are each
drawn uniformly from a hash of (seed, attribute, event number), so a
generated table is repeatable and every task draws its own rows without any
shuffle. Products come from the catalog (rows with a price and a category)
and types from the event-type domain, both joined on a drawn index.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.contract import WIRE_COLUMNS
from shoplake.functions.draws import draw_int, uuid4_text
from shoplake.functions.timestamps import wire_time
from shoplake.plans.staging import stage
from shoplake.session import run_folder

DAY_MICROS = 86_400_000_000


def parse_day(day: str) -> dt.datetime:
    """UTC midnight of a ``YYYY-MM-DD`` day; ``ValueError`` when invalid."""
    try:
        parsed = dt.datetime.strptime(day, "%Y-%m-%d")
    except (TypeError, ValueError) as err:
        raise ValueError(f"day must be a real date written YYYY-MM-DD: {day!r}") from err
    if parsed.strftime("%Y-%m-%d") != day:
        raise ValueError(f"day must be a real date written YYYY-MM-DD: {day!r}")
    return parsed.replace(tzinfo=dt.timezone.utc)


def indexed(table: DataFrame, order: str) -> tuple[DataFrame, int]:
    """Number the rows of a lookup table 0..n-1 by ``order``; return (table, n).

    Each task numbers its range of ``order``, and the ranges' sizes say where
    its numbers begin. The ranges are written down, since sorting again may cut
    them elsewhere.
    """
    ranged = stage(
        table.orderBy(order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            (F.monotonically_increasing_id() % (1 << 33)).alias("_row"),
        ),
        run_folder(table.sparkSession, "numbered"),
    )
    sizes = ranged.groupBy("_part").count().orderBy("_part").collect()
    n, starts = 0, []
    for part in sizes:
        starts.append((part["_part"], n))
        n += part["count"]
    if n == 0:
        raise ValueError("nothing to draw from: lookup table is empty")
    offsets = table.sparkSession.createDataFrame(starts, "_part int, _start long")
    numbered = ranged.join(offsets, "_part").withColumn("_idx", F.col("_start") + F.col("_row"))
    return numbered.drop("_part", "_row", "_start"), n


def draw_events(
    ids: DataFrame,
    event_time: Column,
    catalog: DataFrame,
    event_types: DataFrame,
    *,
    n_users: int = 50,
    seed: int = 42,
    tag: str = "event",
) -> DataFrame:
    """One event per row of ``ids`` (column ``n``), stamped ``event_time``.

    Returns the nine wire columns plus ``event_time`` and ``n``.
    """
    products, n_products = indexed(
        catalog.filter(F.col("price").isNotNull() & F.col("category").isNotNull()).select(
            "product_id", "product_name", "price", "category"
        ),
        "product_id",
    )
    types, n_types = indexed(event_types.select("event_type"), "event_type")
    key = [F.lit(tag), F.col("n")]
    drawn = ids.select(
        "n",
        event_time.alias("event_time"),
        uuid4_text(seed, "id", *key).alias("event_id"),
        F.format_string("user_%03d", draw_int(seed, "user", 1, n_users, *key)).alias(
            "user_id"
        ),
        draw_int(seed, "product", 0, n_products - 1, *key).alias("_product"),
        draw_int(seed, "type", 0, n_types - 1, *key).alias("_type"),
        draw_int(seed, "quantity", 1, 3, *key).alias("quantity"),
    )
    joined = drawn.join(
        products, F.col("_product") == products["_idx"]
    ).drop("_idx").join(types, F.col("_type") == types["_idx"])
    return joined.select(
        *[
            wire_time(F.col("event_time")).alias("timestamp") if c == "timestamp" else F.col(c)
            for c in WIRE_COLUMNS
        ],
        "event_time",
        "n",
    )


def uniform_times_in_day(day_start: dt.datetime, seed: int, tag: str) -> Column:
    """A uniform instant in ``[day_start, day_start + 1 day)`` per row."""
    offset = draw_int(seed, "time", 0, DAY_MICROS - 1, F.lit(tag), F.col("n"))
    start = F.lit(day_start).cast("timestamp")
    return F.timestamp_add("MICROSECOND", offset, start)
