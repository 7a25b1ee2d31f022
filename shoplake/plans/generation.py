"""Generated event logs for load tests: a history day and a live feed.

Both write wire-format JSON Lines (UTF-8, accents unescaped, keys in the
contract order) and read the written folder back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shoplake.contract import WIRE_COLUMNS
from shoplake.functions.draws import draw_int, draw_unit
from shoplake.functions.timestamps import wire_time
from shoplake.operators.synth import draw_events, parse_day, uniform_times_in_day
from shoplake.session import prepare_session, run_folder
from shoplake.sources import tables

WIRE_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name == "price" else LongType() if name == "quantity" else StringType())
        for name in WIRE_COLUMNS
    ]
)


def read_wire_lines(spark: SparkSession, path: str) -> DataFrame:
    """Wire-format JSON Lines of a folder, typed."""
    return spark.read.schema(WIRE_SCHEMA).option("mode", "FAILFAST").json(path)


def write_history_day(
    spark: SparkSession,
    catalog: DataFrame,
    event_types: DataFrame,
    output: str,
    *,
    day: str = "2024-03-15",
    total: int = 10_000,
    users: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Write ``total`` events inside one UTC day to ``output`` (replacing it).

    Rows are not sorted by time. Rejects a bad day or a total below 1.
    Returns the written rows read back.
    """
    prepare_session(spark)
    start = parse_day(day)
    if not isinstance(total, int) or total <= 0:
        raise ValueError(f"total must be a positive integer: {total!r}")
    if users <= 0:
        raise ValueError(f"users must be a positive integer: {users!r}")
    ids = spark.range(total).withColumnRenamed("id", "n")
    tag = f"history:{day}"
    events = draw_events(
        ids,
        uniform_times_in_day(start, seed, tag),
        catalog,
        event_types,
        n_users=users,
        seed=seed,
        tag=tag,
    )
    events.select(*WIRE_COLUMNS).write.mode("overwrite").json(output)
    return read_wire_lines(spark, output)


def generate_history_day(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable day of 10,000 synthetic events from the catalog."""
    return write_history_day(
        spark,
        tables.product_catalog(spark, folder),
        tables.event_types(spark, folder),
        f"{run_folder(spark, 'history')}/history",
    )


def append_live_window(
    spark: SparkSession,
    catalog: DataFrame,
    event_types: DataFrame,
    log_folder: str,
    *,
    start: dt.datetime,
    n: int,
    spacing_ms: int = 1250,
    fraction: float = 0.10,
    min_seconds: int = 5,
    max_seconds: int = 45,
    users: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Append ``n`` live events arriving every ``spacing_ms`` from ``start``.

    Each event is stamped with its arrival time; about ``fraction`` of them
    are then back-dated by a whole ``min_seconds``..``max_seconds``. New
    files are added to ``log_folder``; existing files are never touched.
    Lines keep arrival order (files are range-split by arrival). Returns
    every line of the folder read back.
    """
    prepare_session(spark)
    if n <= 0:
        raise ValueError(f"n must be a positive integer: {n!r}")
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    tag = f"live:{start.isoformat()}"
    ids = spark.range(n).withColumnRenamed("id", "n")
    arrival = F.timestamp_add(
        "MILLISECOND", F.col("n") * F.lit(int(spacing_ms)), F.lit(start).cast("timestamp")
    )
    events = draw_events(
        ids, arrival, catalog, event_types, n_users=users, seed=seed, tag=tag
    )
    key = [F.lit(tag), F.col("n")]
    late = draw_unit(seed, "late", *key) < F.lit(float(fraction))
    delay = draw_int(seed, "delay", min_seconds, max_seconds, *key)
    stamped = F.when(late, F.timestamp_add("SECOND", -delay, F.col("event_time"))).otherwise(
        F.col("event_time")
    )
    lines = events.withColumn("timestamp", wire_time(stamped)).orderBy("n")
    lines.select(*WIRE_COLUMNS).write.mode("append").json(log_folder)
    return read_wire_lines(spark, log_folder)


def append_live_events(spark: SparkSession, folder: str) -> DataFrame:
    """Two consecutive live windows of 10,000 events appended to one log."""
    catalog = tables.product_catalog(spark, folder)
    types = tables.event_types(spark, folder)
    log = f"{run_folder(spark, 'live')}/log"
    first = dt.datetime(2024, 3, 15, 12, 0, tzinfo=dt.timezone.utc)
    append_live_window(spark, catalog, types, log, start=first, n=10_000)
    second = first + dt.timedelta(milliseconds=10_000 * 1250)
    return append_live_window(spark, catalog, types, log, start=second, n=10_000)
