"""User sessions: runs of a user's events without a long pause.

A session starts at a user's first event and at every event that comes more
than ``gap_seconds`` after the user's previous event; events at the same
instant always share a session.

Time is cut into slots as long as that pause. Two events of a user in one slot
are always in one session, so events are first counted per user and slot, which
needs no order and combines before the shuffle. Pauses are then looked for
between slots. A user has no more of those than the table's time span holds,
however many events there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 30 * 60


def slot_counts(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Time span, events, cart adds and purchases per user and slot.

    Rows without ``user_id`` or ``event_time`` are dropped.
    """
    time = F.unix_micros("event_time")
    return (
        events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id", (time - F.pmod(time, F.lit(gap_seconds * 1_000_000))).alias("slot"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(F.col("event_type") == "add_to_cart").alias("n_cart_adds"),
            F.count_if(F.col("event_type") == "purchase").alias("n_purchases"),
        )
    )


def session_summary(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per user session, numbered from 1 in time order per user: span,
    events, cart adds and purchases."""
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first_time") - F.unix_micros(F.lag("last_time").over(in_order))
    starts = F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("bigint")
    return (
        slot_counts(events, gap_seconds)
        .withColumn("starts", starts)
        .withColumn("session_no", F.sum("starts").over(in_order))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            *[F.sum(c).alias(c) for c in ("n_events", "n_cart_adds", "n_purchases")],
        )
    )
