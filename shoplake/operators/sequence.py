"""Checks that compare a line with earlier lines.

Repeated event ids
    A line repeats an id when an earlier line in log order carries the same
    string id. Ids are counted first, which Spark combines map-side, so an id
    carried by a third of all lines costs one row per task, not one giant group.
    Only among the few ids carried more than once is the first line sought, with
    a grouped ``min``, and joined back to the others; a hot id on the line side
    is split by adaptive skew-join handling.

Disorder within a file
    A timed line is out of order when its time is earlier than that of the
    previous timed line of its file. One window per file would read the large
    backfill file in a single task, so files are cut into buckets of
    ``bucket_lines`` consecutive line numbers. The previous time inside a
    bucket comes from a window over that bucket; the first timed line of a
    bucket takes the last time of the nearest earlier bucket that has one,
    found over a small one-row-per-bucket summary. Results do not depend on
    the bucket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.sources.event_log import log_position

DEFAULT_BUCKET_LINES = 1 << 16


def repeated_ids(checked: DataFrame, per_file: bool = False) -> DataFrame:
    """Lines whose string ``event_id`` appeared on an earlier line.

    With ``per_file`` only earlier lines of the same file count.
    Columns: ``source_file``, ``line_no``, ``event_id``,
    ``first_source_file``, ``first_line_no``.
    """
    scope = ["source_file"] if per_file else []
    ids = checked.filter(F.col("event_id").isNotNull()).select(
        "event_id", "source_file", "line_no", "landed_at", log_position().alias("pos")
    )
    key = [*scope, "event_id"]
    carried_again = ids.groupBy(*key).count().filter("count > 1").select(*key)
    ids = ids.join(carried_again, key, "left_semi")
    joined = ids.join(ids.groupBy(*key).agg(F.min("pos").alias("first")), key)
    return joined.filter(F.col("pos") != F.col("first")).select(
        "source_file",
        "line_no",
        "event_id",
        F.col("first.source_file").alias("first_source_file"),
        F.col("first.line_no").alias("first_line_no"),
    )


def out_of_order(
    checked: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES
) -> DataFrame:
    """Timed lines earlier than the previous timed line of their file.

    Columns: ``source_file``, ``line_no``, ``event_time``, ``previous_time``.
    """
    timed = checked.filter(F.col("event_time").isNotNull()).select(
        "source_file",
        "line_no",
        "event_time",
        F.floor(F.col("line_no") / F.lit(int(bucket_lines))).alias("bucket"),
    )
    last_in_bucket = timed.groupBy("source_file", "bucket").agg(
        F.max_by("event_time", "line_no").alias("last_time")
    )
    carry = last_in_bucket.select(
        "source_file",
        "bucket",
        F.lag("last_time").over(
            Window.partitionBy("source_file").orderBy("bucket")
        ).alias("carried_time"),
    )
    in_bucket = Window.partitionBy("source_file", "bucket").orderBy("line_no")
    compared = timed.join(carry, ["source_file", "bucket"]).withColumn(
        "previous_time",
        F.coalesce(F.lag("event_time").over(in_bucket), F.col("carried_time")),
    )
    return compared.filter(F.col("event_time") < F.col("previous_time")).select(
        "source_file", "line_no", "event_time", "previous_time"
    )


def previous_in_group(
    df: DataFrame,
    group: str,
    time_col: str,
    tie_col: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``previous_time`` and ``previous_tie``: the row just before each
    row of its ``group`` in (``time_col``, ``tie_col``) order.

    Rows without a time are dropped. Like the disorder check, a group is cut
    into event-time buckets so that a group holding a third of all rows is
    still ordered by many tasks: a window orders each bucket, and the first
    row of a bucket takes the last row of the nearest earlier bucket of its
    group from a one-row-per-bucket summary.
    """
    pos = F.struct(
        F.unix_micros(F.col(time_col)).alias("t"), F.col(tie_col).alias("tie")
    )
    keyed = (
        df.filter(F.col(time_col).isNotNull())
        .withColumn("_pos", pos)
        .withColumn(
            "_bucket", F.floor(F.col("_pos.t") / F.lit(int(bucket_seconds) * 1_000_000))
        )
    )
    last = keyed.groupBy(group, "_bucket").agg(F.max("_pos").alias("_last"))
    carry = last.select(
        group,
        "_bucket",
        F.lag("_last").over(Window.partitionBy(group).orderBy("_bucket")).alias("_carried"),
    )
    in_bucket = Window.partitionBy(group, "_bucket").orderBy("_pos")
    previous = F.coalesce(F.lag("_pos").over(in_bucket), F.col("_carried"))
    return (
        keyed.join(carry, [group, "_bucket"])
        .withColumn("_previous", previous)
        .withColumn("previous_time", F.timestamp_micros(F.col("_previous.t")))
        .withColumn("previous_tie", F.col("_previous.tie"))
        .drop("_pos", "_bucket", "_carried", "_previous")
    )
